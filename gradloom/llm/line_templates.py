"""Drop the lines whose template recurs across documents: navigation, notices, signatures and log-like noise.

As in the Drain log parser (He et al., 2017), tokens containing a digit are masked, and a fixed-depth tree routes each
line to a leaf by its token count and leading tokens. Drain then merges a leaf's lines in arrival order. Here the
leaf's distinct lines vote on each field instead, which is order-independent. Small leaves are processed within the
task their lines are shuffled to. Oversized leaves use a distributed aggregation and are never grouped in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    posexplode,
    regexp_replace,
    split,
    trim,
    when,
    xxhash64,
)

from gradloom.execution import repartition_by_keys
from gradloom.llm.frames import (
    document_key,
    map_batches,
    materialize,
    temp_column_name,
    join_lookup,
)
from gradloom.llm.leaf_votes import WILDCARD, vote_by_leaf
from gradloom.operators.lookup import Lookup

# A leaf is oversized if it has more bytes or more lines than fit in one batch.
_LEAF_BYTES = 4 << 20
_LEAF_LINES = 10_000

_ODD_BLANKS = r"[\x09-\x0D]\s*+|\x20\s++"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for inferring line templates and for deciding when a template counts as recurring.

    A leaf holds the lines with the same token count and the same first ``depth`` tokens. A field's vote count is the
    number of distinct lines in the leaf with the same token at that position. A line's support is the highest vote
    count reached by a ``similarity`` fraction of its remaining fields. Fields with at most half that many votes are
    variable.

    Short lines can match by chance, so their template must appear in at least ``min_documents`` documents. Lines with
    at least ``long_words`` unmasked tokens do not, so their template is recurring once it appears in two distinct
    texts.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    long_words: int = 10


class LineTemplates:
    """Templates inferred for all lines of a DataFrame with ``doc_id`` and ``text`` columns.

    Text is split on line feeds, and whitespace between tokens is normalized. Blank lines have no template, and lines
    with no letters outside masked tokens are matched literally. Rows with the same ``doc_id`` (including null) and
    ``text`` count as one document; duplicate texts under other ids count as separate documents.
    """

    def __init__(self, docs: DataFrame, tree: TemplateTree = TemplateTree()) -> None:
        self._docs, self._tree = docs, tree
        lines = materialize(_parse_lines(docs, tree))
        is_recurring = expr(
            f"count(*) >= {tree.min_documents} OR min(long_in) < max(long_in) AS recurs"
        )
        has_variants = expr("min(shape) < max(shape) AS varied")
        is_oversized = expr(
            f"sum(n_bytes) > {_LEAF_BYTES} OR count(*) > {_LEAF_LINES} AS is_crowded"
        )
        large_leaves = materialize(
            lines.groupBy("leaf")
            .agg(has_variants, is_oversized)
            .where("is_crowded")
            .drop("is_crowded")
        )
        flagged = Lookup(large_leaves, "leaf").attach(lines)
        large_leaf_shapes = materialize(
            flagged.where("varied").select("leaf", "shape", "masked").distinct()
        )
        inferred = _infer_small_leaf_templates(
            flagged.where("varied IS NULL"), tree
        ).union(_infer_templates(large_leaf_shapes, tree))
        self._voted = materialize(inferred)
        templates = Lookup(self._voted.drop("constant"), "shape")
        self._uses = templates.attach(lines).withColumn(
            "template_id", coalesce("template_id", "shape")
        )
        # Most templates occur only once, so prefilter by row count, which is cheaper than counting distinct documents.
        candidates = Lookup(
            materialize(
                self._uses.groupBy("template_id").agg(is_recurring).where("recurs")
            ),
            "template_id",
        )
        counts = (
            candidates.attach(self._uses)
            .where("recurs")
            .groupBy("template_id", "doc_id", "document")
            .agg(expr("max(long_in) AS long_in"))
            .groupBy("template_id")
            .agg(
                is_recurring,
                expr("count(*) AS n_documents"),
                expr(
                    "min(struct(doc_id IS NULL, doc_id, document)).document AS first_document"
                ),
                expr(
                    "min(struct(long_in IS NULL, doc_id IS NULL, doc_id, document, long_in)).long_in AS first_text"
                ),
            )
        )
        self._recurring = materialize(counts.where("recurs").drop("recurs"))

    def recurring(self) -> DataFrame:
        """Return each recurring ``template``, with ``<*>`` for its variable fields, and its ``n_documents``."""
        field_sql = f"IF(constant IS NULL OR array_contains(constant, place), token, '{WILDCARD}')"
        template_sql = f"array_join(transform(split(masked, ' '), (token, place) -> {field_sql}), ' ') AS template"
        occurrences = Lookup(self._voted.drop("template_id"), "shape").attach(
            self._recurring_uses()
        )
        return occurrences.selectExpr(template_sql, "n_documents").distinct()

    def drop_recurring(self, keep_first: bool = False) -> DataFrame:
        """Remove recurring lines from each row's ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

        With ``keep_first``, the document with the smallest id keeps a template's lines, so the corpus loses no content.
        A long line found in fewer than ``min_documents`` documents is treated as content rather than boilerplate. It is
        always kept in the first of them and in that document's exact duplicates, so they remain duplicates.

        All other lines are unchanged, regardless of length. A null text stays null and has zero lines; a text that
        loses all its lines becomes empty. Existing columns with the output names are replaced, and empty input gives
        empty output.
        """
        is_common = f"n_documents >= {self._tree.min_documents}"
        should_drop_common = "document != first_document" if keep_first else "true"
        lines_to_drop = self._recurring_uses().where(
            f"IF({is_common}, {should_drop_common}, long_in != first_text)"
        )
        dropped_col = temp_column_name()
        by_document = materialize(
            lines_to_drop.groupBy("document").agg(
                collect_set("line_no").alias(dropped_col)
            )
        )
        remaining_sql = f"transform(array_except(sequence(0, size(lines) - 1), {dropped_col}), number -> lines[number])"
        cleaned_text_sql = rf"transform(array(split(text, '\n')), lines -> array_join({remaining_sql}, '\n'))[0]"
        columns = {
            "text": expr(f"IF({dropped_col} IS NULL, text, {cleaned_text_sql})"),
            "n_lines": expr(r"coalesce(array_size(split(text, '\n')), 0L)"),
            "n_dropped": expr(f"coalesce(array_size({dropped_col}), 0L)"),
        }
        return (
            join_lookup(self._docs, document_key(), by_document, "document")
            .withColumns(columns)
            .drop(dropped_col)
        )

    def _recurring_uses(self) -> DataFrame:
        return (
            Lookup(self._recurring, "template_id")
            .attach(self._uses)
            .where("n_documents IS NOT NULL")
        )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with its ``masked`` form, the hash of that form (``shape``) and its ``leaf``.

    ``long_in`` is the hash of the containing text for a long line, and null for a short line.
    """
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    keyed = docs.select(
        document_key().alias("document"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "text",
    )
    lines = keyed.select("document", "doc_id", "text_hash", exploded_lines)
    cleaned = lines.where(col("line").rlike(r"\S")).withColumn(
        "line", trim(_normalize_whitespace(col("line")))
    )
    has_digit = col("line").rlike(r"\A[^0-9]*+[0-9]")
    masked = cleaned.withColumn(
        "masked", when(has_digit, regexp_replace("line", _TOKEN_WITH_DIGIT, WILDCARD))
    )
    parsed = masked.withColumn(
        "masked", expr(r"IF(masked RLIKE r'\p{L}', masked, line)")
    ).drop("line")
    n_spaces = "octet_length(masked) - octet_length(replace(masked, ' ', ''))"
    leaf = f"xxhash64({n_spaces}, substring_index(masked, ' ', {tree.depth})) AS leaf"
    n_wildcards = f"(octet_length(masked) - octet_length(replace(masked, '{WILDCARD}', ''))) div {len(WILDCARD)}"
    long_in = f"IF({n_spaces} + 1 - {n_wildcards} >= {tree.long_words}, text_hash, NULL) AS long_in"
    sizes = f"{n_spaces} + 1 AS width", "octet_length(masked) AS n_bytes"
    return parsed.selectExpr(
        "*", "xxhash64(masked) AS shape", leaf, long_in, *sizes
    ).drop("text_hash")


def _normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces. Most lines need no change, and checking is much faster than replacing."""
    needs_normalizing = line.contains("  ") | line.rlike(r"\A[^\x09-\x0D]*+[\x09-\x0D]")
    return when(needs_normalizing, regexp_replace(line, _ODD_BLANKS, " ")).otherwise(
        line
    )


def _min_matching_fields_sql(tree: TemplateTree) -> str:
    """Return SQL for the number of fields in a line of ``width`` tokens whose votes must reach the line's support."""
    n_remaining = f"greatest(width - {tree.depth}, 0)"
    return f"int(width - {n_remaining} + ceil({tree.similarity} * {n_remaining}))"


def _infer_small_leaf_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Like ``_infer_templates``, for bounded-size leaves: each line is shuffled once and never exploded into fields."""
    vote_input = lines.selectExpr(
        "leaf", "shape", "masked", f"{_min_matching_fields_sql(tree)} AS must_agree"
    )
    sorted_df = repartition_by_keys(vote_input, "leaf").sortWithinPartitions(
        "leaf", "shape"
    )
    voted = map_batches(
        sorted_df,
        vote_by_leaf,
        "leaf bigint, shape bigint, constant array<int>, kept array<string>",
    )
    return voted.selectExpr(
        "shape", "xxhash64(leaf, constant, kept) AS template_id", "constant"
    )


def _infer_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``template_id`` and ``constant`` positions of each distinct masked line with support above one.

    Every other line is its own template. Fields are shuffled as hashes, and only those shared by multiple lines are
    joined back.
    """
    tokens = shapes.selectExpr("leaf", "shape", "split(masked, ' ') AS tokens")
    fields = tokens.selectExpr(
        "leaf", "shape", "size(tokens) AS width", "posexplode(tokens) AS (place, token)"
    )
    # A masked token is counted like any other, but is never a constant part of the template.
    constant_position = f"IF(token = '{WILDCARD}', NULL, place) AS place"
    fields = fields.selectExpr(
        "shape", "width", "xxhash64(leaf, place, token) AS field", constant_position
    )
    votes = materialize(
        fields.groupBy("field").agg(expr("count(*) AS votes")).where("votes > 1")
    )
    min_matching = _min_matching_fields_sql(tree)
    supported = (
        Lookup(votes, "field")
        .attach(fields)
        .where("votes IS NOT NULL")
        .groupBy("shape", "width")
        .agg(expr("collect_list(struct(place, field, votes)) AS shared"))
        .where(f"size(shared) >= {min_matching}")
        .selectExpr(
            "*",
            f"explode(slice(sort_array(shared.votes, false), {min_matching}, 1)) AS support",
        )
    )
    constant_fields = "sort_array(filter(shared, one -> one.place IS NOT NULL AND 2 * one.votes > support)) AS kept"
    return supported.selectExpr("shape", "width", constant_fields).selectExpr(
        "shape", "xxhash64(width, kept.field) AS template_id", "kept.place AS constant"
    )
