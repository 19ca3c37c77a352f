"""Find near-duplicate documents with MinHash LSH over word n-grams and group them into duplicate classes.

Documents with identical shingles are first deduplicated into one member. Members are then shuffled by band hash, and
each bucket is keyed by its smallest member, the anchor. Buckets with the same anchor are verified together, so each
text is shuffled about once rather than once per band. Large anchor groups are split into blocks, and each pair of
blocks forms a tile that can be processed independently.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull

from gradloom.execution import repartition_by_keys
from gradloom.llm.frames import (
    with_computed_columns,
    document_key,
    map_batches,
    matrix_to_list_column,
    materialize,
    temp_column_name,
    join_lookup,
)
from gradloom.llm.jaccard_tiles import LINK_SCHEMA, verify_tiles
from gradloom.llm.minhash import Banding, shingles
from gradloom.operators.components import connected_components
from gradloom.operators.lookup import Lookup

# Approximate shingle budget per row of block capacity, so blocks of long texts contain fewer rows.
_SHINGLES_PER_BLOCK_ROW = 512


class JaccardJoin:
    """A self-join that links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The numbers of bands and rows per band are chosen, within ``max_hashes``, so that a pair exactly at the threshold
    becomes a candidate with probability ``recall``, and more similar pairs with higher probability. Every candidate
    is verified on its full shingle sets, and neither bucket sizes nor matches per document are capped. A class is a
    connected component of linked documents.

    Tokenization preserves case and punctuation. A text with fewer than ``shingle_size`` words is a single shingle,
    and a null text or one without words never matches. Every row counts as a document, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and an empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_size: int = 5,
        recall: float = 0.9999,
        max_hashes: int = 256,
        block_rows: int = 1024,
    ) -> None:
        self._docs = docs
        self.banding = Banding.for_recall(threshold, recall, max_hashes)
        self._signed = materialize(
            _compute_signatures(docs, self.banding, shingle_size)
        )
        members_df = materialize(
            self._signed.where("n_shingles > 0")
            .groupBy("member")
            .agg(
                expr("count(*) AS copies"),
                expr("min(struct(doc_id IS NULL AS no_id, doc_id, document)) AS first"),
                expr("any_value(n_shingles) AS n_shingles"),
                expr("any_value(bands) AS bands"),
            )
        )
        tiles_df = _assign_tiles(
            docs,
            materialize(_build_bucket_memberships(members_df)),
            members_df,
            block_rows,
        )
        links_df = materialize(
            map_batches(
                tiles_df,
                lambda batches: verify_tiles(batches, shingle_size, threshold),
                LINK_SCHEMA,
            )
        )
        self._linked = Lookup(
            materialize(_assign_duplicate_classes(members_df, links_df)), "member"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other matching rows) for each input row.

        ``class_id`` is the smallest ``doc_id`` in the class, and is null only if all of its IDs are null.
        """
        return self._linked.attach(self._signed.select("doc_id", "member")).selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0L) AS n_links",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping exactly one row per class: the one with the smallest ``doc_id``."""
        keep_col = temp_column_name()
        key_col = temp_column_name()
        linked_df = self._linked.attach(
            self._signed.select("document", "member")
        ).where("n_links IS NOT NULL")
        keep_flags_df = materialize(
            linked_df.selectExpr(
                "document", f"document = representative AS {keep_col}"
            ).distinct()
        )
        flagged_df = join_lookup(self._docs, document_key(), keep_flags_df, "document")
        deduplicated_df = (
            flagged_df.where(keep_col)
            .withColumn(key_col, document_key())
            .dropDuplicates([key_col])
            .drop(key_col)
        )
        return flagged_df.where(isnull(keep_col)).union(deduplicated_df).drop(keep_col)


def _compute_signatures(
    docs: DataFrame, banding: Banding, shingle_size: int
) -> DataFrame:
    """Compute each row's band hashes and ``member``, a digest that identifies texts with the same shingles."""

    def hash_texts(texts: pa.Array) -> list:
        shingle_sets = shingles(texts, shingle_size)
        return [
            shingle_sets.totals(shingle_sets.values),
            shingle_sets.sizes,
            matrix_to_list_column(banding.band_hashes(shingle_sets)),
        ]

    keyed_df = docs.select(
        col("doc_id").cast("bigint"), document_key().alias("document"), "text"
    )
    return with_computed_columns(
        keyed_df, hash_texts, "member bigint, n_shingles bigint, bands array<bigint>"
    ).drop("text")


def _build_bucket_memberships(members_df: DataFrame) -> DataFrame:
    """Return one row per (anchor, member) pair, listing the bands in which the member is in that anchor's bucket."""
    exploded_df = members_df.selectExpr(
        "member", "n_shingles", "posexplode(bands) AS (band, bucket)"
    )
    buckets_df = exploded_df.groupBy("bucket").agg(
        expr("min(member) AS anchor"), expr("count(*) AS n")
    )
    anchor_lookup = Lookup(materialize(buckets_df.where("n > 1").drop("n")), "bucket")
    matched_df = anchor_lookup.attach(exploded_df).where("anchor IS NOT NULL")
    return matched_df.groupBy("anchor", "member", "n_shingles").agg(
        collect_list("band").alias("owned")
    )


def _assign_tiles(
    docs: DataFrame, memberships_df: DataFrame, members_df: DataFrame, block_rows: int
) -> DataFrame:
    """Join memberships to their texts and replicate each to every tile ``(anchor, low, high)`` containing its block."""
    weight_expr = f"greatest(count(*), sum(least(n_shingles / {_SHINGLES_PER_BLOCK_ROW}, {block_rows})))"
    large_groups_df = (
        memberships_df.groupBy("anchor")
        .agg(expr(f"int(ceil({weight_expr} / {block_rows})) AS blocks"))
        .where("blocks > 1")
    )
    with_blocks_df = (
        Lookup(materialize(large_groups_df), "anchor")
        .attach(memberships_df.drop("n_shingles"))
        .fillna({"blocks": 1})
    )

    candidates_df = materialize(
        members_df.join(memberships_df, "member", "left_semi").select(
            "first.document", "member", "copies", "bands"
        )
    )
    keyed_df = docs.select(document_key().alias("document"), "text")
    texts_df = (
        Lookup(candidates_df.select("document", "member"), "document")
        .attach(keyed_df)
        .where("member IS NOT NULL")
    )
    tiles_df = (
        texts_df.dropDuplicates(["member"])
        .join(candidates_df.drop("document"), "member")
        .join(with_blocks_df, "member")
        .selectExpr(
            "*",
            "int(pmod(member, blocks)) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select(
            "anchor",
            "low",
            "high",
            "block",
            "member",
            "copies",
            "bands",
            "owned",
            "text",
        )
    )
    return repartition_by_keys(tiles_df, "anchor", "low", "high").sortWithinPartitions(
        "anchor", "low", "high"
    )


def _assign_duplicate_classes(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_id`` and the class ``representative`` for members with exact or near duplicates."""
    components_df = connected_components(
        links_df.selectExpr("member AS a", "linked_to AS b")
    ).toDF("member", "root")
    link_counts_df = links_df.groupBy("member").agg(F.sum("n_links").alias("partners"))
    linked_df = materialize(
        members_df.select("member", "copies", "first")
        .join(link_counts_df, "member", "left")
        .join(components_df, "member", "left")
        .selectExpr(
            "member",
            "first",
            "nvl(root, member) AS root",
            "copies - 1 + nvl(partners, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    representatives_df = linked_df.groupBy("root").agg(F.min("first").alias("first"))
    classes_df = materialize(
        representatives_df.selectExpr(
            "root", "first.doc_id AS class_id", "first.document AS representative"
        )
    )
    return Lookup(classes_df, "root").attach(linked_df.drop("first")).drop("root")
