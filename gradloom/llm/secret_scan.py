"""Detect keys and passwords by pattern matching and by estimating the strength of values used as credentials."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gradloom.llm.frames import (
    BATCH_BYTES,
    with_computed_columns,
    broadcast,
    map_slices,
    materialize,
)
from gradloom.llm.guess_cost import MAX_WORD_LENGTH, PasswordStrengthModel

# Secrets detectable by format alone: kind -> (regex, minimum length of its capture group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*PATTERN_KINDS, "strong", "weak")

# Credential contexts: config settings, prose, CLI options, URLs and HTTP headers. The last matched group is the value.
_SECRET_KEY_PATTERN = "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`]*[^\s"'`,;.)]))"""
_CONTEXT_PATTERNS = (
    rf"""(?i)(?:{_SECRET_KEY_PATTERN})["']? *[:=]>? *{_VALUE_PATTERN}""",
    rf"(?i)\bpass(?:word|phrase|code) (?:is|was):? +{_VALUE_PATTERN}",
    rf"(?i)--(?:password|token|secret) +{_VALUE_PATTERN}",
    r"://[^\s:/@]+:([^\s@/]+)@",
    r"(?i)\bauthorization: *(?:bearer|basic) +([A-Za-z0-9+/_.=~-]+)",
)

# Credential placeholders: variable references, masked values, function calls and common example values.
_PLACEHOLDER = re.compile(
    r"\$[{(A-Z_]|[<{\[%]|[\w.]+[(\[]|(.)\1*+\Z|(?i:(?:none|null|true|false|example|redacted|changeme)\Z|your[_ -])"
)

_SPANS_SCHEMA = "spans array<struct<start: int, end: int, kind: string, log10_guesses: double, patterns: string>>"
_MIN_VALUE_LENGTH = 4


def get_common_words(docs: DataFrame, limit: int = 30_000) -> list[str]:
    """Return the ``limit`` most frequent words, lower-cased, to model a dictionary attack based on the corpus."""

    def count_words(batch: pa.RecordBatch) -> list[pa.Array]:
        words, counts = pc.value_counts(
            pc.list_flatten(pc.ascii_split_whitespace(batch["text"]))
        ).flatten()
        words = pc.utf8_lower(pc.ascii_trim(words, ".,;:!?\"'()"))
        is_valid = pc.match_substring_regex(words, rf"^\pL{{3,{MAX_WORD_LENGTH}}}$")
        return [words.filter(is_valid), counts.filter(is_valid)]

    partial_counts = map_slices(
        docs.select("text"),
        count_words,
        "word string, n bigint",
        slice_bytes=2 * BATCH_BYTES,
    )
    sort_cols = [desc("n"), "word"]
    top_words = materialize(
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return (
        top_words.toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])["word"]
        .to_pylist()
    )


def find_secrets(
    docs: DataFrame, ranked_words: Sequence[str] = (), strong_threshold: float = 10.0
) -> DataFrame:
    """Add ``spans``: structs of ``start``, ``end`` (in code points) and ``kind``, sorted by start and ``KINDS`` order.

    The kinds ``assign``, ``access`` and ``hex`` are detected by regex. In addition, each value in a credential context
    is segmented into the ``patterns`` that need the fewest guesses, using ``ranked_words`` as the dictionary. It is
    ``strong`` if ``log10_guesses`` is at least ``strong_threshold`` and ``weak`` otherwise. Placeholders and plain
    lower-case words, as in "the password is required", are ignored.

    Texts are scanned in full regardless of length, and null or empty texts have no spans. Rows are processed
    independently, an existing ``spans`` column is replaced, and empty input produces empty output.
    """
    model = broadcast(docs.sparkSession, PasswordStrengthModel(ranked_words))

    def scan_batch(texts: pa.Array) -> list[list]:
        spans = [set() for _ in range(len(texts))]
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for row, match in _search(texts, pattern):
                if len(match[1]) >= min_length:
                    spans[row].add((*match.span(), kind, None, None))
        for pattern in _CONTEXT_PATTERNS:
            for row, match in _search(texts, pattern):
                if classification := _classify_secret(
                    match[match.lastindex], model.value, strong_threshold
                ):
                    spans[row].add((*match.span(match.lastindex), *classification))
        return [
            [
                sorted(
                    row_spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1])
                )
                for row_spans in spans
            ]
        ]

    return with_computed_columns(docs, scan_batch, _SPANS_SCHEMA)


def _search(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Arrow prefilters the texts, so ``re`` only runs on the few that match."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _classify_secret(
    value: str, model: PasswordStrengthModel, strong_threshold: float
) -> tuple[str, float, str] | None:
    if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER.match(value):
        return None
    log10_guesses, segments = model.cheapest(value)
    patterns = "+".join(segment.pattern for segment in segments)
    if patterns == "word" and value.isalpha() and value.islower():
        return None
    return (
        "strong" if log10_guesses >= strong_threshold else "weak",
        log10_guesses,
        patterns,
    )
