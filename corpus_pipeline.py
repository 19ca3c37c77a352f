"""Convert raw documents to token ids: language filtering, line and document deduplication, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``, the output of the previous stage. All but the
last preserve the input schema, including any extra columns. Texts are never truncated, and an empty input produces
an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from gradloom.llm.frames import materialize
from gradloom.llm.jaccard_join import JaccardJoin
from gradloom.llm.language_id import LanguageIdentifier
from gradloom.llm.line_templates import LineTemplates
from gradloom.llm.mixing import with_sizes
from gradloom.llm.queries import read_documents, standard_mix
from gradloom.llm.sentence_pieces import SentencePieceTokenizer


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from ``lang``, or whose text is null or has no letters.

    Rows with a null ``lang`` are excluded from training but still classified. Identical texts get the same result.
    """
    predictions = LanguageIdentifier.train(docs).predict(
        _pack_unused_columns(docs, "text")
    )
    return _unpack_columns(predictions.where("NOT rejected"), docs, "text")


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the document with the smallest id, so one copy of duplicated text remains.

    Documents that become blank are dropped, and ``n_chars`` is recomputed for modified texts. Null and blank texts
    pass through unchanged, as do exact duplicate rows, which the next stage removes.
    """
    cleaned = LineTemplates(
        _pack_unused_columns(docs, "doc_id", "text")
    ).drop_recurring(keep_first=True)
    if "n_chars" in docs.columns:
        length = expr("IF(n_dropped > 0, length(text), rest.n_chars)").cast(
            docs.schema["n_chars"].dataType
        )
        cleaned = cleaned.withColumn("rest", col("rest").withField("n_chars", length))
    return _unpack_columns(
        cleaned.where(r"n_dropped = 0 OR text RLIKE r'\S'"), docs, "doc_id", "text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts that are null or have no words are kept."""
    return JaccardJoin(docs).representatives()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting each document 0, 1 or 2 times. Null sources count as a single source."""
    mixed = standard_mix(
        with_sizes(_pack_unused_columns(docs, "doc_id", "source", "text"))
    )
    repeated = mixed.withColumn("copy", expr("explode(array_repeat(0, int(copies)))"))
    return _unpack_columns(repeated, docs, "doc_id", "source", "text")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, SentencePiece ``ids`` and ``n_tokens``. Null texts get null ids."""
    encoded = SentencePieceTokenizer().encode(
        docs.select("doc_id", "lang", "source", "text")
    )
    return encoded.selectExpr(
        "doc_id", "lang", "source", "ids", "coalesce(array_size(ids), 0L) AS n_tokens"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_recurring_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, with a Parquet table in the checkpoint folder after each."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_unused_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Select ``used_cols`` and pack all other columns into the ``rest`` struct so operators cannot overwrite them."""
    return docs.select(
        *used_cols,
        struct(
            *(_quote_identifier(name) for name in docs.columns if name not in used_cols)
        ).alias("rest"),
    )


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, *used_cols: str
) -> DataFrame:
    return packed_df.select(
        *(
            name if name in used_cols else f"rest.{_quote_identifier(name)}"
            for name in docs.columns
        )
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the ids")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)
