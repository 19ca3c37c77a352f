"""Predefined corpus queries. Each takes a SparkSession and a directory containing ``documents`` and ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, expr, isnull, lit

from gradloom.llm import pii_candidates
from gradloom.llm.frames import BATCH_BYTES, materialize
from gradloom.llm.jaccard_join import JaccardJoin
from gradloom.llm.language_id import LanguageIdentifier
from gradloom.llm.line_templates import LineTemplates
from gradloom.llm.mixing import mix_sources, with_sizes
from gradloom.llm.neighbours import TreeIndex
from gradloom.llm.ngram_model import NgramModel
from gradloom.llm.pii import PersonalDataDetector
from gradloom.llm.pii_examples import generate_labelled_examples
from gradloom.llm.quality import flag_outliers
from gradloom.llm.secret_scan import PATTERN_KINDS, get_common_words, find_secrets
from gradloom.llm.sentence_pieces import SentencePieceTokenizer
from gradloom.llm.text_statistics import with_statistics
from gradloom.operators.ordering import number_rows
from gradloom.sources.files import SharedPath

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Text processing is CPU-heavy, so a single small file is repartitioned across all cores."""
    docs = spark.read.parquet(path := f"{data_dir}/documents.parquet")
    if (
        len(docs.inputFiles()) == 1
        and BATCH_BYTES < SharedPath(spark, path).n_bytes() <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 5)
    model = NgramModel.train(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.shape.train_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base rules and the language/source outlier check."""
    stats_df = with_statistics(
        read_documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flag_outliers(materialize(stats_df.drop("text"))).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using character models trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.train(docs.where(~is_held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of every 20th vector, excluding the vector itself."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return TreeIndex(embeddings).search(embeddings.where("vec_id % 20 = 0"), k=20)


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents.

    Lines of ten or more words are removed once two distinct texts share their template, but are kept in the first.
    """
    return LineTemplates(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop_recurring()


def standard_mix(sized_df: DataFrame) -> DataFrame:
    """Mix to 150% of the input size with at most two repeats. Weights cycle 3, 1, 2 by source name, nulls last."""
    sources = sized_df.select("source", isnull("source").alias("is_null")).distinct()
    weights = number_rows(sources, ["is_null", "source"]).rows.selectExpr(
        "source", "array(3, 1, 2)[int(position % 3)] AS weight"
    )
    return mix_sources(sized_df, weights, scale=1.5, most_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    sized_df = materialize(
        with_sizes(
            read_documents(spark, data_dir).select("doc_id", "source", "text")
        ).drop("text")
    )
    return standard_mix(sized_df).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the validated spans, plus all spans sorted by kind and start."""
    detector = PersonalDataDetector.train(generate_labelled_examples(spark))
    spans_df = detector.find(read_documents(spark, data_dir).select("doc_id", "text"))
    spans_by_kind = concat(
        *(
            expr(f"filter(spans, span -> span.kind = '{kind}')")
            for kind in pii_candidates.KINDS
        )
    )
    kinds = [rule.kind for rule in pii_candidates.RULES]
    return _build_span_report(
        spans_df.withColumn("spans", spans_by_kind), "span.proven", kinds
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, plus all spans sorted by start and kind."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _build_span_report(
        find_secrets(docs, get_common_words(docs)),
        f"span.kind IN {PATTERN_KINDS}",
        PATTERN_KINDS,
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode to the exact text."""
    encoded_df = SentencePieceTokenizer().encode_verified(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "coalesce(array_size(ids), 0L) AS n_tokens", "round_trip"
    )


def _build_span_report(
    spans_df: DataFrame, base_predicate: str, kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "doc_id", "spans", f"filter(spans, span -> {base_predicate}) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
