"""Command-line interface for the corpus jobs: ``python -m gradloom.llm <job> <input> <output>``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradloom.llm.jaccard_join import JaccardJoin
from gradloom.llm.language_id import LanguageIdentifier
from gradloom.llm.line_templates import LineTemplates, TemplateTree
from gradloom.llm.mixing import mix_sources, with_sizes
from gradloom.llm.neighbours import TreeIndex
from gradloom.llm.ngram_model import NgramModel
from gradloom.llm.pii import PersonalDataDetector, redact
from gradloom.llm.pii_examples import generate_labelled_examples
from gradloom.llm.quality import score_quality
from gradloom.llm.secret_scan import get_common_words, find_secrets
from gradloom.llm.sentence_pieces import SentencePieceTokenizer

Job = Callable[[DataFrame, argparse.Namespace], DataFrame | None]

_JOBS: dict[str, tuple[Job, dict[str, dict]]] = {}


def _job(name: str, **options: dict) -> Callable[[Job], Job]:
    """Register a job under ``name`` with the ``argparse`` settings of its options."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_job("train-model")
def _train_model(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a trigram model on all texts and write it to the output directory."""
    NgramModel.train(docs, args.output)


@_job("score", model={"required": True, "help": "folder that train-model wrote"})
def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute each document's log10 probability under a trigram model."""
    return NgramModel(docs.sparkSession, args.model).score(docs)


@_job("quality", false_alarms={"type": float, "default": 0.001})
def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Flag documents that are outliers within their language and source."""
    return score_quality(docs, args.false_alarms)


@_job(
    "language",
    labelled={"help": "table of text and lang to learn from (default: the input)"},
)
def _language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Identify each document's language and flag documents that match no known language."""
    return LanguageIdentifier.train(
        docs.sparkSession.read.parquet(args.labelled or args.input)
    ).predict(docs)


@_job(
    "neighbours",
    queries={"required": True, "help": "table of vec_id and embedding"},
    k={"type": int, "default": 20},
    recall={"type": float, "default": 0.95},
)
def _neighbours(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the input vectors with the largest inner product for each query."""
    return TreeIndex(embeddings).search(
        embeddings.sparkSession.read.parquet(args.queries), args.k, args.recall
    )


@_job(
    "drop-lines",
    min_documents={"type": int, "default": 5},
    keep_first={"action": "store_true"},
)
def _drop_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    return LineTemplates(
        docs, TemplateTree(min_documents=args.min_documents)
    ).drop_recurring(args.keep_first)


@_job("deduplicate", threshold={"type": float, "default": 0.8})
def _deduplicate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return JaccardJoin(docs, args.threshold).representatives()


@_job(
    "mix",
    weights={"required": True, "help": "table of source and weight"},
    scale={"type": float, "default": 1.0},
    most_repeats={"type": int, "default": 2},
    seed={"type": int, "default": 0},
)
def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute how many copies of each document to sample for the given source weights."""
    weights = docs.sparkSession.read.parquet(args.weights)
    return mix_sources(
        with_sizes(docs), weights, args.scale, args.most_repeats, args.seed
    )


@_job(
    "redact",
    labelled={
        "help": "table of text and true spans to learn from (default: made-up sentences)"
    },
)
def _redact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Redact PII by replacing each span with its entity type."""
    spark = docs.sparkSession
    labelled = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else generate_labelled_examples(spark)
    )
    return redact(PersonalDataDetector.train(labelled).find(docs))


@_job("secrets")
def _secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Scan documents for secrets such as keys and passwords."""
    return find_secrets(docs, get_common_words(docs))


@_job(
    "encode",
    model={"help": "SentencePiece model file (default: the one in TOKENIZER_DIR)"},
)
def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return SentencePieceTokenizer(args.model).encode(docs).drop("text")


@_job(
    "decode",
    model={"help": "SentencePiece model file (default: the one in TOKENIZER_DIR)"},
)
def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each array of token ids with its decoded text."""
    return SentencePieceTokenizer(args.model).decode(encoded).drop("ids")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gradloom.llm")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="Parquet table")
        subparser.add_argument("output", help="new folder for the result")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gradloom {args.job}").getOrCreate()
    result = _JOBS[args.job][0](spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
