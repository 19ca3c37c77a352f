"""Train on record files for several epochs, reshuffling the file order each epoch. Batch size scales with the data.

The output folder contains the ``ingested`` records, the file schedule in ``plan``, ``snapshots``, the training
``losses`` and the CSV log ``errors``. Rerunning the job resumes it; different input or settings are rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, expr

from gradloom.execution import cached, in_background
from gradloom.functions.logistic import loss
from gradloom.functions.seeded import shuffle_key
from gradloom.layout import DEFAULT_LAYOUT, ShardLayout
from gradloom.operators.draws import RECORD_ORDER
from gradloom.operators.evaluation import ROUNDING_MARGIN, summarize_predictions
from gradloom.operators.gradients import (
    apply_updates,
    gradients_from_scored,
    scale_learning_rate,
    score_for_gradients,
)
from gradloom.operators.models import zero_model
from gradloom.operators.ordering import number_rows
from gradloom.operators.scoring import build_feature_sampler, margins
from gradloom.plans.ingest import RECORD_SCHEMA, ingest_record_files
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath, claim_folder, publish
from gradloom.sources.tables import read_folder, create_local_dataframe, write_table
from gradloom.sources.versions import VersionStore

_FILE_KEY = ["shard", "file_id"]
_ORDER_SCHEMA = "epoch int, shard int, file_id bigint, worker int, n_examples bigint, place bigint, step bigint"


def build_file_schedule(
    training: DataFrame, epochs: int, steps_per_epoch: int, seed: int
) -> DataFrame:
    """Assign each file a random position (``place``) among its worker's files and a training ``step``, per epoch."""
    files = training.groupBy("worker", *_FILE_KEY).agg(expr("count(*) AS n_examples"))
    file_epochs = files.selectExpr(
        "*", f"explode(sequence(0, {epochs - 1})) AS epoch"
    ).withColumns(
        {
            "draw": shuffle_key(seed, "epoch", *_FILE_KEY),
            "lap": expr(f"worker * {epochs} + epoch"),
        }
    )
    step = f"1 + {steps_per_epoch} * epoch + {steps_per_epoch} * position div group_size AS step"
    ranked = number_rows(file_epochs, ["draw", *_FILE_KEY], "lap").rows
    return ranked.selectExpr(
        "epoch", *_FILE_KEY, "worker", "n_examples", "position AS place", step
    )


def train_epochs(
    files: DataFrame,
    output: str,
    layout: ShardLayout = DEFAULT_LAYOUT,
    rate: float = 0.1,
    epochs: int = 3,
    steps_per_epoch: int = 5,
    seed: int = 0,
    stop_after: int | None = None,
) -> DataFrame:
    """Train from zero weights. Each step is a distributed join and aggregation, with ``rate`` scaled to its batch size.

    Returns one row per epoch and file: its position and step, the mean ``train_loss`` of its examples before that
    step, and the ``test_errors`` on the full holdout set after it. ``stop_after`` ends the run after the given step.
    """
    if min(epochs, steps_per_epoch) < 1:
        raise ValueError("epochs and steps_per_epoch must be at least 1")
    spark = files.sparkSession
    settings = {
        "layout": layout,
        "rate": rate,
        "epochs": epochs,
        "steps_per_epoch": steps_per_epoch,
        "seed": seed,
    }
    folder = claim_folder(SharedPath(spark, output), job="train_epochs", **settings)
    examples = ingest_record_files(
        layout.used(files), str(folder / "ingested"), layout.num_features
    ).examples

    def write_plan(staging: SharedPath) -> None:
        schedule = write_table(
            build_file_schedule(
                layout.training(examples), epochs, steps_per_epoch, seed
            ),
            staging / "orders",
        )
        write_table(
            examples.join(schedule.select(*_FILE_KEY, "step"), _FILE_KEY),
            staging / "draws",
            ["step"],
        )

    publish(folder / "plan", write_plan)
    schedule = read_folder(folder / "plan/orders", _ORDER_SCHEMA)
    batches = read_folder(folder / "plan/draws", f"{RECORD_SCHEMA}, step bigint")
    batch_sizes = dict(schedule.groupBy("step").sum("n_examples").collect())
    snapshots = VersionStore(folder / "snapshots")
    log = CsvLog(folder / "errors")
    losses = VersionStore(
        folder / "losses", schema="shard int, file_id bigint, train_loss double"
    )
    # Two weight lookups per step: one for the batch, whose margins give both losses and gradients, and one to evaluate.
    n_lookups = 2 * epochs * steps_per_epoch
    holdout = layout.holdout(examples)
    largest_batch = batches.where(
        f"step = {max(batch_sizes, key=batch_sizes.get, default=1)}"
    )
    train_sampler = build_feature_sampler(largest_batch, n_lookups)
    test_sampler = build_feature_sampler(holdout, n_lookups)

    def train_step(step: int, current_model: DataFrame) -> None:
        with cached(
            score_for_gradients(
                batches.where(f"step = {step}"),
                current_model,
                RECORD_ORDER,
                traffic=train_sampler,
            )
        ) as scored:
            losses.publish(
                step, scored.groupBy(*_FILE_KEY).agg(avg(loss()).alias("train_loss"))
            )
            gradients = gradients_from_scored(
                scored,
                scale_learning_rate(batch_sizes.get(step, 0), rate),
                RECORD_ORDER,
            )
            snapshots.publish(step, apply_updates(current_model, gradients))

    def evaluate_step(step: int, updated_model: DataFrame) -> None:
        scored_holdout = margins(
            holdout, updated_model, RECORD_ORDER, traffic=test_sampler
        )
        [(errors,)] = (
            summarize_predictions(scored_holdout, tolerance=ROUNDING_MARGIN)
            .select("errors")
            .collect()
        )
        log.append_once(step, [(step, errors)])

    model = zero_model(spark)
    with in_background(spark) as submit:
        for step in range(1, epochs * steps_per_epoch + 1 if batch_sizes else 1):
            if step not in snapshots or step not in losses:
                train_step(step, model)
            model = snapshots.read(step)
            if step not in log:
                submit(evaluate_step, step, model)
            if step == stop_after:
                break
    test_errors = create_local_dataframe(
        spark, log.lines(), "step bigint, test_errors bigint"
    )
    report = schedule.join(losses.read_many(), [*_FILE_KEY, "step"]).join(
        broadcast(test_errors), "step"
    )
    return report.select(
        "epoch",
        "file_id",
        "worker",
        "n_examples",
        "place",
        "step",
        "train_loss",
        "test_errors",
    )
