"""Sampling order of examples: cycling, epochs, shuffled batches and test windows.

A draw is one use of an example, and ``seq`` is its 0-based index within a worker. A batch can contain
the same example twice, so downstream steps identify draws by position, never by example id.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from gradloom.arithmetic import ceil_div
from gradloom.functions.seeded import shuffle_key
from gradloom.layout import ShardLayout
from gradloom.operators.ordering import NumberedRows, number_rows, with_running_total
from gradloom.sources.tables import create_local_dataframe

EXAMPLE_ORDER = ("shard", "example_id")
RECORD_ORDER = ("shard", "file_id", "record_no")

SHUFFLE_BUFFER = 10_000
TEST_WINDOW = 10_000

# Above this many epochs, a small group is repartitioned across tasks before its rows are fully replicated.
_EPOCHS_PER_TASK = 64

# Files are reordered in chunks of this many examples, so that a large file does not become a hot key.
_STRETCH = 4096


def number_by_worker(
    train_df: DataFrame, order_by: Sequence[str] = EXAMPLE_ORDER
) -> NumberedRows:
    """Number each worker's examples in storage order."""
    return number_rows(train_df, order_by, "worker")


def cycle(data: NumberedRows, n_draws: int) -> DataFrame:
    """Generate ``n_draws`` draws per group by cycling through its rows, adding ``epoch`` and ``seq``."""
    return _repeat_by_epoch(
        data, str(n_draws), ceil_div(n_draws, min(data.sizes.values(), default=1))
    )


def cycle_to_full_batches(data: NumberedRows, batch_size: int) -> DataFrame:
    """Draw every row once, then pad each group's last batch by wrapping around to its first rows."""
    n_draws_sql = f"(group_size + {batch_size - 1}) div {batch_size} * {batch_size}"
    return _repeat_by_epoch(
        data, n_draws_sql, 1 + ceil_div(batch_size, min(data.sizes.values(), default=1))
    )


def reshuffled_cycle(data: NumberedRows, n_draws: int, seed: int) -> DataFrame:
    """Like ``cycle``, but shuffle each worker's file order in every epoch.

    Row order within a file is preserved. If there is no ``file_id`` column, each shard is treated as one file.
    """
    file_keys = [name for name in ("shard", "file_id") if name in data.rows.columns]
    chunk_keys = ["worker", "epoch", *file_keys, "stretch"]
    padded_draws_sql = f"({n_draws} + group_size - 1) div group_size * group_size"
    draws = _repeat_by_epoch(
        data, padded_draws_sql, ceil_div(n_draws, min(data.sizes.values(), default=1))
    )
    draws = draws.withColumn("stretch", expr(f"position div {_STRETCH}"))
    chunks = draws.groupBy(*chunk_keys).agg(
        expr("count(*) AS size"), expr("max(seq) + 1 AS stored_end")
    )
    with_sort_key = chunks.withColumn("turn", shuffle_key(seed, "epoch", *file_keys))
    end_offsets = with_running_total(
        with_sort_key,
        "size",
        "shuffled_end",
        ["epoch", "turn", *file_keys, "stretch"],
        ["worker"],
    )
    with_shift = draws.join(
        end_offsets.selectExpr(*chunk_keys, "shuffled_end - stored_end AS shift"),
        chunk_keys,
    )
    reordered = (
        with_shift.withColumn("seq", expr("seq + shift"))
        .where(f"seq < {n_draws}")
        .drop("stretch", "shift")
    )
    # Co-locate consecutive draws again; otherwise every task would write a file for every stage of a run.
    return reordered.repartition("worker", expr(f"seq div {SHUFFLE_BUFFER}"))


def _repeat_by_epoch(
    data: NumberedRows, n_draws_sql: str, max_epochs: int
) -> DataFrame:
    """Repeat each row once per epoch in which it is drawn. ``n_draws_sql`` gives the number of draws in its group."""
    rows = data.rows.where(f"position < {n_draws_sql}")
    first_epoch = "0L"
    last_epoch = f"({n_draws_sql} - 1 - position) div group_size"
    if max_epochs > _EPOCHS_PER_TASK:
        stride = math.isqrt(max_epochs)
        range_starts = rows.selectExpr(
            "*", f"explode(sequence(0L, {last_epoch}, {stride}L)) AS first_lap"
        )
        rows = range_starts.repartition(
            "first_lap", expr(f"position div {SHUFFLE_BUFFER}")
        )
        first_epoch = "first_lap"
        last_epoch = f"least(first_lap + {stride - 1}, {last_epoch})"
    repeated = rows.selectExpr(
        "*", f"explode(sequence({first_epoch}, {last_epoch})) AS lap"
    )
    return repeated.selectExpr(
        *data.rows.columns, "int(lap) AS epoch", "lap * group_size + position AS seq"
    )


def reshuffled_epochs(
    examples: DataFrame,
    layout: ShardLayout,
    epochs: int,
    seed: int,
    order_by: Sequence[str] = ("example_id",),
) -> DataFrame:
    """Generate draws for the given number of ``epochs``, shuffling each worker's shard order in every epoch.

    Row order within a shard is preserved, so only the shard start offsets are shuffled. That table
    has one row per training shard and epoch.
    """
    data = number_rows(layout.training(examples), order_by, "shard")
    shards = layout.training(
        create_local_dataframe(
            examples.sparkSession, data.sizes.items(), "shard int, size bigint"
        )
    )
    shard_window = Window.partitionBy("worker").orderBy(
        "epoch", shuffle_key(seed, "epoch", "shard"), "shard"
    )
    start_offsets = shards.selectExpr(
        "*", f"explode(sequence(0, {epochs - 1})) AS epoch"
    ).select(
        "shard",
        "epoch",
        (F.sum("size").over(shard_window) - col("size")).alias("start"),
    )
    # The broadcast size is bounded by the layout and ``epochs``, regardless of data volume.
    draws = data.rows.join(broadcast(start_offsets), "shard")
    return draws.selectExpr(
        *examples.columns, "worker", "epoch", "start + position AS seq"
    )


def assign_batches(
    draws: DataFrame, batch_size: int, index_col: str = "seq"
) -> DataFrame:
    """Batch draws by consecutive ``index_col`` values, adding a 1-based ``step`` and a 0-based ``slot``."""
    return draws.selectExpr(
        "*",
        f"{index_col} div {batch_size} + 1 AS step",
        f"int({index_col} % {batch_size}) AS slot",
    )


def shuffle_batches(
    draws: DataFrame, batch_size: int, seed: int, buffer_size: int = SHUFFLE_BUFFER
) -> DataFrame:
    """Shuffle each worker's draws one buffer at a time, then split them into batches.

    No draw moves more than ``buffer_size`` positions, and no task sorts more rows than that at once.
    """
    buffer_id = expr(f"seq div {buffer_size}")
    shuffle_window = Window.partitionBy("worker", buffer_id).orderBy(
        shuffle_key(seed, "worker", "seq"), "seq"
    )
    shuffled = draws.withColumn(
        "place", buffer_id * buffer_size + row_number().over(shuffle_window) - 1
    )
    return assign_batches(shuffled, batch_size, "place").drop("place")


def holdout_windows(
    holdout: NumberedRows, n_evals: int, window_size: int = TEST_WINDOW
) -> DataFrame:
    """Assign the next ``window_size`` examples (``slot``) to each evaluation (``eval_no``), wrapping around."""
    draws = cycle(holdout, n_evals * window_size)
    return draws.selectExpr(
        "*", f"seq div {window_size} AS eval_no", f"int(seq % {window_size}) AS slot"
    )


def count_window_occurrences(
    eval_no: int | str, window_size: int = TEST_WINDOW
) -> Column:
    """Count how many times ``holdout_windows`` assigns a numbered example to the given evaluation.

    Weighting by this count lets each example be scored only once, even if a small holdout set wraps around many times.
    """

    def count_draws_before(window_no: str) -> str:
        return f"(bigint({window_no}) * {window_size} + group_size - 1 - position) div group_size"

    return expr(
        f"{count_draws_before(f'{eval_no} + 1')} - {count_draws_before(str(eval_no))}"
    )
