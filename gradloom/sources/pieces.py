"""Split large record files at frame boundaries, so that multiple tasks can read one file.

The format has no sync markers: frame boundaries are only known by following length prefixes from byte 0.
However, each header has its own checksum, so a task can guess the first frame offset in a byte range
and scan speculatively from there. A guess is confirmed when the previous split ends exactly there.
Wrong guesses are rare (after corruption, or inside a payload with nested frames) and are rescanned from
the correct offset. The splits therefore contain exactly the frames that a sequential read would reach.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gradloom.execution import get_shuffle_partitions, repartition_by_keys
from gradloom.sources.framing import FRAME_OVERHEAD, FrameReader

SPLIT_BYTES = 128 << 20


def plan_file_splits(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per split, given non-empty files with a ``path`` and a ``file_size``.

    A split contains the frames starting in ``[first_offset, end_offset)``. ``first_record_no`` is the
    index of its first frame within the file.
    """
    starts = files.selectExpr(
        "*", f"explode(sequence(0L, file_size - 1, {split_bytes}L)) AS first_offset"
    )
    ranges = repartition_by_keys(starts, "path", "first_offset").selectExpr(
        "*",
        f"least(first_offset + {split_bytes}L, file_size) AS end_offset",
        "bigint(NULL) AS first_record_no",
        "bigint(NULL) AS n_frames",
        "bigint(NULL) AS next_offset",
    )
    # Groups stay small: each holds one file's range metadata (one row per ``split_bytes``) and no file content.
    splits = (
        ranges.mapInArrow(_guess_split_offsets, ranges.schema)
        .groupBy("path")
        .applyInArrow(_reconcile_splits, ranges.schema)
    )
    partitioned_splits = splits.repartitionByRange(
        get_shuffle_partitions(files.sparkSession), "path", "first_offset"
    )
    return partitioned_splits.drop("n_frames", "next_offset")


def _guess_split_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each byte range from its first candidate frame header."""
    for batch in batches:
        scanned = []
        for split in batch.to_pylist():
            with FrameReader.open(None, split["path"]) as reader:
                scanned.append(
                    _scan_split(
                        reader,
                        split,
                        reader.guess_frame_start(
                            split["first_offset"], split["end_offset"]
                        ),
                    )
                )
        yield pa.RecordBatch.from_pylist(scanned, batch.schema)


def _reconcile_splits(guesses: pa.Table) -> pa.Table:
    """Validate one file's splits in order from byte 0, correct wrong start offsets, and assign record numbers."""
    splits, offset, record_no = [], 0, 0
    for split in guesses.sort_by("end_offset").to_pylist():
        if offset is None or offset >= split["end_offset"]:
            continue
        if offset != split["first_offset"]:
            with FrameReader.open(None, split["path"]) as reader:
                split = _scan_split(reader, split, offset)
        splits.append(split | {"first_record_no": record_no})
        offset = split["next_offset"]
        record_no = record_no + split["n_frames"]
    return pa.Table.from_pylist(splits, guesses.schema)


def _scan_split(reader: FrameReader, split: dict, first_offset: int) -> dict:
    """Return the split as scanned from ``first_offset``. ``next_offset`` is None if corruption stops the scan.

    A file's last split is skipped because nothing depends on its frames, so a single-split file is not read twice.
    """
    if split["end_offset"] == split["file_size"]:
        return split | {
            "first_offset": first_offset,
            "n_frames": 0,
            "next_offset": None,
        }
    n_frames, next_offset = 0, first_offset
    for offset, status, length in reader.headers(first_offset, split["end_offset"]):
        n_frames += 1
        next_offset = offset + FRAME_OVERHEAD + length if status == "ok" else None
    return split | {
        "first_offset": first_offset,
        "n_frames": n_frames,
        "next_offset": next_offset,
    }
