"""Parse a DataFrame of record files into frames, verifying every checksum."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradloom.sources.checksums import compute_checksums
from gradloom.sources.framing import FRAME_OVERHEAD, FrameReader
from gradloom.sources.pieces import SPLIT_BYTES, plan_file_splits

FRAME_SCHEMA = "file_id bigint, file_name string, shard int, record_no bigint, byte_offset bigint, status string, payload binary"

_FILE_COLUMNS = ("file_id", "file_name", "shard")
_BATCH_BYTES = 4 << 20


def scan_frames(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per reachable frame, with its position in the file and a ``status``.

    Scanning a file stops at ``truncated`` or ``bad_length``, because the next frame cannot be located,
    but continues after ``bad_payload``. Only ``ok`` frames have a payload.

    ``files`` must have ``file_id``, ``file_name``, ``shard`` and ``file_bytes``. A file too large to inline
    has a ``path`` and a ``file_size`` instead of its bytes, and is read in parallel splits.
    """
    inline_exprs = (
        *_FILE_COLUMNS,
        "file_bytes",
        "string(NULL) AS path",
        "0L AS first_offset",
    )
    inline_exprs += (
        "bigint(octet_length(file_bytes)) AS end_offset",
        "0L AS first_record_no",
    )
    if "path" in files.columns:
        splits = files.where("path IS NULL").selectExpr(*inline_exprs)
        large_file_splits = plan_file_splits(
            files.where("path IS NOT NULL"), split_bytes
        )
        splits = splits.union(large_file_splits.select(*splits.columns))
    else:
        splits = files.selectExpr(*inline_exprs)
    return splits.mapInArrow(_scan_batches, FRAME_SCHEMA)


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer frames across files into size-bounded batches and verify payload checksums per batch."""
    frames, buffered_bytes = [], 0
    for [split] in (
        batch.slice(row, 1).to_pylist()
        for batch in batches
        for row in range(len(batch))
    ):
        file_metadata = [split[column] for column in _FILE_COLUMNS]
        with FrameReader.open(split["file_bytes"], split["path"]) as reader:
            frame_iter = reader.frames(split["first_offset"], split["end_offset"])
            for record_no, (offset, status, payload, checksum) in enumerate(
                frame_iter, split["first_record_no"]
            ):
                frames.append(
                    (*file_metadata, record_no, offset, status, payload, checksum)
                )
                buffered_bytes += FRAME_OVERHEAD + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_verified_batch(frames)
                    frames, buffered_bytes = [], 0
    if frames:
        yield _build_verified_batch(frames)


def _build_verified_batch(frames: list[tuple]) -> pa.RecordBatch:
    (
        file_ids,
        file_names,
        shards,
        record_nos,
        offsets,
        statuses,
        payloads,
        stored_checksums,
    ) = zip(*frames)
    payloads = pa.array(payloads, pa.binary())
    statuses = pa.array(statuses)
    is_corrupt = pc.and_(
        pc.equal(statuses, "ok"),
        compute_checksums(payloads) != np.array(stored_checksums),
    )
    statuses = pc.if_else(is_corrupt, "bad_payload", statuses)
    return pa.record_batch(
        {
            "file_id": pa.array(file_ids, pa.int64()),
            "file_name": pa.array(file_names, pa.string()),
            "shard": pa.array(shards, pa.int32()),
            "record_no": pa.array(record_nos, pa.int64()),
            "byte_offset": pa.array(offsets, pa.int64()),
            "status": statuses,
            "payload": pc.if_else(pc.equal(statuses, "ok"), payloads, None),
        }
    )
