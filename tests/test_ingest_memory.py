"""Tests that ingestion memory stays bounded regardless of how many record files a task reads."""

import tracemalloc

import pyarrow as pa

from gradloom.sources.frames import _scan_batches


def test_scan_batches_copies_one_file_at_a_time():
    # Synthetic corrupt files: the first length checksum in each is invalid.
    n_files, file_size = 200, 100_000
    file_row = {
        "file_name": "damaged",
        "shard": 0,
        "file_bytes": b"\x01" * file_size,
        "path": None,
    }
    file_row |= {"first_offset": 0, "end_offset": file_size, "first_record_no": 0}
    batch = pa.RecordBatch.from_pylist(
        [{"file_id": k, **file_row} for k in range(n_files)]
    )
    tracemalloc.start()
    try:
        [frames] = _scan_batches([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert frames["status"].to_pylist() == ["bad_length"] * n_files
    assert peak_bytes < n_files * file_size / 10
