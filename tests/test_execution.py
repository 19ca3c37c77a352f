"""Test background execution, settings, and recovery from task failures or cache loss. All failures are simulated."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from gradloom.execution import default_settings, in_background
from gradloom.plans import ingest
from gradloom.queries import records
from gradloom.sources.framing import FrameReader
from gradloom.sources.payloads import decode_payloads
from gradloom.sources.record_files import read_record_folder
from gradloom.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.failures import fail_first_task_attempt


def test_retried_tasks_ingest_each_record_once(spark, awkward_dir, tmp_path):
    files_df = fail_first_task_attempt(read_table(spark, awkward_dir, "record_files"))
    expected = records.ingest_record_files(spark, awkward_dir).collect()
    assert_rows_equal(
        ingest.ingest_record_files(files_df, str(tmp_path)).examples, expected
    )


def test_retried_tasks_export_each_record_once(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "records")
    ingest.export_record_files(
        fail_first_task_attempt(read_table(spark, awkward_dir, "examples")), output_dir
    )
    expected = records.export_record_files(spark, awkward_dir)
    assert_rows_equal(
        ingest.decode_records(read_record_folder(spark, output_dir)).select(
            expected.columns
        ),
        expected.collect(),
    )


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['gradloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([FrameReader, decode_payloads]),
        check=True,
    )


def test_background_work_runs_in_order_and_inherits_local_properties(spark):
    sc, calls = spark.sparkContext, []
    sc.setLocalProperty("made.up.owner", "caller")
    with in_background(spark) as submit:
        for i in range(3):
            submit(lambda k: calls.append((k, sc.getLocalProperty("made.up.owner"))), i)
    assert calls == [(0, "caller"), (1, "caller"), (2, "caller")]


@pytest.mark.parametrize("divisors", [[1, 0], [1, 0, 2]])
def test_background_failure_propagates_and_stops_subsequent_work(spark, divisors):
    results = []
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        for divisor in divisors:
            submit(lambda k: results.append(1 / k), divisor)
    assert results == [1.0]


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark, settings):
    settings("made.up.chosen", "mine")
    with default_settings(
        spark, {"made.up.chosen": "default", "made.up.open": "default"}
    ):
        assert (spark.conf.get("made.up.chosen"), spark.conf.get("made.up.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("made.up.chosen"), spark.conf.get("made.up.open", None)) == (
        "mine",
        None,
    )
