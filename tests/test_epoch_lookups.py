"""Test that each epoch training step reuses one weight lookup for its batch's losses and gradients."""

from gradloom.operators import scoring
from gradloom.plans.epoch_training import train_epochs
from gradloom.plans.ingest import export_record_files
from gradloom.sources.record_files import read_record_folder
from tests.compare import assert_rows_equal
from tests.costs import make_long_examples


def test_step_looks_up_weights_once_for_training_and_once_for_evaluation(
    spark, tmp_path, monkeypatch, request
):
    export_record_files(
        make_long_examples(spark, 96, 12), str(tmp_path / "records"), records_per_file=2
    )
    files_df = read_record_folder(spark, str(tmp_path / "records"))
    original_lookup = scoring.weight_lookup
    lookup_calls = []

    def spy_weight_lookup(model, examples, prune, n_lookups):
        lookup_calls.append(n_lookups)
        return original_lookup(model, examples, prune, n_lookups)

    def train(run_name):
        return train_epochs(
            files_df, str(tmp_path / run_name), epochs=1, steps_per_epoch=3
        )

    monkeypatch.setattr(scoring, "weight_lookup", spy_weight_lookup)
    expected = train("broadcast").collect()
    assert lookup_calls == [6] * 6
    request.getfixturevalue("cluster_plans")
    assert_rows_equal(train("blocks"), expected)
