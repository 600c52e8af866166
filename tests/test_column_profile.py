"""Test that the column profile stays exact when computed in bounded chunks."""

from subtally.quality import raw_audit
from subtally.quality.queries import raw_column_profile
from tests.costs import generate_raw_tables, stages_of
from tests.support import assert_matches_reference, settings, write_tables


def test_task_count_scales_with_cells_and_values_are_shuffled_once(
    spark, tmp_path, messy_rows, monkeypatch
):
    monkeypatch.setattr(raw_audit, "CHUNK_BYTES", 1)
    monkeypatch.setattr(raw_audit, "CELLS_PER_TASK", 3_000)
    payments = [
        *messy_rows["payments"],
        *generate_raw_tables(customers=10, payments=20_000)["payments"],
        *messy_rows["payments"],
    ]
    data_dir = write_tables(tmp_path, messy_rows | {"payments": payments})
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000}
    ), stages_of(spark) as stages:
        assert_matches_reference(
            raw_column_profile(spark, data_dir), "raw_column_profile", data_dir
        )
    (merge_stage,) = (stage for stage in stages if stage.shuffleReadRecords() >= 20_000)
    assert merge_stage.numTasks() >= 40
