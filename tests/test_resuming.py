"""Test checkpoint reuse and invalidation when resuming a failed run. All bars are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import make_landed_df, series, collect_tuples
from tickerloom.jobs import market
from tickerloom.sinks.audit import read_audit_log
from tickerloom.sources.exports import open_exports
from tickerloom.workspace import get_shared_folder

ROWS = series("UP", [100.0, 110.0, 121.0]) + series("", [50.0, None, 0.0])


def run(spark, output_dir, rows=ROWS):
    return market.run_market(spark, make_landed_df(spark, rows), str(output_dir))


def fail_after(spark, output_dir, target_stage, rows=ROWS):
    def inject_failure(stage):
        if stage == target_stage:
            raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        market.run_market(
            spark,
            make_landed_df(spark, rows),
            str(output_dir),
            after_stage=inject_failure,
        )


def read_outputs(spark, output_dir):
    """Return the exports and the latest attempt's audit records, excluding attempt and resume entries."""
    log_df = read_audit_log(spark, f"{output_dir}/audit_log").filter(
        "stage NOT IN ('attempt', 'resume')"
    )
    latest_log_df = log_df.filter(
        log_df.run_id == max(collect_tuples(log_df, "run_id"))[0]
    ).drop("run_id", "run_timestamp")
    return {
        name: collect_tuples(df)
        for name, df in (
            open_exports(spark, str(output_dir)) | {"log": latest_log_df}
        ).items()
    }


def list_checkpoint_folders(spark):
    return set(Path(get_shared_folder(spark)).glob("resume-*"))


def test_resumed_run_skips_completed_stages_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    run(spark, tmp_path / "unbroken")
    fail_after(spark, tmp_path / "resumed", "enriched")
    for step in ("clean_bars", "validate", "enrich", "write_per_ticker"):
        monkeypatch.setattr(
            market, step, Mock(side_effect=AssertionError(f"{step} ran again"))
        )
    fail_after(spark, tmp_path / "resumed", "tables")
    run(spark, tmp_path / "resumed")
    assert read_outputs(spark, tmp_path / "resumed") == read_outputs(
        spark, tmp_path / "unbroken"
    )


def test_change_to_duplicated_input_row_invalidates_checkpoint(spark, tmp_path):
    fail_after(spark, tmp_path, "enriched", ROWS * 2)
    summary_df = run(spark, tmp_path, [ROWS[0] | {"close": 55.0}, *ROWS[1:]] * 2)
    assert collect_tuples(summary_df, "ticker", "start_price") == [
        ("", 50.0),
        ("UP", 55.0),
    ]


@pytest.mark.parametrize("rows_left", [None, 2])
def test_recomputes_bars_when_checkpoint_data_is_missing_or_incomplete(
    spark, tmp_path, rows_left
):
    existing_checkpoints = list_checkpoint_folders(spark)
    fail_after(spark, tmp_path, "enriched")
    (checkpoint_dir,) = list_checkpoint_folders(spark) - existing_checkpoints
    bars_df = spark.read.parquet(f"{checkpoint_dir}/bars").checkpoint()
    for file in checkpoint_dir.glob("bars/*.parquet"):
        file.unlink()
    if rows_left:
        bars_df.limit(rows_left).write.parquet(f"{checkpoint_dir}/bars", mode="append")
    assert collect_tuples(run(spark, tmp_path), "ticker", "trading_days") == [
        ("", 3),
        ("UP", 3),
    ]


def test_successful_retry_leaves_no_orphaned_checkpoints(spark, tmp_path):
    existing_checkpoints = list_checkpoint_folders(spark)
    fail_after(spark, tmp_path, "validate")
    run(spark, tmp_path)
    assert list_checkpoint_folders(spark) == existing_checkpoints
