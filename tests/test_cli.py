"""Tests for the CLI commands, run in the order a deployment uses them."""

import pytest

from seriesml.cli import main
from seriesml.queries import profiling_sql, sampling_sql
from seriesml.sources.tables import read_table, table_path
from tests.odd_tables import HEADER
from tests.support import assert_same_table, run_sql


def test_end_to_end_from_csv_archive_to_replies(spark, odd_data, tmp_path, capsys):
    archive_path = str(tmp_path / "archive")
    output_dir = str(tmp_path / "output")
    read_table(spark, odd_data, "readings").withColumnRenamed("row_id", "").write.csv(
        archive_path, header=True
    )

    def run_cli(command, source, *options):
        main([command, source, output_dir, *options])
        return capsys.readouterr().out

    assert "train_auroc" in run_cli("train", archive_path)
    assert "recall_at_precision_50" in run_cli("evaluate", archive_path)
    with pytest.raises(ValueError, match="no model named 'other'"):
        run_cli("backtest", archive_path, "--model", "other")

    run_cli("seed-history", archive_path)
    assert "probability" in run_cli("score", table_path(odd_data, "live_readings"))
    run_cli("merge-history", table_path(odd_data, "live_readings"))
    run_cli("score-stream", table_path(odd_data, "score_requests"))
    assert spark.read.json(f"{output_dir}/scorer/replies").count() > 0

    run_cli("monitor", table_path(odd_data, "score_log"))
    assert "degraded" in run_cli("retrain", archive_path)


def test_ingest_single_file(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"{HEADER}\n0,0,28.5,0,0,0,-1,0,2025-01-01 00:00:00,1\n"
    )
    main(["ingest", str(tmp_path / "export.csv"), str(tmp_path / "output")])
    assert (
        spark.read.parquet(str(tmp_path / "output" / "readings")).first().value == 28.5
    )


def test_custom_series_key_and_label_columns(spark, small_data, tmp_path, capsys):
    audited_df = read_table(spark, small_data, "audited_readings").drop("provider")
    archive_path, arrivals_path, output_dir = (
        str(tmp_path / name) for name in ("archive", "arrived", "output")
    )
    audited_df.withColumnRenamed("audit_id", "row_id").write.parquet(archive_path)
    audited_df.withColumnRenamed("audit_id", "arrival_id").drop("active").write.parquet(
        arrivals_path
    )
    series_args = ["--series", "vessel"]
    main(
        [
            "train",
            archive_path,
            output_dir,
            *series_args,
            "--label",
            "active",
            "--windows",
            "5",
            "--forest",
            '{"n_estimators": 2}',
        ]
    )
    main(["backtest", archive_path, output_dir, "--history", "5"])
    assert "balanced_accuracy" in capsys.readouterr().out
    main(["seed-history", archive_path, output_dir, *series_args, "--history", "5"])
    with pytest.raises(ValueError, match="too short"):
        main(
            [
                "score-readings",
                arrivals_path,
                output_dir,
                *series_args,
                "--history",
                "4",
            ]
        )
    main(["score-readings", arrivals_path, output_dir, *series_args, "--history", "5"])
    scores_df, quarantine_df = (
        spark.read.parquet(f"{output_dir}/scorer/{name}")
        for name in ("scores", "quarantine")
    )
    assert scores_df.count() == audited_df.count() - quarantine_df.count() > 0


def test_explore_writes_profiling_tables(spark, odd_data, tmp_path):
    main(["explore", table_path(odd_data, "readings"), str(tmp_path)])
    reference_queries = {
        "columns": profiling_sql.COLUMN_PROFILE,
        "statistics": profiling_sql.COLUMN_STATISTICS,
        "sampling": sampling_sql.GAP_PROFILE,
        "classes": "SELECT process, count(*) AS count FROM readings GROUP BY ALL",
        "histograms": profiling_sql.HISTOGRAMS,
        "boxes": profiling_sql.BOXES_BY_PROVIDER,
        "correlations": profiling_sql.CORRELATIONS,
    }
    for name, sql in reference_queries.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/exploration/{name}").toArrow(),
            run_sql(odd_data, sql),
        )
