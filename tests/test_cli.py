"""End-to-end CLI tests, from input CSV files to output files on disk."""

import json

import pytest

from tests.helpers import run_duckdb_query, rows_of
from uptake.cli import main
from uptake.queries import exports_sql
from uptake.queries.inputs_sql import SCORING_CTE

SMALL_FOREST_ARGS = ["--trees", "3", "--depth", "2"]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def exports(small_dir, tmp_path):
    for name in ("training", "scoring"):
        lines = run_duckdb_query(
            small_dir, f"SELECT line_text FROM {name}_lines ORDER BY line_no"
        )
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(lines[0].to_pylist()) + "\n", "utf-8"
        )
    return tmp_path / "training.csv", tmp_path / "scoring.csv"


def test_train_and_score_writes_and_overwrites_output(
    spark, run, exports, small_dir, tmp_path
):
    output_dir = tmp_path / "output"
    assert (
        run(
            "train-and-score",
            *exports,
            output_dir,
            "--record-ending",
            "lf",
            *SMALL_FOREST_ARGS,
        )
        == 0
    )
    assert (
        run("train-and-score", *exports, output_dir, "--bins", "12", *SMALL_FOREST_ARGS)
        == 0
    )

    [(n_records,)] = rows_of(
        run_duckdb_query(small_dir, f"WITH {SCORING_CTE} SELECT count(*) FROM scoring")
    )
    [result_file] = output_dir.glob("predictions/*.csv")
    header, *records, trailing = result_file.read_bytes().decode().split("\r")
    assert (header, trailing) == ("id,Response", "")
    assert [int(record.split(",")[0]) for record in records] == list(
        range(1, n_records + 1)
    )
    assert {record.split(",")[1] for record in records} == {"0.0", "1.0"}

    n_malformed = run_duckdb_query(small_dir, exports_sql.MALFORMED_LINES).num_rows
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == n_malformed
    reports = {
        path.stem: json.loads(path.read_text())
        for path in output_dir.glob("reports/*.json")
    }
    [best_max_bins] = [
        row["max_bins"] for row in reports["tuning_candidates"] if row["is_best"]
    ]
    assert sorted(row["max_bins"] for row in reports["tuning_candidates"]) == list(
        range(7, 17)
    )
    assert reports["baseline_metrics"][0]["max_bins"] == 12
    assert reports["tuned_metrics"][0]["max_bins"] == best_max_bins
    assert 0.5 < reports["tuned_metrics"][0]["roc_auc"] <= 1
    assert len(reports["training_profile"]) == 11


def test_strict_mode_fails_before_writing_output(run, exports, tmp_path):
    with pytest.raises(
        Exception, match=r"input line \d+, in .*training.csv, is malformed"
    ):
        run("train-and-score", *exports, tmp_path / "output", "--strict")
    assert not (tmp_path / "output").exists()


def test_validate_sets_exit_status(run, exports, tmp_path, capsys):
    valid_csv = tmp_path / "clean.csv"
    valid_csv.write_text("1,Male,44,1,28,0,1-2 Year,Yes,100,26,217\n")
    assert run("validate", valid_csv, "--unlabelled") == 0
    assert run("validate", exports[1]) == 1
    assert "rows in all. Use --output" in capsys.readouterr().out


def test_tables_are_printed_or_written(
    spark, run, exports, small_dir, tmp_path, capsys
):
    run("profile", exports[0], tmp_path / "store")
    assert "annual_premium" in capsys.readouterr().out
    run("query", "describe_columns", small_dir, "--output", tmp_path / "summary")
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 11


def test_downstream_commands_load_saved_model(spark, run, small_dir, tmp_path):
    model_dir = tmp_path / "model"
    with pytest.raises(FileNotFoundError, match="no version has been saved"):
        run("score", small_dir, model_dir, tmp_path / "batch")
    run("train", small_dir, model_dir, *SMALL_FOREST_ARGS)
    run("score", small_dir, model_dir, tmp_path / "batch")
    run("export-forest", model_dir, "--output", tmp_path / "nodes")
    run(
        "follow",
        "score-prospects",
        small_dir,
        tmp_path / "stream",
        "--model",
        model_dir,
    )
    batch_df = spark.read.parquet(f"{tmp_path}/batch/scores")
    stream_df = spark.read.parquet(f"{tmp_path}/stream/results")
    assert (
        not batch_df.isEmpty()
        and batch_df.subtract(stream_df.select(*batch_df.columns)).isEmpty()
    )
    assert (
        spark.read.parquet(str(tmp_path / "nodes")).filter("node_no = 0").count() == 3
    )


def test_pipeline_steps_run_separately_from_persisted_results(
    spark, run, exports, tmp_path
):
    prepared_dir = tmp_path / "prepared"
    model_dir = tmp_path / "model"
    reversed_csv = tmp_path / "turned.csv"
    lines = exports[0].read_text("utf-8").split("\n")
    reversed_csv.write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in lines), "utf-8"
    )
    run("prepare", exports[0], prepared_dir)
    run("fit", prepared_dir, model_dir, *SMALL_FOREST_ARGS)
    run("evaluate", reversed_csv, model_dir, tmp_path / "checked", "--by-header")
    run("predict", exports[1], model_dir, tmp_path / "scored")
    run("ingest", reversed_csv, tmp_path / "ingested")

    [metrics] = json.loads((tmp_path / "checked/reports/metrics.json").read_text())
    n_rows = spark.read.parquet(f"{tmp_path}/ingested/rows").count()
    assert (
        metrics["roc_auc"] > 0.6
        and sum(metrics[key] for key in ("tp", "fp", "fn", "tn")) == n_rows
    )
    [result_file] = tmp_path.glob("scored/predictions/*.csv")
    assert result_file.read_bytes().startswith(b"id,Response\r1,")
    quarantine_paths = [
        f"{tmp_path}/{name}/quarantine" for name in ("prepared", "checked", "ingested")
    ]
    assert len({spark.read.parquet(path).count() for path in quarantine_paths}) == 1
