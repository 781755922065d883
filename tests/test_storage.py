"""Test how output files and stored tables handle reruns and failures."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests import made_up
from tests.helpers import rows_of
from uptake.execution import settings, create_small_df
from uptake.sources import prediction_files, storage
from uptake.sources.storage import publishing, read_text, create_temp_folder, write_text
from uptake.sources.stored_tables import AppendTable, UpsertTable

SCHEMA = "key long, time long, note string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_keyed_table(spark, folder, **options):
    return UpsertTable(spark, str(folder), SCHEMA, ["key"], ["time"], **options)


def make_failing_df(spark):
    note = when(col("id") == 99, raise_error(lit("lost"))).otherwise("partial")
    return (
        spark.range(100, numPartitions=4)
        .select("id", "id", note)
        .toDF("key", "time", "note")
    )


def test_temp_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = create_temp_folder(spark, "test")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(root) and folder != create_temp_folder(spark, "test")


def test_publishing_replaces_output_only_on_success_and_keeps_backup(spark, tmp_path):
    for text in ("first", "second"):
        with publishing(spark, str(tmp_path), "out") as staging:
            write_text(spark, staging, text)
    with pytest.raises(InterruptedError), publishing(
        spark, str(tmp_path), "out"
    ) as staging:
        write_text(spark, staging, "third")
        raise InterruptedError
    assert read_text(spark, str(tmp_path / "out")) == "second"
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/out")] == ["first"]


def test_output_stays_readable_after_failure_between_renames(
    spark, tmp_path, monkeypatch
):
    def write(n_rows):
        df = spark.range(n_rows).withColumn("prediction", lit(1))
        prediction_files.write_predictions(df, str(tmp_path))

    def fail_on_staging_move(spark, source, target, move=storage._move):
        if "_staging" in source:
            raise InterruptedError
        move(spark, source, target)

    write(1)
    write(2)
    monkeypatch.setattr(storage, "_move", fail_on_staging_move)
    with pytest.raises(InterruptedError):
        write(3)
    assert prediction_files.read_predictions(spark, str(tmp_path)).count() == 2


def test_append_table_prunes_batches_by_key_range(spark, tmp_path):
    def make_keys_df(*values):
        return create_small_df(spark, [(value,) for value in values], "key long")

    original, reopened = (
        AppendTable(spark, str(tmp_path), "key long", ["key"]) for _ in "12"
    )
    for batch_id in range(20):
        original.append(make_keys_df(10 * batch_id, 10 * batch_id + 5), batch_id)
    original.append(make_keys_df(), 20)
    for table in (original, reopened):
        new_df = table.new_in(make_keys_df(15, 15, 77, 192, 300), "key", 21)
        assert rows_of(new_df) == [(77,), (192,), (300,)]
        assert {Path(file).parent.name for file in new_df.inputFiles()} == {
            "batch=1",
            "batch=19",
        }
    assert reopened.batches_near(make_keys_df(77), "key", 21, below=12) == [6, 7]
    assert reopened.batches_near(make_keys_df(77), "key", 9, above=13) == [8]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert rows_of(table.read()) == []
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), 0)
    for batch_id in (0, 1, 1, 0):
        table.append(create_small_df(spark, [(batch_id, 5, "kept")], SCHEMA), batch_id)
    assert rows_of(table.read()) == [(0, 5, "kept"), (1, 5, "kept")]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert(
        create_small_df(spark, [(1, 5, "old"), (2, None, "x")], SCHEMA)
    )
    with pytest.raises(Exception, match="lost"):
        make_keyed_table(spark, tmp_path).upsert(make_failing_df(spark))
    table = make_keyed_table(spark, tmp_path)
    assert rows_of(table.read()) == [(1, 5, "old"), (2, None, "x")]
    for _ in range(3):
        table.upsert(
            create_small_df(
                spark, [(1, 4, "late"), (2, 0, None), (3, 1, "new")], SCHEMA
            )
        )
    assert rows_of(table.read()) == [(1, 5, "old"), (2, 0, None), (3, 1, "new")]
    segments = {path.name for path in tmp_path.glob("loads_*")}
    assert segments == {
        "loads_1_1",
        "loads_1_3",
        "loads_1_4",
    }, "only its own outdated piece may go"


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    rng = random.Random(3)
    table = make_keyed_table(spark, tmp_path, cheap_rewrite_bytes=0)
    latest_by_key = {key: (key, 50, f"{rng.random()}") for key in range(5_000)}
    table.upsert(create_small_df(spark, list(latest_by_key.values()), SCHEMA))
    for time in rng.sample(range(1, 100, 2), 6):
        updates = [(key, time, "changed") for key in rng.sample(range(4_990, 5_010), 8)]
        table.upsert(create_small_df(spark, updates, SCHEMA))
        latest_by_key |= {
            row[0]: max(row, latest_by_key.get(row[0], row)) for row in updates
        }
    assert rows_of(table.read()) == sorted(latest_by_key.values())
    segments = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "loads_1_1" in segments and len(segments) <= 5


@pytest.mark.parametrize("ending", ["\r", "\n"])
def test_prediction_files_have_expected_header_line_ending_and_order(
    spark, tmp_path, ending
):
    df = spark.range(1, 1_001).repartition(7).withColumn("prediction", col("id") % 2)
    with settings(spark, NO_COALESCE_CONF):
        prediction_files.write_predictions(df.limit(3), str(tmp_path), ending)
        prediction_files.write_predictions(df, str(tmp_path), ending)
    contents = [
        file.read_bytes().decode()
        for file in sorted(tmp_path.glob("predictions/*.csv"))
    ]
    header = f"id,Response{ending}"
    assert len(contents) > 1 and all(text.startswith(header) for text in contents)
    records = "".join(text.removeprefix(header) for text in contents)
    assert records == "".join(f"{key},{key % 2}.0{ending}" for key in range(1, 1_001))
    assert (
        prediction_files.read_predictions(spark, str(tmp_path), ending).count() == 1_000
    )


def test_model_names_round_trip_and_rerun_drops_previous_models(spark, tmp_path):
    schema = "model_name string, id long, prediction double"
    for names in (
        [*made_up.MODELS, "__HIVE_DEFAULT_PARTITION__", "..", "null"],
        ["007", "1e3"],
    ):
        rows = sorted((name, key, 1.0) for name in names for key in (1, 2))
        prediction_files.write_model_predictions(
            create_small_df(spark, rows, schema), str(tmp_path)
        )
        assert (
            rows_of(prediction_files.read_model_predictions(spark, str(tmp_path)))
            == rows
        )
        assert len(list(tmp_path.glob("predictions/model=*"))) == len(names)
