"""Test streaming jobs across multiple micro-batches, restarts and batch replays."""

import random
from functools import partial

import pytest

from tests import made_up
from tests.helpers import assert_same_rows, run_duckdb_query, rows_of
from uptake.execution import settings
from uptake.insurance import RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.operators.forest import ForestSettings
from uptake.plans import prospect_scoring
from uptake.queries import feeds, feeds_sql, inputs
from uptake.queries.inputs_sql import SCORING_CTE
from uptake.sources.tables import read_table, stream_table
from uptake.streaming.feedback import ReplyMatching
from uptake.streaming.ingestion import LineIngestion
from uptake.streaming.monitoring import DailyProfile, RollingMetrics
from uptake.streaming.prospects import (
    CurrentProspects,
    ProspectPreparation,
    ProspectScoring,
)
from uptake.streaming.retraining import LineScoring, Retraining
from uptake.streaming.selection import RunningSelection


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Stream the edge-case tables in three parts, with job restarts and one batch replay."""

    def run(make_job, *tables):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        rows = made_up.make_edge_case_tables()
        for part in range(3):
            for table in tables:
                made_up.add_file(input_dir, table, rows[table][part::3])
            job = make_job(spark, str(job_dir))
            streams = [stream_table(spark, str(input_dir), table) for table in tables]
            job.start(*streams).awaitTermination()
            if part == 1:
                delete_last_commit(job_dir)
        return job

    return run


@pytest.mark.parametrize(
    ("monitor", "table", "sql"),
    [
        (DailyProfile, "prospects", feeds_sql.DAILY_SUMMARIES),
        (RollingMetrics, "prediction_log", feeds_sql.WEEKLY_METRICS),
    ],
    ids=["daily", "rolling"],
)
def test_streaming_metrics_match_batch_results(feed, odd_dir, monitor, table, sql):
    assert_same_rows(feed(monitor, table).read(), run_duckdb_query(odd_dir, sql))


def test_older_delivery_does_not_overwrite_newer_one(feed, odd_dir):
    expected = run_duckdb_query(odd_dir, feeds_sql.CURRENT_PROSPECTS)
    current_df = feed(CurrentProspects, "prospects").table.read()
    assert_same_rows(current_df.select(*expected.column_names), expected)


def test_new_bounds_rescale_previous_counts(spark, feed, odd_dir):
    job = feed(
        partial(RunningSelection, layout=TRAINING_CSV, recipe=RECIPE), "training_lines"
    )
    assert_same_rows(
        job.table.read(), run_duckdb_query(odd_dir, feeds_sql.LINE_FEATURE_TESTS)
    )


def test_raw_counts_are_reread_only_when_bounds_change(spark, tmp_path):
    for batch_id, premiums in enumerate([(0, 900, 500), (20, 500, 700)]):
        records = [
            (1, *made_up.make_customer(annual_premium=p).values(), p % 3 % 2)
            for p in premiums
        ]
        texts = [",".join(map(str, record)) for record in records]
        lines = [{"line_no": 0, "file_name": "", "line_text": text} for text in texts]
        made_up.add_file(tmp_path, "training_lines", lines)
        job = RunningSelection(spark, str(tmp_path / "job"), TRAINING_CSV, RECIPE)
        job.start(
            stream_table(spark, str(tmp_path), "training_lines")
        ).awaitTermination()
        # Corrupt the raw count files so that any attempt to reread them fails.
        for file in tmp_path.glob(f"job/raw_counts/batch={batch_id}/*.parquet"):
            file.write_bytes(b"no longer a table")
    assert_same_rows(
        job.table.read(), run_duckdb_query(str(tmp_path), feeds_sql.LINE_FEATURE_TESTS)
    )


def test_lines_are_ingested_exactly_once(feed, odd_dir):
    job = feed(
        lambda spark, job_dir: LineIngestion(spark, job_dir, SCORING_CSV),
        "scoring_lines",
    )
    expected = run_duckdb_query(odd_dir, feeds_sql.FILE_LINE_COUNTS)
    assert rows_of(job.tally("annual_premium")) == rows_of(expected)
    assert job.quarantine.read().filter("line_text IS NULL OR reason IS NULL").isEmpty()


def test_reply_matching_is_independent_of_arrival_order(feed, odd_dir):
    job = feed(ReplyMatching, "prediction_log", "offer_replies")
    assert_same_rows(
        job.matches.read(), run_duckdb_query(odd_dir, feeds_sql.MATCHED_REPLIES)
    )


def test_each_delivery_is_prepared_or_quarantined_once(spark, feed, odd_dir):
    bounds = RECIPE.fit_bounds(inputs.valid_policyholders(spark, odd_dir))
    job = feed(
        lambda spark, job_dir: ProspectPreparation(spark, job_dir, bounds), "prospects"
    )
    assert_same_rows(
        job.results.read(), run_duckdb_query(odd_dir, feeds_sql.PREPARED_DELIVERIES)
    )
    deliveries = read_table(spark, odd_dir, "prospects").distinct()
    invalid_df = deliveries.join(job.results.read(), "delivery_id", "anti")
    assert_same_rows(job.quarantine.read().drop("invalid_column"), invalid_df)


def test_scoring_keeps_original_model_after_restart(spark, feed, odd_dir, tmp_path):
    policyholders = read_table(spark, odd_dir, "policyholders")
    models = []

    def retrain_and_resume(spark, job_dir):
        params = ForestSettings(trees=2, depth=2, seed=len(models))
        models.append(
            prospect_scoring.train(policyholders, str(tmp_path / "model"), params)
        )
        return ProspectScoring(spark, job_dir, str(tmp_path / "model"))

    scores = feed(retrain_and_resume, "prospects").results.read()
    expected = models[0].score(inputs.valid_deliveries(spark, odd_dir))
    assert_same_rows(scores, expected.select(*scores.columns))


def test_running_job_picks_up_new_files(spark, tmp_path):
    def make_delivery(delivery_id):
        return [
            {
                "delivery_id": delivery_id,
                "id": 1,
                **made_up.make_customer(age=delivery_id),
            }
        ]

    made_up.add_file(tmp_path, "prospects", make_delivery(1))
    job = CurrentProspects(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "prospects"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        made_up.add_file(tmp_path, "prospects", make_delivery(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.table.read().select("id", "age")) == [(1, 2)]


def test_challenger_is_promoted_only_if_more_accurate(spark, tmp_path):
    rng = random.Random(5)
    input_dir = tmp_path / "inbox"

    def stream_lines(table, line_nos, label_fn):
        lines = []
        for line_no in line_nos:
            features = made_up.make_customer(age=rng.randrange(20, 80))
            fields = [line_no, *features.values(), *label_fn(features)]
            text = ",".join(map(str, fields))
            lines.append({"line_no": line_no, "file_name": "f.csv", "line_text": text})
        made_up.add_file(input_dir, table, lines)
        return stream_table(spark, str(input_dir), table)

    # The first batch has random labels. Later labels follow a rule fully learnable from one batch.
    batches = [(range(100), lambda _: [rng.randrange(2)])]
    batches += [
        (range(n, n + 900), lambda row: [int(row["age"] >= 50)]) for n in (100, 1_000)
    ]
    for batch_id, (line_nos, label_fn) in enumerate(batches):
        training = Retraining(
            spark, str(tmp_path / "training"), settings=ForestSettings(trees=5)
        )
        training.start(
            stream_lines("training_lines", line_nos, label_fn)
        ).awaitTermination()
        scoring = LineScoring(spark, str(tmp_path / "scoring"), training.model_folder)
        scoring.start(
            stream_lines("scoring_lines", [batch_id], lambda _: [])
        ).awaitTermination()
        delete_last_commit(tmp_path / "training")

    decisions = training.decisions.read().select("version", "is_promoted")
    assert rows_of(decisions) == [(0, True), (1, True), (2, False)]
    versions = scoring.scores.read().select("line_no", "model_version")
    assert rows_of(versions) == [(0, 0), (1, 1), (2, 1)]

    # Even under 1% more data triggers training a challenger, unless min_growth requires more.
    for start, options in ((2_000, {"min_growth": 0.1}), (2_020, {})):
        training = Retraining(spark, str(tmp_path / "training"), **options)
        lines = stream_lines("training_lines", range(start, start + 10), label_fn)
        training.start(lines).awaitTermination()
    skip_flags = training.decisions.read([3, 4]).selectExpr(
        "version", "challenger_accuracy IS NULL"
    )
    assert rows_of(skip_flags) == [(3, True), (4, False)]


def test_retraining_scores_every_well_formed_line(spark, odd_dir):
    scored_df = feeds.stream_retrain_forest(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = run_duckdb_query(
        odd_dir, f"WITH {SCORING_CTE} SELECT line_no, file_name FROM scoring"
    )
    assert_same_rows(scored_df.select("line_no", "file_name"), expected)
