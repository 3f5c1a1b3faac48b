"""Tests for streaming jobs: incremental file arrival, crashes between write and checkpoint, and missing columns."""

import random

import pytest

from modelkeel.errors import MalformedFileError, MissingColumnsError
from modelkeel.operators.model import QUICK_FIT_MAX_ITER, Classifier
from modelkeel.plans import streams, streams_sql
from modelkeel.sources.tables import load_table, load_tables, record_schema, table_path
from modelkeel.sources.versioned import VersionedTable
from modelkeel.spec import CHURN
from modelkeel.streaming import monitors
from modelkeel.streaming.batches import consume_arriving_batches, score_and_retrain
from modelkeel.streaming.csv_batches import CsvIngestor
from modelkeel.streaming.files import read_parquet_stream
from modelkeel.streaming.records import accumulate_records, score_records
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    TRAINING_ROWS,
    create_dataframe,
    make_record,
    write_csv,
    write_parquet,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Run a job and crash it right after its first commit to the given table, before the stream checkpoints."""
    original_commit = VersionedTable.commit

    def run(job, table_name):
        def commit_and_crash(table, *args, **kwargs):
            original_commit(table, *args, **kwargs)
            if table.uri.endswith(table_name):
                raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(VersionedTable, "commit", commit_and_crash)
            job()

    return run


@pytest.fixture
def feed_roughly(spark, awkward_dir, tmp_path, stop_after_commit):
    """Stream a table to ``job(stream, location)`` as three files of shuffled rows, with a crash and a no-op restart."""

    def feed(table_name, job):
        rows = brute_force.read(awkward_dir, table_name)
        random.Random(1).shuffle(rows)
        schema = load_table(spark, awkward_dir, table_name).schema

        def run_stream():
            stream = read_parquet_stream(
                spark, str(tmp_path / "landing"), schema, max_bytes_per_step="1"
            )
            return job(stream, str(tmp_path / "state"))

        write_parquet(tmp_path / "landing" / "0.parquet", table_name, rows[0::3])
        run_stream()
        for file_index in (1, 2):
            write_parquet(
                tmp_path / "landing" / f"{file_index}.parquet",
                table_name,
                rows[file_index::3],
            )
        stop_after_commit(run_stream, "/table")
        run_stream()
        return run_stream()

    return feed


def test_pending_records(awkward_dir, feed_roughly):
    assert_matches_sql(
        feed_roughly("prod_data", accumulate_records),
        awkward_dir,
        "SELECT DISTINCT * FROM prod_data",
    )


@pytest.mark.parametrize(
    "follow, sql",
    [
        (monitors.follow_weekly_psi, streams_sql.WEEKLY_PSI),
        (monitors.follow_new_categories, streams_sql.NEW_CATEGORIES),
    ],
    ids=["weekly_psi", "new_categories"],
)
def test_production_monitors_match_reference_sql(
    spark, awkward_dir, feed_roughly, follow, sql
):
    training_df = load_table(spark, awkward_dir, "train_data")
    result_df = feed_roughly(
        "prod_data", lambda stream, location: follow(stream, training_df, location)
    )
    assert_matches_sql(result_df, awkward_dir, sql)


def test_monthly_quality(awkward_dir, feed_roughly):
    result_df = feed_roughly("scored_rows", monitors.follow_monthly_quality)
    assert_matches_sql(result_df, awkward_dir, streams_sql.MONTHLY_QUALITY)


def test_drift_run_status(awkward_dir, feed_roughly):
    result_df = feed_roughly("run_metrics", monitors.follow_drift_runs)
    assert_matches_sql(result_df, awkward_dir, streams_sql.DRIFT_RUN_STATUS)


def test_streaming_scores_match_batch_scores(
    spark, awkward_dir, tmp_path, feed_roughly
):
    training_df, production_df = load_tables(
        spark, awkward_dir, "train_data", "prod_data"
    )
    model = Classifier.train(training_df, max_iter=QUICK_FIT_MAX_ITER)
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    result_df = feed_roughly(
        "prod_data", lambda stream, location: score_records(stream, model_dir, location)
    )
    assert_same_rows(
        result_df, model.score(production_df).select(result_df.columns).distinct()
    )


def test_stream_reads_multi_file_table_directory(spark, awkward_dir, tmp_path):
    load_table(spark, awkward_dir, "prod_data").repartition(3).write.parquet(
        table_path(tmp_path / "a b", "prod_data")
    )
    summary_df = streams.stream_accumulate_pending(spark, str(tmp_path / "a b"))
    assert_matches_sql(summary_df, awkward_dir, streams_sql.PENDING_BY_BATCH)


def test_file_with_missing_columns_is_reported_and_not_ingested(spark, tmp_path):
    def run_stream():
        stream = read_parquet_stream(
            spark, str(tmp_path / "landing"), record_schema(), CHURN.required
        )
        return accumulate_records(stream, str(tmp_path / "state"))

    extreme_values = {"seniorcitizen": -(2**31), "totalcharges": "-2146913587"}
    write_parquet(
        tmp_path / "landing" / "nulls.parquet",
        "prod_data",
        [make_record(1, tenure=None, churn=None, **extreme_values)],
    )
    assert run_stream().count() == 1
    write_parquet(
        tmp_path / "landing" / "short.parquet",
        "prod_data",
        [make_record(2)],
        ("tenure", "monthlycharges", "churn"),
    )
    with pytest.raises(MissingColumnsError, match="short.parquet") as exc_info:
        run_stream()
    assert exc_info.value.columns == ["tenure", "monthlycharges", "churn"]
    assert (
        VersionedTable(spark, str(tmp_path / "state" / "table"), record_schema())
        .read()
        .count()
        == 1
    )


def test_each_csv_delivery_updates_monthly_drift_result_exactly_once(
    spark, tmp_path, stop_after_commit
):
    def run_ingestion():
        ingestor = CsvIngestor(spark, str(tmp_path / "state"))
        ingestor.take_arrived(
            str(tmp_path / "landing"),
            create_dataframe(spark, "train_data", TRAINING_ROWS),
        )
        return (
            ingestor.pending.read().count(),
            ingestor.verdicts.read().select("drift_detected").collect(),
        )

    (month_dir := tmp_path / "landing" / "2023-01").mkdir(parents=True)
    write_csv(month_dir / "first half.csv", TRAINING_ROWS[:10])
    assert run_ingestion() == (10, [(1,)])
    write_csv(month_dir / "second.csv", TRAINING_ROWS[10:15], CHURN.required[::-1])
    write_csv(month_dir / "third.csv", TRAINING_ROWS[15:])
    stop_after_commit(run_ingestion, "/pending")
    assert run_ingestion() == (20, [(0,)])
    files_before = set(tmp_path.rglob("*"))
    assert run_ingestion() == (20, [(0,)]) and set(tmp_path.rglob("*")) == files_before

    write_csv(month_dir / "late.csv", TRAINING_ROWS, CHURN.features)
    with pytest.raises(
        MissingColumnsError, match="late.csv lacks required columns: churn"
    ):
        run_ingestion()
    # The record is intentionally truncated.
    (month_dir / "late.csv").write_text(",".join(CHURN.required) + "\nMale,0\n")
    with pytest.raises(MalformedFileError):
        run_ingestion()
