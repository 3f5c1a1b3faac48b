"""Scalability tests: task balance under key skew, size-checked broadcasts and efficient query plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lead,
    lit,
    regexp_extract,
    row_number,
    spark_partition_id,
)

from modelkeel.operators.joins import (
    LookupTable,
    as_of_join,
    null_safe_join,
    salted_join,
)
from modelkeel.operators.ordering import add_row_numbers, deduplicate_by_keys
from modelkeel.operators.skew import (
    NUM_SPLITS_COL,
    RANGE_ID_COL,
    HotKeys,
    split_hot_groups,
)
from modelkeel.plans import drift, evaluation, preparation, tracking, uploads
from modelkeel.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows

N_ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_huge, monkeypatch):
    """Return a skewed DataFrame: one third duplicates of one row, one third null keys, one third low-frequency keys."""
    monkeypatch.setattr("modelkeel.operators.skew.HOT_KEY_ROWS", 200)
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df, partition_col):
    return (
        df.select(partition_col.alias("piece"))
        .groupBy("piece")
        .count()
        .agg(F.max("count"))
        .first()[0]
        / N_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(600).selectExpr(
        "int(nullif(id % 300, 7)) AS key", "id AS fact"
    )
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how),
        null_safe_join(skewed, right_df, ["key"], how),
    )


def test_salted_join_distributes_hot_keys_and_duplicate_rows(spark, skewed):
    right_df = spark.range(500).selectExpr("id AS key", "id AS fact")
    assert (
        get_max_partition_fraction(
            null_safe_join(skewed, right_df, ["key"]), spark_partition_id()
        )
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            salted_join(skewed, right_df, ["key"]), spark_partition_id()
        )
        < 1 / 5
    )


def test_hot_keys_beyond_broadcast_limit_are_split(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("modelkeel.operators.skew.BROADCAST_HOT_KEYS", 3)
    df = spark.range(300).selectExpr("if(id < 200, id % 20, id) AS key")
    marked_df = HotKeys(df, ["key"]).mark(df).select("key", isnotnull(NUM_SPLITS_COL))
    assert_same_rows(marked_df, [(row.key, row.key < 20) for row in df.collect()])


def test_split_hot_groups_distributes_duplicate_rows_across_ranges(skewed):
    regular_df, hot_df = split_hot_groups(skewed, ["key"], ["value"])
    assert regular_df.count() + hot_df.count() == N_ROWS
    assert get_max_partition_fraction(regular_df, col("key")) < 0.01
    assert get_max_partition_fraction(hot_df, col(RANGE_ID_COL)) < 1 / 8


def test_add_row_numbers_matches_window_functions(skewed):
    window = Window.partitionBy("key").orderBy(desc("value"))
    expected = skewed.select("*", row_number().over(window), lead("value").over(window))
    assert_same_rows(
        add_row_numbers(skewed, ["key"], [desc("value")], "no", {"next": "value"}),
        expected,
    )


def test_as_of_join_matches_brute_force_search(spark, skewed):
    events_df = spark.range(900).selectExpr(
        "nullif(id % 4 * 2, 6) AS key", "id DIV 8 * 50 AS at", "id", "-id AS fact"
    )
    events = events_df.collect()

    def find_latest_event(row):
        earlier = [
            (event.at, event.id)
            for event in events
            if event.key == row.key and event.at <= row.value
        ]
        return (
            (max(earlier)[1], -max(earlier)[1])
            if earlier and row.key is not None
            else (None, None)
        )

    matches = {row: find_latest_event(row) for row in skewed.distinct().collect()}
    expected = [(*row, *matches[row]) for row in skewed.collect()]
    assert_same_rows(
        as_of_join(skewed, events_df, "key", "value", "at", "id"), expected
    )


def test_duplicates_are_dropped_before_shuffle(skewed, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(deduplicate_by_keys(skewed, ["value"]))
    )


@pytest.mark.parametrize(
    "n_rows, width, is_broadcast", [(3, 10, True), (4, 10, False), (3, 2000, False)]
)
def test_lookup_table_is_broadcast_only_within_size_limits(
    spark, as_if_huge, plan_of, n_rows, width, is_broadcast
):
    joined_df = LookupTable(
        spark.range(n_rows).withColumn("text", lit("x" * width))
    ).join(spark.range(10), ["id"], "inner")
    assert ("BroadcastExchange" in plan_of(joined_df), joined_df.count()) == (
        is_broadcast,
        n_rows,
    )


def test_stage_batches_writes_without_sorting(spark, tmp_path, settings):
    # With one file per row, file modification times reveal the write order.
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    df = spark.range(40, numPartitions=1).selectExpr(
        "id", "if(id < 20, 'z', 'a') AS batch"
    )
    VersionedTable(spark, str(tmp_path), df.schema).stage_batches(df, "batch")
    first_mtime = {
        name: min(
            file.stat().st_mtime_ns for file in tmp_path.rglob(f"*={name}/*.parquet")
        )
        for name in "az"
    }
    assert first_mtime["z"] < first_mtime["a"]


@pytest.mark.parametrize("n_batches", [3, 40])
def test_stage_batches_handles_interleaved_batches_and_restores_config(
    spark, tmp_path, n_batches
):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"string(id % {n_batches}) AS batch"
    )
    table = VersionedTable(spark, str(tmp_path), df.schema)
    original_conf = spark.conf.getAll
    parts = table.stage_batches(df, "batch")
    assert (len(parts), spark.conf.getAll) == (n_batches, original_conf)
    partition_value = regexp_extract("_metadata.file_path", r"=(\d+)/", 1)
    assert_same_rows(table.read_parts(parts).select("id", partition_value), df)


def test_psi_by_month_uses_one_pruned_scan_and_shuffles_only_aggregates(
    spark, small_dir, plan_of
):
    plan = plan_of(drift.psi_by_month(spark, small_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "batch_month:date,tenure:int,monthlycharges:double,totalcharges:string"
    ]
    assert re.findall(r"Exchange \(\d+\)\W+(\w+)", plan) == [
        "HashAggregate",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_training_rows,
        preparation.impute_batch_means,
        preparation.assemble_feature_vectors,
    ],
)
def test_preprocessing_does_not_shuffle(spark, small_dir, plan_of, query):
    assert ") Exchange" not in plan_of(query(spark, small_dir))


@pytest.mark.parametrize(
    "query, pushed",
    [
        (preparation.clean_training_rows, "Not(EqualTo(tenure,0))"),
        (preparation.assemble_feature_vectors, "In(churn, [No,Yes])"),
        (evaluation.calibration_by_run, "LessThanOrEqual(probability,1.0)"),
        (tracking.decide_retrain, "EqualTo(metric_key,drift_detected)"),
        (uploads.check_csv_headers, "EqualTo(line_no,1)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, plan_of, query, pushed):
    assert pushed in plan_of(query(spark, small_dir))
