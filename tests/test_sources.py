"""Datasets as CSV, versioned tables and the shared folder. All file contents here are made up for the tests."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelkeel.errors import (
    MissingColumnsError,
    NoSharedFolderError,
    NotFoundError,
    PublishError,
)
from modelkeel.jobs import upkeep
from modelkeel.jobs.combine import combine_datasets
from modelkeel.jobs.ingest import UploadStore
from modelkeel.plans.datasets import summarize_versions
from modelkeel.sources.datasets import publish_dataset, read_dataset
from modelkeel.sources.files import VersionedDocument, to_spark_uri
from modelkeel.sources.formats import PARQUET
from modelkeel.sources.keyed import KeyedTable
from modelkeel.sources.tables import BATCH_COL, batched_schema, record_schema
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import create_local_df, new_scratch_path
from modelkeel.spec import CHURN
from tests.comparing import assert_same_rows
from tests.made_up import (
    CSV_HEADER,
    make_customer,
    create_dataframe,
    make_record,
    write_csv,
)

REQUIRED_SCHEMA = CHURN.schema_of(CHURN.required)
TEXTS = st.text(
    st.sampled_from(",\"\\\r\n\t #\0\ufeff\u2028'") | st.characters(codec="utf-8"),
    max_size=6,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | TEXTS, st.none() | st.floats(), st.none() | TEXTS),
        min_size=40,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path_factory, records
):
    df = create_local_df(spark, records, "a string, x double, b string")
    location = str(tmp_path_factory.mktemp("csv"))
    publish_dataset(df, location)
    expected = [
        (first or None, number, last or None) for first, number, last in records
    ]
    assert_same_rows(read_dataset(spark, location, df.schema), expected)


def test_columns_are_resolved_by_name_ignoring_order_and_case(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Note,TotalCharges,Tenure\nx, ,7\ny,12.5,seven\n")
    df = read_dataset(
        spark, str(tmp_path / "a.csv"), CHURN.schema_of(["tenure", "totalcharges"])
    )
    assert df.dtypes == [("tenure", "int"), ("totalcharges", "string")]
    assert_same_rows(df, [(7, " "), (None, "12.5")])


def test_types_are_inferred_when_no_schema_is_declared(spark, tmp_path):
    (tmp_path / "a.csv").write_text("tenure,price,total\n7,1.5, \n8,2,12.5\n")
    df = read_dataset(spark, str(tmp_path / "a.csv"))
    assert df.dtypes == [("tenure", "int"), ("price", "double"), ("total", "string")]


def test_parquet_columns_are_cast_to_declared_types(spark, tmp_path):
    spark.sql("SELECT 12.5D AS TotalCharges, 7L AS tenure").write.parquet(
        str(tmp_path / "a")
    )
    df = read_dataset(
        spark, str(tmp_path / "a"), CHURN.schema_of(["tenure", "totalcharges"]), PARQUET
    )
    assert (df.dtypes, df.collect()) == (
        [("tenure", "int"), ("totalcharges", "string")],
        [(7, "12.5")],
    )


def test_combine_into_header_only_input_is_idempotent_per_run(spark, tmp_path):
    pending_path = write_csv(tmp_path / "pending.csv", [])
    batch_path = write_csv(
        tmp_path / "batch.csv",
        [make_customer(), make_customer()],
        CHURN.schema.names[::-1],
    )
    for run_id in ("first", "first", "second"):
        combine_datasets(
            spark, run_id, pending_path, batch_path, pending_path, single_file=True
        )
    assert Path(pending_path).is_file()
    assert_same_rows(
        read_dataset(spark, pending_path, REQUIRED_SCHEMA),
        [[make_customer()[name] for name in CHURN.required]] * 4,
    )


def test_combine_fails_before_writing_and_reports_all_missing_columns(spark, tmp_path):
    valid_path = write_csv(tmp_path / "whole.csv", [make_customer()])
    invalid_path = write_csv(
        tmp_path / "short.csv", [make_customer()], CHURN.required[1:-1]
    )
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks required columns: gender, churn"
    ):
        combine_datasets(spark, "run", valid_path, invalid_path, valid_path)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "short.csv",
        "whole.csv",
    ]


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, table):
    assert (table.read().columns, table.read().count()) == (["id"], 0)
    table.append(spark.range(2))
    table.publish(table.read().selectExpr("id + 10 AS id"))
    table.commit(table.version().parts)
    assert [ids(table.read(version)) for version in range(3)] == [
        [0, 1],
        [10, 11],
        [10, 10, 11, 11],
    ]
    with pytest.raises(NotFoundError):
        table.read(3)


def test_failed_write_preserves_current_version(spark, table):
    table.publish(spark.range(2))
    with pytest.raises(PublishError, match="disk full"):
        table.publish(
            spark.range(1000, numPartitions=4).where(
                "if(id = 999, raise_error('disk full'), true)"
            )
        )
    with pytest.raises(PublishError):
        table.publish(spark.range(1), min_rows=2)
    reopened = VersionedTable(spark, table.uri, table.schema)
    assert (reopened.version().number, ids(reopened.read())) == (0, [0, 1])


def test_version_summaries_match_version_contents(spark, tmp_path):
    training = VersionedTable(spark, str(tmp_path), batched_schema())
    training.publish(
        create_dataframe(spark, "train_data", [make_customer(tenure=None)])
    )
    for month in (1, 2):
        upkeep.append_new_batches(
            training,
            create_dataframe(
                spark, "prod_data", [make_record(1, month, churn="Yes")] * month
            ),
            BATCH_COL,
        )
    agg_exprs = "count(*)", "count_if(churn = 'Yes')", "coalesce(sum(tenure), 0)"
    expected = [
        (version, *training.read(version).selectExpr(*agg_exprs).first())
        for version in range(3)
    ]
    assert_same_rows(
        summarize_versions(training).drop(BATCH_COL, "is_current"), expected
    )


def test_metadata_grows_linearly_and_small_files_are_compacted(spark, tmp_path, table):
    metadata_sizes = {}
    for i in range(400):
        table.append_records([(i,)], label=f"call {i}")
        if i + 1 in (50, 200):
            metadata_sizes[i + 1] = sum(
                path.stat().st_size for path in tmp_path.rglob("*.json")
            )
    assert metadata_sizes[200] < 4.5 * metadata_sizes[50]
    reopened = VersionedTable(spark, table.uri, table.schema)
    assert reopened.version() == table.version() and len(reopened.version().parts) < 200
    assert (ids(reopened.read()), ids(reopened.read(98))) == (
        list(range(400)),
        list(range(99)),
    )


def test_upsert_writes_only_incoming_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("modelkeel.sources.keyed.MOST_CHANGES", 2)
    df = spark.range(100).selectExpr("id", "0 AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.upsert(df)
    for value in range(1, 5):
        table.upsert(spark.range(1).selectExpr("id", f"{value} AS value"))
    assert spark.read.parquet(str(tmp_path / "parts" / "*")).count() == 100 + 4 + 1
    assert_same_rows(
        table.read(), [(row_id, 0 if row_id else 4) for row_id in range(100)]
    )
    table.upsert(spark.range(1, 120).selectExpr("id", "9 AS value"))
    assert_same_rows(
        table.read(), [(row_id, 9 if row_id else 4) for row_id in range(120)]
    )


def test_deduplicate_datasets_keeps_duplicates_within_batch_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("modelkeel.operators.batches.COPIES_PER_TASK", 2)
    training, pending = (
        VersionedTable(spark, str(tmp_path / name), batched_schema())
        for name in ("train", "pending")
    )
    january = [make_record(1, tenure=1)] * 5 + [make_record(2, tenure=2)] * 2
    february = [make_record(3, 2, tenure=3)]
    training.publish(
        create_dataframe(
            spark,
            "train_data",
            january * 6 + [make_customer(tenure=9, monthlycharges=-0.0)] * 2,
        )
    )
    pending.publish(create_dataframe(spark, "untrained_data", january + february * 4))
    for _ in range(2):
        upkeep.deduplicate_datasets(training, pending, BATCH_COL)
        assert_same_rows(
            training.read().groupBy("tenure").count(), [(1, 5), (2, 2), (9, 2)]
        )
        assert_same_rows(pending.read().select("tenure"), [(3,)])
    assert str(training.read().where("tenure = 9").first().monthlycharges) == "-0.0"


def test_appends_with_same_label_are_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(1), label="rows")
        table.append_records([(5,)], label="records")
    assert ids(table.read()) == [0, 5]


def test_second_writer_cannot_overwrite_revision(spark, tmp_path):
    VersionedDocument(spark, str(tmp_path)).write({"by": "first"}, 0)
    with pytest.raises(PublishError):
        VersionedDocument(spark, str(tmp_path)).write({"by": "second"}, 0)
    assert VersionedDocument(spark, str(tmp_path)).read() == {"by": "first"}


def test_batch_promotion_does_not_copy_data(spark, tmp_path):
    training, pending = (
        VersionedTable(spark, str(tmp_path / name), batched_schema())
        for name in ("train", "pending")
    )
    upkeep.append_new_batches(
        pending,
        create_dataframe(
            spark,
            "prod_data",
            [make_record(1, 1), make_record(2, 2), make_record(2, 2)],
        ),
        BATCH_COL,
    )
    assert upkeep.promote_new_batches(training, pending, BATCH_COL) == [
        "2023-01-01",
        "2023-02-01",
    ]
    assert training.read().count() == 3
    assert not list((tmp_path / "train").rglob("*.parquet"))


def test_null_batch_key_rejects_entire_append(spark, tmp_path):
    pending = VersionedTable(spark, str(tmp_path), batched_schema())
    with pytest.raises(ValueError, match=BATCH_COL):
        upkeep.append_new_batches(
            pending,
            create_dataframe(
                spark, "prod_data", [make_record(1), make_record(2, batch_month=None)]
            ),
            BATCH_COL,
        )
    assert pending.read().isEmpty()


def test_upsert_latest_records_is_idempotent(spark, tmp_path):
    training = VersionedTable(spark, str(tmp_path / "training"), CHURN.schema)
    quarantine = VersionedTable(spark, str(tmp_path / "set_aside"), record_schema())
    training.publish(
        create_dataframe(
            spark,
            "train_data",
            [make_customer(), make_customer(), make_customer(customerid=None)],
        )
    )
    records = [
        make_record(1, 2, tenure=5),
        make_record(2, 1, tenure=4),
        make_record(3, customerid=""),
        make_record(4, customerid=None),
    ]
    for _ in range(2):
        upkeep.upsert_latest_records(
            training, create_dataframe(spark, "prod_data", records), quarantine
        )
        assert_same_rows(
            training.read().select("customerid", "tenure"), [("C-1", 5), (None, 1)]
        )
        assert_same_rows(quarantine.read().select("record_id"), [(3,), (4,)])


def test_upload_load_and_quarantine_are_idempotent(spark, tmp_path):
    valid_line = ",".join(str(value) for value in make_customer().values())
    line_texts = {
        (1, 1): CSV_HEADER,
        (1, 2): valid_line,
        (1, 3): 'broken"',
        (2, 1): CSV_HEADER.replace("churn", "tenure"),
        (2, 2): valid_line,
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for (file_id, line_no), text in line_texts.items()
    ]
    store = UploadStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(create_dataframe(spark, "csv_lines", lines))
        store.quarantine(create_dataframe(spark, "csv_lines", lines))
    assert store.records.read().select("file_id", "line_no", "tenure").collect() == [
        (1, 2, 1)
    ]
    assert store.refused_files.read().collect() == [(2, ["churn"], ["tenure"])]
    assert store.malformed_lines.read().collect() == [(1, 3, 'broken"')]
    assert_same_rows(
        store.quarantined_lines.read().drop("line_text"),
        [(1, 3, "malformed"), (2, 2, "bad_header")],
    )


def test_to_spark_uri_converts_s3_scheme_to_s3a(spark):
    assert to_spark_uri(spark, "s3://data/train.csv/") == "s3a://data/train.csv"
    assert to_spark_uri(spark, "hdfs://data/s3://x") == "hdfs://data/s3://x"


def test_scratch_path_requires_shared_directory_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_spark, "rows").startswith(
        "hdfs:///shared/modelkeel/rows-"
    )
    with pytest.raises(NoSharedFolderError):
        new_scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "rows")
