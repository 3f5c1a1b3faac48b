"""Reading and publishing CSV datasets. All file contents here, the damaged ones too, are made up for the tests."""

import csv
import random
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from modelkeel.errors import (
    MalformedFileError,
    MissingColumnsError,
    NotFoundError,
    UnsafeCastError,
)
from modelkeel.jobs.combine import combine_datasets
from modelkeel.jobs.drift import detect_drift
from modelkeel.jobs.tracker import Tracker
from modelkeel.sources import csv_files
from modelkeel.sources.datasets import read_dataset
from modelkeel.sources.files import Folder
from modelkeel.sources.formats import PARQUET
from modelkeel.spec import CHURN, CHURN_HEADER
from tests.comparing import assert_same_rows
from tests.made_up import TRAINING_ROWS, make_customer, write_csv

NOTES_SCHEMA = StructType().add("number", "integer").add("note", "string")
REQUIRED_SCHEMA = CHURN.schema_of(CHURN.required)


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize(
    "damaged",
    ['2,"unclosed', '2,stray"', '2,"a"b', "2", "2,a,b", '2,a"\n3,"b', '2,"a\nb",c'],
)
def test_malformed_record_error_reports_file_and_record(spark, tmp_path, damaged):
    path = write(
        tmp_path / "a.csv", "\n".join(["number,note", "1,a", damaged, *["3,c"] * 98])
    )
    with pytest.raises(MalformedFileError, match=r"a\.csv.*'2"):
        read_dataset(spark, path, NOTES_SCHEMA)


def test_splits_plain_file_and_preserves_multiline_records_in_another(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "10000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write(
        tmp_path / "plain 100%[1].csv",
        "﻿number,note\r\n" + '1,"a, ""number"""\r\n' * 3000,
    )
    write(
        tmp_path / "broken-lines.csv",
        'Note,Number\n"x\n\n9,looks whole\r\ny",2\n\nz,3\n',
    )
    df = read_dataset(spark, str(tmp_path), NOTES_SCHEMA)
    assert (
        df.where("number = 1").selectExpr("spark_partition_id()").distinct().count() > 3
    )
    expected = [
        (1, 'a, "number"', 3000),
        (2, "x\n\n9,looks whole\r\ny", 1),
        (3, "z", 1),
    ]
    assert_same_rows(df.groupBy("number", "note").count(), expected)


@pytest.mark.parametrize("keep_empty", [False, True])
def test_large_multiline_files_are_split_across_partitions(
    spark, tmp_path, settings, as_if_huge, keep_empty
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        "\\",
        "\0",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\n9,whole\n",
    ]
    notes = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(150)]
    # This value spans several blocks, some of which contain no quote characters.
    notes[70] = "\n9,looks whole" * 200 + "\n"
    records = [
        '{},"{}"'.format(number, note.replace('"', '""'))
        for number, note in enumerate(notes)
    ]
    write(
        tmp_path / "unix.csv",
        "\n".join([*[""] * 800, "number,note", *records[:9], "", *records[9:], "150,"]),
    )
    write(
        tmp_path / "windows.csv",
        "\r\n".join(["\ufeffnumber,note", *records, "", "150,", ""]),
    )
    df = read_dataset(spark, str(tmp_path), NOTES_SCHEMA, keep_empty=keep_empty)
    expected = [
        (number, note if keep_empty else note or None)
        for number, note in enumerate([*notes, None])
    ]
    actual = df.selectExpr("number", "note", "spark_partition_id() AS task").collect()
    assert sorted((row[:2] for row in actual), key=lambda row: row[0]) == [
        row for row in expected for _ in range(2)
    ]
    assert len({row.task for row in actual}) > 3


@pytest.mark.parametrize(
    ("note", "n_passes"), [("a\nb\nc", 1), ("a\nwider,than,a,record\nc", 2)]
)
def test_second_inspection_runs_only_for_ambiguous_fragments(
    spark, tmp_path, note, n_passes
):
    path = write(tmp_path / "a.csv", f'number,note\n1,"{note}"\n2,d\n')
    with mock.patch.object(
        csv_files, "_inspect", wraps=csv_files._inspect
    ) as inspect_spy:
        assert_same_rows(read_dataset(spark, path, NOTES_SCHEMA), [(1, note), (2, "d")])
    assert inspect_spy.call_count == n_passes


def test_parses_numeric_formats_and_rejects_lossy_casts(spark, tmp_path):
    path = write(tmp_path / "a.csv", 'number,note\n7.0,\n 8,""\n1e2 ,x\nn/a,x\n')
    assert_same_rows(
        read_dataset(spark, path, NOTES_SCHEMA),
        [(7, None), (8, None), (100, "x"), (None, "x")],
    )
    assert_same_rows(
        read_dataset(spark, path, NOTES_SCHEMA, keep_empty=True).where("number < 9"),
        [(7, None), (8, "")],
    )
    for value in ("7.5", "3000000000"):
        df = read_dataset(
            spark,
            write(tmp_path / f"{value}.csv", f"number,note\n{value},x\n"),
            NOTES_SCHEMA,
        )
        with pytest.raises(UnsafeCastError, match=value):
            PARQUET.write(df, str(tmp_path / value))


def test_numeric_formatting_does_not_trigger_drift(spark, tmp_path):
    floats_path = write_csv(
        tmp_path / "floats.csv",
        [row | {"tenure": float(row["tenure"])} for row in TRAINING_ROWS],
    )
    metrics = detect_drift(
        Tracker(spark, str(tmp_path)),
        "run",
        floats_path,
        write_csv(tmp_path / "ints.csv", TRAINING_ROWS),
    )
    assert set(metrics.values()) == {0}


def test_rejects_missing_columns_and_empty_files(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="columns: number$"):
        read_dataset(
            spark, write(tmp_path / "a.csv", "no,note\n1,a number\n"), NOTES_SCHEMA
        )
    with pytest.raises(NotFoundError):
        read_dataset(spark, write(tmp_path / "empty.csv", ""), NOTES_SCHEMA)


def test_combine_writes_to_destination_and_preserves_raw_values(spark, tmp_path):
    customer = make_customer(tenure="7.0", seniorcitizen=" 1", monthlycharges="free")
    row = {
        header_name: customer[name]
        for name, header_name in zip(CHURN.required, CHURN_HEADER)
    }
    path_a = write_csv(tmp_path / "a.csv", [row], CHURN_HEADER[::-1])
    path_b = write_csv(tmp_path / "b.csv", [customer])
    combine_datasets(spark, "new", path_a, path_b, str(tmp_path / "new" / "c.csv"))
    assert spark.read.csv(str(tmp_path / "new" / "c.csv"), header=True).count() == 2
    combine_datasets(spark, "replace", path_a, path_b, path_a, single_file=True)
    assert list(csv.reader((tmp_path / "a.csv").read_text().splitlines())) == [
        [*row],
        *[[*row.values()]] * 2,
    ]
    with pytest.raises(
        MissingColumnsError,
        match="b.csv lacks required columns: SeniorCitizen, Partner",
    ):
        combine_datasets(spark, "exact", path_a, path_b, path_a, header=CHURN_HEADER)

    write_csv(tmp_path / "a.csv", [make_customer()] * 10)
    assert read_dataset(spark, path_a, REQUIRED_SCHEMA).count() == 10


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_publish_preserves_previous_dataset(
    spark, tmp_path, monkeypatch, moves_done
):
    path_a = write_csv(tmp_path / "a.csv", [make_customer()])
    path_b = write_csv(tmp_path / "b.csv", [make_customer()] * 2)
    remaining_moves = [Folder.move] * moves_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder,
            "move",
            lambda *args, **kwargs: remaining_moves.pop()(*args, **kwargs),
        )
        combine_datasets(spark, "run", path_a, path_b, path_a)
    assert read_dataset(spark, path_a, REQUIRED_SCHEMA).count() == 1
    combine_datasets(spark, "run", path_a, path_b, path_a)
    assert spark.read.csv(path_a, header=True).count() == 3
