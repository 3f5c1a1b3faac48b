"""Small tables that are made up for the tests. The damaged text, odd ids and odd locations in them are deliberate."""

import csv
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from modelkeel.sources import tables
from modelkeel.spec import CHURN

NAN, INF = math.nan, math.inf
_TIMESTAMP_TYPE = pa.timestamp("us")

SCHEMAS = {
    "train_data": to_arrow_schema(CHURN.schema).append(
        pa.field("batch_month", pa.date32())
    ),
    "untrained_data": to_arrow_schema(tables.batched_schema()),
    "prod_data": to_arrow_schema(tables.record_schema()),
    "csv_files": pa.schema(
        {"file_id": pa.int64(), "file_uri": pa.string(), "uploaded_at": _TIMESTAMP_TYPE}
    ),
    "csv_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "scored_rows": to_arrow_schema(tables.SCORED_ROWS_SCHEMA),
    "experiments": to_arrow_schema(tables.EXPERIMENTS_SCHEMA),
    "run_requests": pa.schema(
        {
            "execution_id": pa.int64(),
            "experiment_name": pa.string(),
            "requested_at": _TIMESTAMP_TYPE,
        }
    ),
    "runs": to_arrow_schema(tables.RUNS_SCHEMA),
    "run_metrics": to_arrow_schema(tables.RUN_METRICS_SCHEMA),
    "run_params": to_arrow_schema(tables.RUN_PARAMS_SCHEMA),
    "run_inputs": pa.schema(
        {
            "run_id": pa.string(),
            "input_context": pa.string(),
            "dataset_uri": pa.string(),
            "logged_at": _TIMESTAMP_TYPE,
        }
    ),
}

# The same word in NFC and NFD, and two characters whose code point order is the reverse of their UTF-16 order.
_UNICODE_STRINGS = ["Ch\u00e8que", "Che\u0300que", "\uffee", "\U0001f4b3"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "yes",
    "Yes ",
    'a,"b"\\',
    "two\nlines\r\n",
    *_UNICODE_STRINGS,
]
LONG_NOTES = ["note, " * 400 + suffix for suffix in ("one", "two")]
_NON_NUMERIC_STRINGS = [None, "", " ", "n/a", "NaN", "Infinity"]
EDGE_CASE_NUMERIC_STRINGS = [
    *_NON_NUMERIC_STRINGS,
    "1.2e+03",
    "1,234.50",
    " 12.5 ",
    "1d",
    "\t7",
    "1e999",
    "5.",
    "+.5",
]
CSV_HEADER = ",".join(CHURN.schema.names)


def make_customer(**values: object) -> dict:
    defaults = dict.fromkeys(CHURN.schema.names, "No")
    defaults.update(
        customerid="C-1",
        seniorcitizen=0,
        tenure=1,
        monthlycharges=20.0,
        totalcharges="20.0",
    )
    return defaults | values


def make_record(record_id: int, month: int = 1, **values: object) -> dict:
    batch_month = date(2023, month, 1)
    timestamp = datetime(2023, month, 10)
    metadata = {
        "record_id": record_id,
        "batch_month": batch_month,
        "observed_at": timestamp,
        "arrived_at": timestamp,
    }
    return make_customer(**metadata | values)


# A training set, an identical January batch and a February batch with drift in tenure.
TRAINING_ROWS = [
    make_customer(tenure=tenure, churn="Yes" if tenure % 3 else "No")
    for tenure in range(1, 21)
]
NO_DRIFT_ROWS = [make_record(i, 1, **row) for i, row in enumerate(TRAINING_ROWS)]
DRIFTED_ROWS = [make_record(100 + i, 2, tenure=20) for i in range(5)]


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def write_parquet(
    path: Path, table_name: str, rows: list[dict], exclude_columns: tuple[str, ...] = ()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]).drop_columns(
            list(exclude_columns)
        ),
        path,
    )


def write_csv(
    path: Path, rows: list[dict], columns: Sequence[str] = tuple(CHURN.schema.names)
) -> str:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values so that ties, duplicates, nulls and hot keys are common."""
    rng = random.Random(seed)
    return {
        **_generate_dataset_tables(rng),
        **_generate_upload_tables(rng),
        **_generate_tracking_tables(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 1, 29, 30, 59, 70, 84]), hours=rng.choice([0, 2, 23])
    )
    return (
        datetime(2023, 1, 1) + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    )


def _random_customer_id(rng: random.Random) -> str | None:
    return rng.choice(
        [
            "SHARED",
            "SHARED",
            rng.choice([None, "", " C-1", "c-1"]),
            *[f"C-{rng.randrange(90)}"] * 4,
        ]
    )


def _random_customer(rng: random.Random) -> dict:
    tenure = rng.choice([0, -1, None, *range(1, 41)])
    price = rng.randrange(200, 1201) / 10
    row = {name: rng.choice(["Yes", "No"]) for name in CHURN.categorical}
    churned = rng.random() < 1 / (
        1 + math.exp((tenure or 0) / 10 - 1 - (row["partner"] == "No"))
    )
    return row | {
        "customerid": _random_customer_id(rng),
        "seniorcitizen": rng.choice([0, 0, 0, 1, 1, 2, None]),
        "tenure": tenure,
        "contract": rng.choice(["Rolling", "Rolling", "Term 12", "Term 12", None, ""]),
        "paymentmethod": rng.choice(["Card"] * 8 + EDGE_CASE_STRINGS + LONG_NOTES),
        "monthlycharges": (
            price
            if rng.random() < 0.9
            else rng.choice([None, NAN, INF, -INF, 0.0, -0.0])
        ),
        "totalcharges": (
            f"{price * rng.randrange(1, 30):.2f}"
            if rng.random() < 0.8
            else rng.choice(EDGE_CASE_NUMERIC_STRINGS)
        ),
        "churn": (
            ("Yes" if churned else "No")
            if rng.random() < 0.9
            else rng.choice([None, "", "yes", "No "])
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_dataset_tables(rng: random.Random) -> dict[str, list[dict]]:
    # By month: two typical batches, then blank total charges, out-of-range prices, unseen categories and a single record.
    batch_specs = {
        1: (150, {}),
        2: (300, {}),
        4: (40, {"totalcharges": " ", "churn": "No"}),
        5: (40, {"monthlycharges": 9950.0}),
        6: (
            40,
            {
                "internetservice": "Wireless",
                "paymentmethod": "Wallet",
                "seniorcitizen": 9,
            },
        ),
        9: (1, {"churn": None}),
    }
    prod_rows = []
    for month, (n_rows, overrides) in batch_specs.items():
        for _ in range(n_rows):
            observed_at = _random_timestamp(rng)
            arrived_at = observed_at + timedelta(
                hours=rng.choice([-1, 1, 72, 72, 500]), microseconds=rng.choice([0, 1])
            )
            timestamps = {
                "observed_at": observed_at if rng.random() < 0.9 else None,
                "arrived_at": arrived_at,
            }
            prod_rows.append(
                make_record(
                    len(prod_rows),
                    month,
                    **_random_customer(rng) | timestamps | overrides,
                )
            )

    def generate_batch_rows(n_rows: int, months: list[date | None]) -> list[dict]:
        return [
            _random_customer(rng) | {"batch_month": rng.choice(months)}
            for _ in range(n_rows)
        ]

    training_rows = generate_batch_rows(500, [None, None, date(2022, 11, 1)]) + [
        make_customer(contract="Only in training")
    ]
    pending_rows = generate_batch_rows(
        40, [date(2022, 11, 1), date(2022, 12, 1), date(2023, 1, 1)]
    )
    rows_by_table = {
        "train_data": training_rows,
        "untrained_data": pending_rows,
        "prod_data": prod_rows,
    }
    return {name: _add_duplicates(rng, rows) for name, rows in rows_by_table.items()}


def _location(rng: random.Random) -> str:
    edge_case_uris = [
        "s3a://b//hot.csv?v=1",
        "S3://b/hot.csv#x",
        "s3://B/hot.csv",
        "s3://b/a%20b//\u00e9 .csv",
        "s3://b/x\ny",
    ]
    invalid_uris = [
        "",
        "b/hot.csv",
        "s3:///k",
        "s3://b",
        "s3://b//",
        "s3://b?x/k",
        "s3+x://b/k",
        " s3://b/k",
    ]
    return rng.choice(
        [
            "s3://b/hot.csv",
            "s3://b/hot.csv",
            f"s3://b/{rng.randrange(40)}",
            rng.choice(edge_case_uris + invalid_uris),
        ]
    )


def _generate_upload_tables(rng: random.Random) -> dict[str, list[dict]]:
    columns = CHURN.schema.names
    layouts = [
        columns,
        columns,
        columns[::-1],
        columns[1:],
        columns[:-1],
        columns[3:],
        [*columns, "", "x", "x"],
        [*columns, "tenure"],
    ]
    numeric_strings = [text or "" for text in EDGE_CASE_NUMERIC_STRINGS] + [
        "+7",
        " 007 ",
        "2147483648",
        "-2147483648",
        "9" * 19,
        "\u0663",
    ]

    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or "," in text or rng.random() < 0.1
            else text
        )

    file_rows, line_rows = [], []
    for file_id in range(70):
        file_rows.append(
            {
                "file_id": file_id,
                "file_uri": _location(rng),
                "uploaded_at": _random_timestamp(rng),
            }
        )
        layout = rng.choice(layouts)
        header = ",".join(map(format_csv_field, layout))
        header = rng.choice(
            [header] * 12 + ["", header + '"', header.replace(",", ";"), header.upper()]
        )
        lines = [header]
        for _ in range(rng.choice([0, 1, 3, 30])):
            row = _random_customer(rng)
            if rng.random() < 0.3:
                row[rng.choice(["seniorcitizen", *CHURN.numeric])] = rng.choice(
                    numeric_strings
                )
            line = ",".join(format_csv_field(row.get(name)) for name in layout)
            malformed_lines = [
                "",
                header,
                line[:40],
                line + ",x",
                'x"' + line,
                '""x,' + line,
                " ",
            ]
            lines.append(rng.choice([line] * 16 + malformed_lines))
        numbered_lines = [
            {"file_id": file_id + 2, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]
        line_rows += numbered_lines[1:] if rng.random() < 0.05 else numbered_lines
    return {"csv_files": file_rows, "csv_lines": line_rows}


def _generate_tracking_tables(rng: random.Random) -> dict[str, list[dict]]:
    experiment_names = ["TRAIN_MODEL", "DATA_DRIFT_DETECTION", "train_model", "unused"]
    metric_keys = [
        "drift_detected",
        "drift_detected",
        "f1_score",
        "f1_score",
        "accuracy",
        "psi_tenure",
        "F1_SCORE",
    ]
    labels = ["Yes", "Yes", "No", "No", "No", None, "yes", ""]

    def random_run_id(n_runs: int = 130) -> str:
        return f"{rng.choice([0, rng.randrange(n_runs), rng.randrange(n_runs)]):032x}"

    def generate_table(table_name: str, n_rows: int, make_row) -> list[dict]:
        return [
            dict(zip(SCHEMAS[table_name].names, make_row(i), strict=True))
            for i in range(n_rows)
        ]

    def make_run(index: int) -> tuple:
        execution_id = rng.choice([None, *range(35)])
        status = rng.choice(["FINISHED", "FINISHED", "FINISHED", "FAILED", "RUNNING"])
        return (
            f"{index:032x}",
            rng.choice([1, 1, 2, 2, 3, 77]),
            execution_id,
            status,
            _random_timestamp(rng),
            None,
        )

    def make_scored_row(_: int) -> tuple:
        probability = rng.choice(
            [
                rng.random(),
                rng.randrange(21) / 20,
                rng.choice([None, NAN, -0.1, 1.5, 1e-300]),
            ]
        )
        return (
            random_run_id(12),
            _random_customer_id(rng),
            _random_timestamp(rng),
            probability,
            rng.choice(labels),
            rng.choice(labels),
        )

    def make_metric(_: int) -> tuple:
        value = rng.choice([0.0, 0.0, 0.0, 1.0, 0.5, NAN, INF, -INF])
        return (
            random_run_id(),
            rng.choice(metric_keys),
            value,
            rng.choice([0, 0, 1, -1]),
            _random_timestamp(rng),
        )

    def make_request(_: int) -> tuple:
        return (
            rng.randrange(45),
            rng.choice(experiment_names[:3] * 4 + EDGE_CASE_STRINGS + LONG_NOTES),
            _random_timestamp(rng),
        )

    def make_param(_: int) -> tuple:
        return (
            random_run_id(),
            rng.choice(["data_version", "remark"]),
            rng.choice(EDGE_CASE_STRINGS),
            _random_timestamp(rng),
        )

    def make_input(_: int) -> tuple:
        return (
            random_run_id(),
            rng.choice(["training", None]),
            rng.choice([None, *[_location(rng)] * 5]),
            _random_timestamp(rng),
        )

    log_table_specs = {
        "scored_rows": (700, make_scored_row),
        "run_metrics": (600, make_metric),
        "run_requests": (150, make_request),
        "run_params": (300, make_param),
        "run_inputs": (200, make_input),
    }
    return {
        "experiments": generate_table(
            "experiments",
            len(experiment_names),
            lambda i: (i + 1, experiment_names[i], _random_timestamp(rng)),
        ),
        "runs": generate_table("runs", 120, make_run),
        **{
            name: _add_duplicates(rng, generate_table(name, n_rows, make_row))
            for name, (n_rows, make_row) in log_table_specs.items()
        },
    }
