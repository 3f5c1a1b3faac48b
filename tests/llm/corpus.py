"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from modelkeel.sources.workspace import create_local_df

_SYLLABLES = "ka lo mi nu pe ra si to vu wa xe zo ü é".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed)).capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\v\f\r\n\n ",
    "one",
    "ONE",
    "two words ",
    "trailing spaces  ",
    "a\x00b \x1f c",
    "Ünïcode ΟΔΟΣ İstanbul e\u0301 \u0301x 中文。 🙂🙂 \ufeff",
    "no\u00a0break \u00a0 \u2003 wide \u3000space\u0085next\u2028line",
    "it's we'll 'S 12345 3.14  double  spaces\r\nand\r\nreturns\r\n",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 5001,
    "same line.\nsame line.\n same line.\n\n\nSAME LINE.",
    "round and round we go, " * 30,
    "\n".join(generate_prose(60, seed) for seed in range(120)),
]


def df_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return df_from_rows(spark, enumerate(texts))


def df_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_texts(data_dir: str) -> dict[int, str]:
    rows = (
        pq.read_table(Path(data_dir) / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def write_tables(
    output_dir: Path, texts: list[str | None], benchmark_texts: list[str | None]
) -> str:
    def write_table(name: str, **columns: pa.Array) -> None:
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")

    ids = pa.array([7 * i - 20 for i in reversed(range(len(texts)))], pa.int64())
    nulls = pa.nulls(len(texts), pa.string())
    lengths = pa.array([len(text) if text else None for text in texts], pa.int64())
    write_table(
        "documents",
        doc_id=ids,
        text=pa.array(texts, pa.string()),
        lang=nulls,
        source=nulls,
        n_chars=lengths,
    )
    write_table(
        "labels",
        doc_id=ids,
        toxic=pa.array([(0, 1, None)[i % 3] for i in range(len(texts))], pa.int32()),
    )
    write_table(
        "benchmark",
        item_id=pa.array(range(8, 8 + len(benchmark_texts)), pa.int64()),
        text=pa.array(benchmark_texts, pa.string()),
    )
    return str(output_dir)
