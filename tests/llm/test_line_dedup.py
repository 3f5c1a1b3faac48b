from pathlib import Path

import pyarrow.parquet as pq
import pytest

from modelkeel.llm.line_dedup import LineIndex, remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, df_from_texts, df_from_rows


@pytest.mark.parametrize("n_buckets", [None, 2])
def test_deduplicates_against_all_previous_batches_across_compactions(
    spark, tmp_path, n_buckets
):
    dropped_counts, levels = [], []
    for day in range(5):
        index = LineIndex(spark, str(tmp_path), runs_per_level=2, n_buckets=n_buckets)
        batch_df = df_from_texts(spark, [f"News of day {day}\n Footer\nFOOTER\t"])
        dropped_counts += collect_by_doc_id(
            index.ingest(batch_df, f"day {day}", min_documents=4), "n_dropped"
        )
        levels.append(
            sorted(int(run.batch.removeprefix("level ")) for run in index.runs)
        )
    assert dropped_counts == [0, 0, 0, 2, 2]
    assert levels == [[0], [1], [0, 1], [2], [0, 2]]

    files = Path(index.runs[0].path.removeprefix("file:")).glob("*.parquet")
    buckets = [pq.read_table(file).to_pydict() for file in files]
    assert len(buckets) <= 2
    assert all(bucket["line_hash"] == sorted(bucket["line_hash"]) for bucket in buckets)
    assert sorted(count for bucket in buckets for count in bucket["n_documents"]) == [
        1,
        1,
        1,
        1,
        4,
    ]


def test_lookup_joins_bucketed_runs_without_shuffling_them(spark, tmp_path, capsys):
    location = str(tmp_path / "it's 100% here")
    tables_before = spark.catalog.listTables()
    LineIndex(spark, location, n_buckets=3).ingest(
        df_from_texts(spark, ["a\nb", "b"]), "first"
    )
    reopened = LineIndex(spark, location, n_buckets=5)
    reopened.ingest(df_from_texts(spark, ["B\nc"]), "second")
    counts_df = reopened.look_up(
        df_from_texts(spark, ["a", "b", "b", "c", "d"]).selectExpr(
            "unhex(md5(text)) AS line_hash"
        )
    )
    counts_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    run_scan_idx = next(
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    batch_scan_idx = next(i for i, line in enumerate(plan_lines) if "Scan" in line)
    assert batch_scan_idx < run_scan_idx and not any(
        "Exchange" in line for line in plan_lines[batch_scan_idx:]
    )
    assert sum("SortMergeJoin" in line for line in plan_lines) == 2
    assert sorted(row.n_documents for row in counts_df.collect()) == [0, 1, 1, 3]
    assert spark.catalog.listTables() == tables_before


def test_ingesting_same_batch_is_idempotent(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    batch_df = df_from_texts(spark, ["a\nb", "b\nc"])
    for _ in range(2):
        assert collect_by_doc_id(
            index.ingest(batch_df, "only", min_documents=2), "text"
        ) == ["a", "c"]


def test_counts_each_row_as_a_document_with_skewed_lines(spark, as_if_huge):
    rows = [
        (None, "hot\nx"),
        (None, "hot\n\ny"),
        (1, "hot\nz"),
        (1, "hot\nz"),
        (1, "Z\nÉ"),
        (2, None),
    ]
    rows += [(doc_id, "hot\né") for doc_id in (3, 4)] + [(5, "hot")]
    expected = [
        (None, "x", 2, 1),
        (None, "\ny", 3, 1),
        (1, "", 2, 2),
        (1, "", 2, 2),
        (1, "É", 2, 1),
        (2, "", 1, 0),
    ]
    expected += [(3, "é", 2, 1), (4, "é", 2, 1), (5, "", 1, 1)]
    assert_same_rows(
        remove_repeated_lines(df_from_rows(spark, rows), min_documents=3, n_batches=2),
        expected,
    )


def test_plan_uses_sort_merge_anti_join_without_python_udf(spark, capsys):
    remove_repeated_lines(df_from_texts(spark, ["text"]), n_batches=1).explain()
    plan = capsys.readouterr().out
    assert any(
        "SortMergeJoin" in line and "LeftAnti" in line for line in plan.splitlines()
    )
    assert "Python" not in plan and "Arrow" not in plan
