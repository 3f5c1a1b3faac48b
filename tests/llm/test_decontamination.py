import numpy as np
import pyarrow as pa
import pytest

from modelkeel.llm.decontamination import (
    BenchmarkNgramIndex,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from modelkeel.sources.workspace import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, df_from_texts

# Synthetic benchmark items and documents.
BENCHMARK_ITEMS = [
    (10, "Which río is the longest?"),
    (9, "is the longest day"),
    (9, "forty two"),
    (None, "zebra"),
    (3, None),
]
TEXTS = [
    "Él asks: WHICH río is -- the longest day, then? Forty-two.",
    "which río",
    "is the best",
    "Zebra",
    None,
    "forty two",
    "forty two",
]


@pytest.fixture
def tables(spark):
    return df_from_texts(spark, TEXTS).coalesce(1), create_local_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )


def test_ngram_matches_ignore_case_and_punctuation_and_do_not_span_documents(tables):
    result_df = find_contamination(*tables, width=3)
    assert collect_by_doc_id(result_df, "n_hit") == [8, 0, 0, 1, 0, 2, 2]
    assert collect_by_doc_id(result_df, "item_ids") == [
        ["10", "9"],
        [],
        [],
        [""],
        [],
        ["9"],
        ["9"],
    ]


def test_splitting_benchmark_into_blocks_gives_same_result(tables):
    single_block_df, multi_block_df = (
        find_contamination(*tables, 3, size, keep_text=True) for size in (10**6, 25)
    )
    assert multi_block_df.columns == single_block_df.columns
    assert_same_rows(multi_block_df, single_block_df)


def test_removes_contaminated_documents_or_spans(tables):
    assert collect_by_doc_id(drop_contaminated(*tables, width=3), "text") == [
        "which río",
        "is the best",
        None,
    ]
    cleaned_texts = collect_by_doc_id(cut_contaminated_spans(*tables, width=3), "text")
    assert cleaned_texts == [
        "Él asks: \n, then? \n.",
        "which río",
        "is the best",
        "\n",
        None,
        "\n",
        "\n",
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        "modelkeel.llm.decontamination.hash_tuples",
        lambda columns, seed: np.sum([*columns], axis=0),
    )
    _, n_hit, *_ = BenchmarkNgramIndex([("1", "a b c")], 3).scan(
        pa.array(["c b a", "a b c"])
    )
    assert n_hit.tolist() == [0, 3]
