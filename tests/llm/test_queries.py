"""Compare corpus queries with reference SQL or the tokenizers library on typical, edge-case and empty tables."""

import zlib
from collections import defaultdict
from itertools import accumulate, batched
from math import ceil

import duckdb
import numpy as np
import pytest

from modelkeel.llm import queries, queries_sql
from modelkeel.sources.tables import load_table, table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_texts


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(corpus_dir, name)).create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(
            query(spark, corpus_dir).select(*expected.columns), expected.fetchall()
        )


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, word_tokenizer):
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        n_tokens = len(word_tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_stored_token_ids_are_ordered_by_doc_id(spark, corpus_dir, byte_tokenizer):
    expected, start = [], 0
    for doc_id, text in read_texts(corpus_dir).items():
        ids = [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)


def test_every_chunk_is_packed_once_without_gaps(spark, corpus_dir, word_tokenizer):
    expected = [
        (doc_id, chunk_index, 2048 * chunk_index, len(ids), checksum(ids))
        for doc_id, text in read_texts(corpus_dir).items()
        for chunk_index, ids in enumerate(
            batched(
                [*word_tokenizer.encode(text, add_special_tokens=False).ids, 0], 2048
            )
        )
    ]
    rows = queries.packed_sequences(spark, corpus_dir).orderBy("offset").collect()
    assert_same_rows([row[:5] for row in rows], expected)

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [chunk.offset for chunk in chunks] == offsets
        assert total_length <= 2048
    assert len(sequences) <= ceil(1.02 * sum(row.length for row in rows) / 2048)


def test_quality_verdicts_match_labels(spark, medium_dir):
    rows = (
        queries.quality_verdicts(spark, medium_dir)
        .join(load_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.03


def test_toxicity_is_detected_in_held_out_documents(spark, medium_dir):
    rows = (
        queries.toxicity_scores(spark, medium_dir)
        .join(load_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert not {row.nearest_example for row in rows} & {row.doc_id for row in held_out}
    assert np.mean([row.predicted for row in held_out if row.toxic == 1]) > 0.6
    assert np.mean([row.predicted for row in held_out if row.toxic == 0]) < 0.02


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.license_findings])
def test_returns_one_row_per_document_without_nulls(spark, corpus_dir, query):
    rows = (
        query(spark, corpus_dir).drop("nearest_example", "nearest_similarity").collect()
    )
    assert sorted(row.doc_id for row in rows) == list(read_texts(corpus_dir))
    assert all(
        None not in row and 0 <= row.asDict().get("score", 0) <= 1 for row in rows
    )
