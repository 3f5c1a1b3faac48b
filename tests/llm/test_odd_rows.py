"""Tests for how each operator handles null IDs, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import expr, lit

from modelkeel.llm.chat_layouts import turns_from_json
from modelkeel.llm.chat_template import ChatTemplate
from modelkeel.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from modelkeel.llm.encoding import tokenizer_path
from modelkeel.llm.frames import BATCH_BYTES
from modelkeel.llm.licenses import scan_licenses
from modelkeel.llm.line_dedup import remove_repeated_lines
from modelkeel.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from modelkeel.llm.packing import tokenize_and_split, pack_pieces
from modelkeel.llm.quality import clean_lines
from modelkeel.llm.queries import WORD_TOKENIZER
from modelkeel.llm.token_counts import count_tokens
from modelkeel.llm.token_store import TokenStore
from modelkeel.llm.toxicity import ToxicityModel
from modelkeel.sources.workspace import create_local_df, new_scratch_path
from tests.llm.corpus import df_from_texts, generate_prose, df_from_rows

ROWS = [
    (None, generate_prose(30, 1)),
    (None, None),
    (1, generate_prose(30, 2)),
    (1, generate_prose(30, 2)),
    (1, generate_prose(30, 3)),
    (2, None),
    (3, ""),
]

CONFLICTING_COLUMNS = (
    "N_WORDS",
    "kept",
    "score",
    "terms",
    "licenses",
    "category",
    "n_tokens",
    "start",
    "ids",
    "n_hit",
    "spans",
    "row",
    "length",
    "offset",
    "component_id",
    "digest",
    "n_lines",
    "place",
    "batch",
    "toxic",
    "_carried_0",
    "_sentences",
    "text_hash",
    "places",
    "line_hash",
    "_text_hash",
    "_places",
    "_other_doc_id",
    "_salt",
    "_text_key",
    "_row",
    "_other__text_key",
    "_earlier_spans",
    "_earlier_item_ids",
    "_written",
    "_layout",
    "_aside_0",
    "_aside_2",
)


def items(documents):
    return create_local_df(
        documents.sparkSession, [(1, "absent")], "item_id bigint, text string"
    )


def stored_and_read(documents):
    spark = documents.sparkSession
    return TokenStore.write(
        documents, new_scratch_path(spark, "test"), tokenizer_path(WORD_TOKENIZER)
    ).read(spark)


def formatted_as_chat(documents):
    # Build synthetic chat turns, using each text as both prompt and response.
    record = expr("to_json(named_struct('prompt', text, 'response', text))")
    return ChatTemplate().format(
        turns_from_json(documents.withColumn("text", record), "text")
    )


COLUMN_PRESERVING_OPERATORS = {
    "quality": clean_lines,
    "toxicity": lambda df: ToxicityModel.fit(
        df, df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).score(df),
    "licenses": scan_licenses,
    "contamination": lambda df: find_contamination(df, items(df)),
    "contamination_in_blocks": lambda df: find_contamination(
        df, items(df).union(items(df)), block_bytes=1
    ),
    "drop_contaminated": lambda df: drop_contaminated(df, items(df)),
    "cut_spans": lambda df: cut_contaminated_spans(df, items(df)),
    "token_counts": lambda df: count_tokens(df, tokenizer_path(WORD_TOKENIZER)),
    "drop_near_duplicates": drop_near_duplicates,
    "line_dedup": remove_repeated_lines,
    "placing": lambda df: pack_pieces(df.withColumn("length", lit(700))),
    "chat": formatted_as_chat,
}

COLUMN_IGNORING_OPERATORS = {
    "token_store": stored_and_read,
    "packing": lambda df: pack_pieces(
        tokenize_and_split(df, tokenizer_path(WORD_TOKENIZER))
    ),
    "near_duplicates": near_duplicate_groups,
}


@pytest.mark.parametrize(
    "name", COLUMN_PRESERVING_OPERATORS | COLUMN_IGNORING_OPERATORS
)
def test_preserves_rows_with_null_or_duplicate_ids_and_conflicting_columns(spark, name):
    documents = df_from_rows(spark, ROWS).withColumns(
        {column: lit("extra") for column in (*CONFLICTING_COLUMNS, "odd.`name")}
    )
    result_df = (COLUMN_PRESERVING_OPERATORS | COLUMN_IGNORING_OPERATORS)[name](
        documents
    )
    rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in ROWS
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if name in COLUMN_PRESERVING_OPERATORS:
        internal_columns = [
            column for column in CONFLICTING_COLUMNS if column.startswith("_")
        ]
        assert {
            row[column] for row in rows for column in (*internal_columns, "odd.`name")
        } == {"extra"}


def test_texts_exceeding_batch_size_are_not_truncated(spark):
    texts = ["a b", "word " * (BATCH_BYTES // 2), "", "word " * (BATCH_BYTES // 4), "c"]
    rows = (
        clean_lines(df_from_texts(spark, texts).coalesce(1))
        .orderBy("doc_id")
        .select("n_words")
        .collect()
    )
    assert [row.n_words for row in rows] == [len(text.split()) for text in texts]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1L AS doc_id, string(X'6120FF2062') AS text")
    assert count_tokens(
        corrupt_df, tokenizer_path(WORD_TOKENIZER)
    ).first().n_bytes == len("a \ufffd b".encode())
