"""Tests for the pipeline stages, using a corpus with one injected bad document per filtering stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from modelkeel.sources.tables import load_table
from modelkeel.sources.workspace import materialize
from tests.llm.corpus import generate_prose, df_from_rows, write_tables

BENCHMARK_QUESTION = generate_prose(25, 900)
CLEAN_TEXTS = [generate_prose(150, seed) for seed in range(10)]
INJECTED_TEXTS = {
    "junk": "CLICK!! HERE!! NOW!! "
    + generate_prose(30, 901).upper().replace(" ", "!! "),
    "only boilerplate": generate_prose(12, 902),
    "near copy": CLEAN_TEXTS[0] + " One more.",
    "leak": f"{generate_prose(80, 903)} {BENCHMARK_QUESTION.upper()}",
}


def test_each_stage_removes_only_its_injected_document(spark, tmp_path):
    texts_with_boilerplate = [
        f"Home | Shop | Help\n{text}\n{INJECTED_TEXTS['only boilerplate']}"
        for text in CLEAN_TEXTS
    ]
    data_dir = write_tables(
        tmp_path,
        [*INJECTED_TEXTS.values(), *texts_with_boilerplate],
        [BENCHMARK_QUESTION],
    )
    docs_df = load_table(spark, data_dir, "documents")
    case_by_doc_id = {
        row.doc_id: case
        for row in docs_df.collect()
        for case, text in INJECTED_TEXTS.items()
        if row.text == text
    }
    for (name, stage), case in zip(corpus_pipeline.STAGES, INJECTED_TEXTS):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert [
            case_by_doc_id.get(row.doc_id)
            for row in input_df.join(docs_df, "doc_id", "anti").collect()
        ] == [case]
    assert sorted(docs_df.select("text", "n_chars").collect()) == sorted(
        (text, len(text)) for text in CLEAN_TEXTS
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(packed_df.select("doc_id").collect()) == sorted(
        docs_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, odd_corpus_dir, name, stage
):
    rows = [
        (None, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
        (2, None),
        (3, ""),
    ]
    docs_df = df_from_rows(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    extended_df = docs_df.withColumns(
        {name: lit("extra") for name in ("kept", "n_dropped", "n_hit", "length")}
    )
    assert len(stage(spark, extended_df, odd_corpus_dir).collect()) == (
        3 if name == "quality_rules" else 5
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
