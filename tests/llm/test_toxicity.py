import numpy as np
import pyarrow as pa
import pytest

from modelkeel.llm.block_max import BlockMaxIndex, SparseRows
from modelkeel.llm.ragged import Ragged
from modelkeel.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    count_terms,
    fit_sigmoid,
)
from modelkeel.sources.workspace import create_local_df
from tests.llm.corpus import df_from_texts, generate_prose

# Nonsense words that stand in for real insults.
TOXIC_WORDS = ("grobnik", "snarfle", "blorft")


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(dense)
    return SparseRows(Ragged.from_rows(terms, rows, len(dense)), dense[rows, terms])


@pytest.fixture(scope="module")
def labelled(spark):
    insults = [
        f"{TOXIC_WORDS[seed % 3]} {TOXIC_WORDS[seed % 5 % 3]}" if seed % 4 == 0 else ""
        for seed in range(240)
    ]
    docs_df = df_from_texts(
        spark,
        [f"{generate_prose(50, seed)} {insult}" for seed, insult in enumerate(insults)],
    )
    return docs_df, create_local_df(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(240)],
        "doc_id long, toxic int",
    )


@pytest.mark.parametrize("k", [1, 5, 400])
def test_pruned_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (300, 25)) * (rng.random((300, 25)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(dense), 25, block_size=8)
    for query in dense[:60]:
        scores = dense @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert actual.tolist() == expected
        assert actual_scores == pytest.approx(scores[expected])


def test_blocks_below_top_k_threshold_are_pruned(monkeypatch):
    dense = np.linspace(1, 0.01, 800)[:, None]
    index = BlockMaxIndex(to_sparse_rows(dense), 1, block_size=8)
    scored_blocks = []
    original_score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or original_score_blocks(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [0, 1, 2]
    assert len(scored_blocks) < 10


def test_counts_words_and_stems_in_unicode_text():
    counts, terms = count_terms(pa.array(["“Grobnik”—GROBNIK, ÄRGER an", ""]), 4)
    term_counts = dict(zip(terms.take(counts[0][0]).to_pylist(), counts[0][1]))
    assert term_counts == {"grobnik": 2, "grob-": 2, "ärger": 1, "ärge-": 1, "an": 1}
    assert not len(counts[1][0])


def test_calibration_recovers_sigmoid_parameters_from_downsampled_data():
    rng = np.random.default_rng(0)
    votes = rng.random(60_000)
    is_toxic = rng.random(len(votes)) < 1 / (1 + np.exp(4 - 6 * votes))
    is_sampled = is_toxic | (rng.random(len(votes)) < 0.25)
    fitted_params = fit_sigmoid(
        votes[is_sampled],
        is_toxic[is_sampled],
        np.where(is_toxic[is_sampled], 1.0, 4.0),
    )
    assert fitted_params == pytest.approx([-4, 6], abs=0.2)


def test_scores_include_matched_terms_and_nearest_examples(spark, labelled):
    texts = [
        f"{generate_prose(5000, 999)} Snarfle!",
        f"{generate_prose(20, 998)} grobniks",
        generate_prose(50, 997),
        None,
    ]
    long_doc, inflected_doc, clean_doc, null_doc = (
        ToxicityModel.fit(*labelled)
        .score(df_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert long_doc.score > 0.7 and inflected_doc.score > 0.7
    assert clean_doc.score == null_doc.score < 0.05
    assert (sorted(long_doc.terms), inflected_doc.terms, null_doc.evidence) == (
        ["snar-", "snarfle"],
        ["grob-"],
        [],
    )
    assert all(
        example.toxic and example.doc_id % 4 == 0 for example in long_doc.evidence
    )
    similarities = [example.similarity for example in long_doc.evidence]
    assert similarities == sorted(similarities, reverse=True) and similarities[
        0
    ] == pytest.approx(1)


def test_model_respects_max_examples_and_max_postings(labelled):
    assert np.bincount(
        ToxicityModel.fit(*labelled, ToxicitySettings(max_examples=100)).is_toxic
    ).tolist() == [50, 50]
    assert (
        0
        < len(
            ToxicityModel.fit(
                *labelled, ToxicitySettings(max_postings=40)
            ).index._weights
        )
        <= 40
    )


def test_scores_default_to_one_half_without_labels(labelled):
    docs_df, labels_df = labelled
    assert {
        row.score
        for row in ToxicityModel.fit(docs_df, labels_df.limit(0))
        .score(docs_df)
        .collect()
    } == {0.5}
