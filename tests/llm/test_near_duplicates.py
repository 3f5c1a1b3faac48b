import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from modelkeel.llm import near_duplicates
from modelkeel.llm.components import connected_components
from modelkeel.llm.lonely_shingles import count_exclusive_shingles
from modelkeel.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from modelkeel.llm.ragged import Ragged, mix64
from modelkeel.llm.shingles import JaccardSimilarity, fast_similarity_sketch
from modelkeel.sources.workspace import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    df_from_texts,
    generate_prose,
    df_from_rows,
    words,
)


def brute_force_components(texts: list[str], width: int) -> list[int]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        for tokens in tokenized
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j]):
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return components


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates around the threshold, a transitive chain, and distinct texts that share a passage."""
    rng = random.Random(0)
    base = words(100, 1)
    passage = words(60, 2)
    chain_words = words(400, 3)
    texts = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    for seed in range(120):
        edited = base.copy()
        for position in rng.sample(range(0, 100, 9), rng.randint(2, 4)):
            edited[position] = rng.choice(["this", "that"])
        texts += [edited, passage + words(rng.randint(4, 40), seed % 100 + 10)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("block_documents", [4, 1000])
def test_groups_match_brute_force_pairwise_comparison(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    monkeypatch.setattr("modelkeel.llm.frames.BROADCAST_IDS", 10 * block_documents)
    texts = make_near_duplicate_texts()
    assert collect_by_doc_id(
        near_duplicate_groups(df_from_texts(spark, texts)), "component_id"
    ) == brute_force_components(texts, 5)


def test_counts_exclusive_shingles_across_tasks(spark):
    texts = make_near_duplicate_texts()
    rows = [
        (doc_id, doc_id % 50, doc_id % 3 > 0, text) for doc_id, text in enumerate(texts)
    ]
    shingles = [set(pairwise(text.split())) for text in texts]
    components = defaultdict(set)
    for doc_id, component, *_ in rows:
        for shingle in shingles[doc_id]:
            components[shingle].add(component)
    counts = [
        (doc_id, sum(len(components[shingle]) == 1 for shingle in shingles[doc_id]))
        for doc_id, _, is_tested, _ in rows
        if is_tested
    ]
    members_df = create_local_df(
        spark,
        rows,
        "doc_id bigint, component_id bigint, is_tested boolean, text string",
    )
    assert_same_rows(
        count_exclusive_shingles(members_df, JaccardSimilarity(width=2), 0),
        [row for row in counts if row[1]],
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle():
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        "x y",
        "X  y",
        "x y z",
        "",
        " ",
    ]
    assert JaccardSimilarity(width=4).groups(pa.array(texts)).tolist() == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(scale):
    size, n_pairs = 9 * scale, 200
    starts = np.repeat(np.arange(n_pairs) * 10**6, 2) + np.tile([0, scale], n_pairs)
    sets = Ragged(
        mix64((starts[:, None] + np.arange(size)).ravel()),
        np.arange(2 * n_pairs + 1) * size,
    )
    bins = fast_similarity_sketch(sets, 200)
    estimates = (bins[::2] == bins[1::2]).mean(axis=1)
    assert bins.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 200)
    assert (fast_similarity_sketch(sets.take(np.array([7])), 200) == bins[7]).all()
    keys = JaccardSimilarity().band_keys(sets).values.reshape(len(sets), -1)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_rejects_lsh_bands_with_low_recall_at_threshold():
    assert JaccardSimilarity(percent=50, band_size=2)
    with pytest.raises(ValueError, match="miss links"):
        JaccardSimilarity(percent=50)


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_prose(50, 1)
    text_b = generate_prose(50, 2)
    documents = df_from_rows(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (5, text_a),
            (5, text_b),
            (7, text_b),
            (8, None),
            (9, None),
        ],
    )
    expected = [
        (None, None, True),
        (1, 1, True),
        (5, 1, False),
        (5, 1, False),
        (7, 1, False),
        (8, 8, True),
        (9, 9, True),
    ]
    assert_same_rows(near_duplicate_groups(documents).drop("n_shingles"), expected)
    assert_same_rows(
        drop_near_duplicates(documents),
        [(None, text_a), (1, text_a), (8, None), (9, None)],
    )


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "one bigint, other bigint")),
        expected,
    )
