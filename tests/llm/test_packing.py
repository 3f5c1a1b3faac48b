import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelkeel.llm.encoding import tokenizer_path
from modelkeel.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_lengths,
    pack_pieces,
)
from modelkeel.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import df_from_texts, generate_prose


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_packs_each_item_once_using_no_more_bins_than_best_fit(lengths):
    bins = pack_lengths(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)
    assert len(bins) <= len(best_fit_decreasing(lengths, 30))


def test_item_swaps_save_one_bin_over_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert (len(best_fit_decreasing(lengths, 10)), len(pack_lengths(lengths, 10))) == (
        3,
        2,
    )


def test_item_swaps_eliminate_most_excess_best_fit_bins_on_triplets():
    rng, lengths = random.Random(1), []
    for _ in range(500):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    assert len(best_fit_decreasing(lengths, 1000)) > 560
    assert len(pack_lengths(lengths, 1000)) < 530


def test_sequences_preserve_document_token_order(spark, word_tokenizer):
    texts = [None, *(generate_prose(seed, seed) for seed in range(1, 60))]
    pieces_df = tokenize_and_split(
        df_from_texts(spark, texts),
        tokenizer_path(WORD_TOKENIZER),
        capacity=64,
        end_id=9,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_pieces=30)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    reconstructed_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        reconstructed_ids[piece.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    assert reconstructed_ids == [
        [*word_tokenizer.encode(text or "").ids, 9] for text in texts
    ]
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_lengths([3, 11], 10)
