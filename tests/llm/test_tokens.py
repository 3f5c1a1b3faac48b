import json
import pickle
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from modelkeel.errors import NotFoundError, PublishError
from modelkeel.llm import perfect_hash
from modelkeel.llm.encoding import _LETTERS, Encoder, TokenizerError, tokenizer_path
from modelkeel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from modelkeel.llm.ragged import Ragged
from modelkeel.llm.token_counts import MergeTable, MergingEncoder
from modelkeel.llm.token_store import TokenStore
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, df_from_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u0301",
        "a",
        "aa",
        "the",
        "Σ",
        "İ",
        "'s",
        "'",
    ]
    + ["1", "!", "<", "中", "<|endoftext|>", "<|startoftext|>", ".", " Été", " word"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def to_id_lists(ids: Ragged) -> list[list[int]]:
    return [ids[row].tolist() for row in range(len(ids))]


def encode_with_reference_tokenizer(
    encoder: Encoder, texts: list[str]
) -> list[list[int]]:
    return [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("kind", [Encoder, MergingEncoder])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_tokenizer_on_full_texts(kind, name, monkeypatch):
    monkeypatch.setattr("modelkeel.llm.encoding.REMEMBERED_CHUNKS", 50)
    encoder = kind(tokenizer_path(name))
    assert all(encoder._cuts) and encoder._spelling

    @hypothesis.settings(max_examples=300, deadline=None, database=None)
    @hypothesis.given(TEXTS)
    def assert_matches_reference(texts):
        assert to_id_lists(
            encoder.encode(pa.array(["skipped", *texts]).slice(1))
        ) == encode_with_reference_tokenizer(encoder, texts)

    assert_matches_reference()


def test_text_is_not_split_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["e", "o", " ", "e ", "e o"])
    }
    Tokenizer(models.BPE(vocabulary, [("e", " "), ("e ", "o")])).save(
        path := str(tmp_path / "across.json")
    )
    assert to_id_lists(Encoder(path).encode(pa.array(["e oe e"]))) == [[4, 3, 0]]


def test_overlapping_pairs_merge_by_rank_then_left_to_right():
    table = MergeTable(np.array([[1, 2, 5], [0, 0, 3], [3, 3, 4], [0, 1, 6]]))
    symbols = Ragged(
        np.array([0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 2, 1]), np.array([0, 5, 8, 11, 12])
    )
    assert to_id_lists(table.apply(symbols)) == [[4, 0], [3, 0], [0, 5], [1]]


def test_unsupported_or_missing_tokenizers_are_rejected(tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_path(WORD_TOKENIZER)).read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(TokenizerError, match="dropout"):
        MergingEncoder(str(tmp_path / "dropout.json"))
    with pytest.raises(TokenizerError, match="after the merges"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
    with pytest.raises(TokenizerError, match="not a file"):
        Encoder(str(tmp_path / "absent.json"))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = np.arange(n_keys) * 2**40 - 5
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_key_lookup_across_shards_and_index_partitions(
    spark, settings, tmp_path, byte_tokenizer
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    texts = {
        3 * i - 9: text
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(9, seed) for seed in range(80))]
        )
    }
    texts |= {-(2**63): "least", 2**63 - 1: "greatest"}
    docs_df = df_from_rows(spark, [(None, "no key"), *texts.items(), (6, texts[6])])
    store = TokenStore.write(
        docs_df,
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        shard_tokens=50,
        part_keys=20,
    )
    assert (
        len(list(tmp_path.glob("shards/*.ids"))) > 8
        and len(list(tmp_path.glob("index/*.mph"))) > 4
    )

    reader = pickle.loads(pickle.dumps(TokenStore.open(store.uri)))
    expected = {
        key: [*byte_tokenizer.encode(text or "").ids, 0]
        for key, text in (texts | {None: "no key"}).items()
    }
    assert all(reader.lookup(key).tolist() == expected[key] for key in texts)
    assert all(reader.lookup(key) is None for key in range(1, 300, 3))

    # A failed task leaves orphan files that are not listed in the manifest.
    (tmp_path / "shards" / "1.ids").write_bytes(b"orphan")
    rows = reader.read(spark).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in sorted(rows, key=lambda row: row.start)
    ]
    assert actual == [(key, expected[key]) for key in [*sorted([*texts, 6]), None]]

    keys_df = df_from_rows(
        spark, [(key, None) for key in (None, 0, 0, 1, 3, 6, 12, 2**63 - 1)]
    )
    first_row_by_doc_id = {
        row.doc_id: row for row in sorted(rows, key=lambda row: -row.start)
    }
    assert sorted(reader.fetch(keys_df).collect()) == [
        first_row_by_doc_id[key] for key in (0, 3, 6, 12, 2**63 - 1)
    ]


def test_token_ids_wider_than_16_bits_are_not_truncated(spark, tmp_path):
    store = TokenStore.write(
        df_from_rows(spark, [(1, "")]),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        70_000,
    )
    assert (store.id_bytes, store.lookup(1).tolist()) == (4, [70_000])


def test_incomplete_store_cannot_be_overwritten_or_opened(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    with pytest.raises(PublishError):
        TokenStore.write(
            df_from_rows(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER)
        )
    with pytest.raises(NotFoundError):
        TokenStore.open(str(tmp_path))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_all_letter_pairs_match_reference_tokenizer(name):
    encoder = Encoder(tokenizer_path(name))
    texts = ["".join(f" {first}{second}" for second in _LETTERS) for first in _LETTERS]
    assert to_id_lists(
        encoder.encode(pa.array(texts))
    ) == encode_with_reference_tokenizer(encoder, texts)
