"""Token counting with vectorized BPE: merges are applied in rank order to all pre-tokens in a batch at once."""

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from modelkeel.llm.encoding import Encoder, TokenizerError
from modelkeel.llm.frames import map_texts
from modelkeel.llm.ragged import Ragged, lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` and ``n_tokens``, using a byte-level BPE file in ``tokenizers`` format.

    Counts match the library's with ``add_special_tokens=False``; a special token within a text counts as one token.
    Texts are never truncated, and null text is treated as empty. Rows are processed independently without a shuffle,
    so duplicate rows and null ids are preserved and empty input gives empty output. Other columns pass through unless
    their name collides with an output column.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        MergingEncoder(tokenizer_file)
    )

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), encoder.value.encode(texts).lengths]

    return map_texts(documents, count_batch, "n_bytes bigint, n_tokens bigint")


class MergeTable:
    """BPE merge rules, built from ``(left, right, result)`` token id triples in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._results = merges.astype(np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        ranks = np.arange(len(left))
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._results, ranks)
        # With duplicate or out-of-order rules, merging all occurrences of a pair at once could differ from merging
        # them sequentially.
        if (
            not self._pairs.is_unique
            or (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any()
        ):
            raise TokenizerError(
                "every merge must be listed once, after the merges that make its parts"
            )

    def apply(self, symbols: Ragged) -> Ragged:
        """Apply the merges and return the resulting token ids for each row. Rows must be non-empty.

        Each iteration merges all occurrences of the lowest-ranked pair in every row. Fully merged rows are removed
        from the working arrays, and ranks are recomputed only for pairs adjacent to a merge.
        """
        values = symbols.values.astype(np.int64)
        lengths = symbols.lengths
        source_indices = stale_indices = np.arange(len(values))
        ranks = np.empty(len(values), np.int32)
        output_ids = np.full(len(values), -1)
        while len(values):
            offsets = lengths_to_offsets(lengths)
            ranks[stale_indices] = self._ranks(
                values[stale_indices], values.take(stale_indices + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            output_ids[source_indices[~is_active]] = values[~is_active]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            values[merge_indices] = self._results[ranks[merge_indices]]
            ranks[merge_indices], is_active[merge_indices + 1] = -1, False
            lengths = np.add.reduceat(is_active, offsets[:-1])
            values = values[is_active]
            ranks = ranks[is_active]
            source_indices = source_indices[is_active]
            lengths = lengths[lengths > 0]
            changed_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([changed_indices, changed_indices - 1])
        return Ragged(output_ids.astype(np.uint32), symbols.offsets).where(
            output_ids >= 0
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the leftmost."""
    is_run_start = np.diff(indices, prepend=-2) != 1
    return indices[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


class MergingEncoder(Encoder):
    """An encoder that runs BPE merges in NumPy, using ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, path: str):
        super().__init__(path)
        definition = json.loads(self.definition)
        _require_plain_bpe(definition)
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            np.array(
                [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
                int,
            )
        )
        self._inner_symbols = _build_symbol_table(vocabulary, "")
        self._last_symbols = _build_symbol_table(vocabulary, suffix)
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }

    def tokenize(self, texts: list[str]) -> Ragged:
        pre_tokens_by_text = [self._parts(text) for text in texts]
        token_ids = self.apply_model(list(chain.from_iterable(pre_tokens_by_text)))
        return token_ids.regroup(
            lengths_to_offsets([len(pre_tokens) for pre_tokens in pre_tokens_by_text])
        )

    def apply_model(self, pre_tokens: list[str | int]) -> Ragged:
        codes, unique_pre_tokens = pd.factorize(np.fromiter(pre_tokens, object))
        return self._merges.apply(self._symbols(unique_pre_tokens)).take(codes)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _parts(self, text: str) -> list[str | int]:
        """Split a text into pre-tokens, replacing each added token with its id."""
        pre_tokens: list[str | int] = []
        for segment in self._added_pattern.split(text):
            pre_tokens += (
                [self._added[segment]]
                if segment in self._added
                else self.pre_tokens(segment)
            )
        return pre_tokens

    def _symbols(self, pre_tokens: np.ndarray) -> Ragged:
        is_added = np.fromiter(
            (isinstance(pre_token, int) for pre_token in pre_tokens), bool
        )
        token_strings = np.where(is_added, "?", pre_tokens)
        code_points = np.frombuffer(
            "".join(token_strings).encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, token_strings), int))
        symbols = self._inner_symbols[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols[code_points[last_indices]]
        symbols[last_indices[is_added]] = pre_tokens[is_added]
        return Ragged(symbols, offsets)


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model.get("type") != "BPE" or "ByteLevel" not in step_types:
        raise TokenizerError("counting by merges needs a byte-level BPE tokenizer")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if definition.get("normalizer") else []),
    ]
    unsupported += [
        flag
        for flag in flags
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if unsupported:
        raise TokenizerError(
            f"counting by merges does not support: {', '.join(unsupported)}"
        )


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map the code point of each byte-level alphabet character to the token id of that character plus ``suffix``."""
    alphabet = ByteLevel.alphabet()
    if any(character + suffix not in vocabulary for character in alphabet):
        raise TokenizerError("the vocabulary must hold a symbol for every byte")
    table = np.zeros(ord(max(alphabet)) + 1, np.int64)
    table[[ord(character) for character in alphabet]] = [
        vocabulary[character + suffix] for character in alphabet
    ]
    return table
