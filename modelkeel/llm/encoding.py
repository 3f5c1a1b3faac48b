"""Encode batches of text as token ids.

Words repeat heavily in a corpus, and common tokenizers never merge across the space before a word or into the
punctuation after it. Texts are therefore split into chunks at those boundaries. Each worker tokenizes only the chunks
missing from its cache and assembles the ids of full texts from the cached results.
"""

import os
from functools import cached_property
from itertools import chain, islice, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from modelkeel.errors import ModelkeelError
from modelkeel.llm.ragged import Ragged, lengths_to_offsets
from modelkeel.llm.words import from_utf8_bytes, byte_mask, to_utf8_bytes

# The tokenizer definition is broadcast, so its size is capped.
MAX_DEFINITION_BYTES = 64 << 20

# Approximate per-worker cache limits for chunks and token ids, about 50 MB in total.
REMEMBERED_CHUNKS = 320_000
MAX_CACHED_IDS = 2_000_000

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_CLOSING_PUNCTUATION = b'.,;:!?)]"*#$%&'
_PROBE_TEXT = (
    "One of the  best,\n \n it's in the 12 345 ... (Über) , a \t b \u0301c ΟΔΟΣ 中 文 "
    + "".join(
        f" a{punct}b{punct}{punct} c{punct}\n"
        for punct in _CLOSING_PUNCTUATION.decode()
    )
)

# Most chunks are a space plus Latin or Cyrillic letters. U+0130 is excluded because it lowercases to two code points.
_LETTER_CODES = [*range(0x80), *range(0xC0, 0x180), *range(0x400, 0x460)]
_LETTERS = "".join(filter(str.isalpha, map(chr, _LETTER_CODES))).replace("İ", "")


class TokenizerError(ModelkeelError):
    """Raised when a tokenizer file is missing, too large, or of a type the operator cannot reproduce exactly."""


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise TokenizerError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Caching encoder whose ids match the ``tokenizers`` library, without truncation, padding or added special tokens.

    The tokenizer file is only needed where the encoder is created. Broadcast the encoder so that workers reuse their
    cache across tasks. If the tokenizer does not split a probe text at every chunk boundary, texts are tokenized whole.
    """

    def __init__(self, path: str):
        if not os.path.isfile(path) or os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise TokenizerError(
                f"{path} is not a file of at most {MAX_DEFINITION_BYTES} bytes"
            )
        self.definition = Path(path).read_text(encoding="utf-8")
        self._places: dict[str, int] = {}
        self._table = Ragged(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, appending ``end_id`` if provided."""
        chunks, offsets = _split_chunks(texts, *self._cuts)
        encoded = chunks.dictionary_encode()
        ids_by_chunk = self._ids_of(encoded.dictionary)
        ids = ids_by_chunk.take(encoded.indices.to_numpy()).regroup(offsets)
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def tokenize(self, texts: list[str]) -> Ragged:
        """Return the token ids of each text, bypassing the cache."""
        batches = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return _to_ragged([encoding.ids for (encoding,) in batches])

    def apply_model(self, pre_tokens: list[str]) -> Ragged:
        """Return the token ids of each pre-token."""
        return _to_ragged(
            [
                [token.id for token in tokens]
                for tokens in map(self.tokenizer.model.tokenize, pre_tokens)
            ]
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Normalise a text and split it into the pre-tokens that the model tokenizes independently."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )

    @cached_property
    def _cuts(self) -> tuple[bytes, bytes]:
        """Safe boundaries: bytes allowing a split before a preceding space, and punctuation allowing one after a letter."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        ):
            return b"", b""
        unsafe_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }
        word_start_bytes = bytes(
            byte for byte in range(ord("!"), 256) if byte not in unsafe_bytes
        )
        punctuation = _CLOSING_PUNCTUATION.translate(
            None, "".join(token.content for token in added_tokens).encode()
        )
        for split_rules in ((word_start_bytes, punctuation), (word_start_bytes, b"")):
            chunks = _split_chunks(pa.array([_PROBE_TEXT]), *split_rules)[0].to_pylist()
            if [
                part for chunk in chunks for part in self.pre_tokens(chunk)
            ] == self.pre_tokens(_PROBE_TEXT):
                return split_rules
        return b"", b""

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table from characters to their pre-token form, or None if the mapping depends on context.

        The mapping is checked against a probe text. Each word's leading space is kept as a separator.
        """
        prefix = "".join(self.pre_tokens(" a")).removesuffix("a")
        char_map = {
            ord(letter): "".join(self.pre_tokens(f" {letter}")).removeprefix(prefix)
            for letter in _LETTERS
        }
        char_map[ord(" ")] = f" {prefix}"
        probe = f" {_LETTERS} {_LETTERS[::-1]}"
        has_added_words = any(
            token.content.isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        matches_probe = probe.translate(char_map).split(" ")[1:] == self.pre_tokens(
            probe
        )
        return char_map if matches_probe and not has_added_words else None

    def _ids_of(self, chunks: pa.Array) -> Ragged:
        while (
            len(self._places) > REMEMBERED_CHUNKS
            or len(self._table.values) > MAX_CACHED_IDS
        ):
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            self._places = dict(islice(self._places.items(), len(self._places) // 2))
            self._table = self._table.take(np.arange(len(self._places)))
        chunk_texts = chunks.to_numpy(zero_copy_only=False)
        cache_rows = np.fromiter(
            map(self._places.get, chunk_texts, repeat(-1)), np.int64, len(chunk_texts)
        )
        misses = np.flatnonzero(cache_rows < 0)
        is_word = pc.match_substring_regex(
            chunks.take(misses), f"^ [{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        for indices, tokenize in (
            (misses[is_word], self._tokenize_words),
            (misses[~is_word], self.tokenize),
        ):
            if len(indices):
                cache_rows[indices] = len(self._table) + np.arange(len(indices))
                self._table = Ragged.stack(
                    [self._table, tokenize(chunk_texts[indices].tolist())]
                )
                self._places.update(
                    zip(chunk_texts[indices], cache_rows[indices].tolist())
                )
        return self._table.take(cache_rows)

    def _tokenize_words(self, words: list[str]) -> Ragged:
        """Tokenize plain words, skipping normalisation and pre-tokenization (half the library's work) if possible."""
        if self._spelling is None:
            return self.tokenize(words)
        return self.apply_model("".join(words).translate(self._spelling).split(" ")[1:])


def _to_ragged(ids: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(ids), np.uint32),
        lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
    )


def _split_chunks(
    texts: pa.Array, word_start_bytes: bytes, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning a flat array of chunks and each text's offset into it."""
    data = to_utf8_bytes(texts)
    current_bytes = data.values[:-1]
    next_bytes = data.values[1:]
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & byte_mask(
        next_bytes, word_start_bytes
    )
    # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
    is_boundary[data.offsets - 1] = False
    is_boundary[1:-1] |= byte_mask(current_bytes, ascii_letters.encode()) & byte_mask(
        next_bytes, punctuation
    )
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_bytes(Ragged(data.values, boundaries)), np.searchsorted(
        boundaries, data.offsets
    )
