"""Word tokenization and n-grams for a batch of texts, computed on their UTF-8 bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from modelkeel.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: Ragged) -> pa.Array:
    """Convert UTF-8 bytes to a string array; the inverse of ``to_utf8_bytes``."""
    return data.to_binary().view(pa.large_string())


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup = bytearray(256)
    for byte in byte_values:
        lookup[byte] = True
    return np.frombuffer(bytearray(data).translate(lookup), bool)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of True in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class TokenizedTexts:
    """Texts split into words on separator bytes and dictionary-encoded.

    ``codes`` has one row per text, holding each word's index in ``vocabulary``. ``starts`` and ``ends`` are the
    words' byte offsets into ``data.values``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data = to_utf8_bytes(texts)
        in_word = ~byte_mask(self.data.values, separators)
        self.starts, self.ends = find_runs(in_word, self.data.offsets)
        encoded = from_utf8_bytes(
            Ragged(
                self.data.values[in_word], lengths_to_offsets(self.ends - self.starts)
            )
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(self.starts, self.data.offsets)
        )


class WordNgrams:
    """All n-grams of ``width`` consecutive words. A non-empty text with fewer words yields one partial n-gram."""

    def __init__(self, words: Ragged, width: int):
        if width < 1:
            raise ValueError("a window must hold at least one word")
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        self.width = width
        self.starts = Ragged(
            concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)
        )
        self.sizes = np.repeat(np.minimum(words.lengths, width), counts)

    def columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per n-gram position, holding each n-gram's word value. Partial n-grams are zero-padded."""
        partial_indices = np.flatnonzero(self.sizes < self.width)
        padded = np.append(word_values, np.zeros(self.width, word_values.dtype))
        for position in range(self.width):
            column = padded[position:][self.starts.values]
            column[partial_indices[self.sizes[partial_indices] <= position]] = 0
            yield column
