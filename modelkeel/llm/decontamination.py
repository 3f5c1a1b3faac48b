"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set, and each document's n-grams are looked up map-side. Hash
matches are verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from modelkeel.llm.frames import map_texts, sanitize_text, with_isolated_columns
from modelkeel.llm.ragged import (
    Ragged,
    to_list_array,
    hash_tuples,
    factorize_rows,
    concat_ranges,
    row_sums,
)
from modelkeel.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    WordNgrams,
    TokenizedTexts,
    find_runs,
)
from modelkeel.operators.joins import LookupTable
from modelkeel.sources.workspace import materialize

NGRAM_SIZE = 10

# Maximum bytes of benchmark items per broadcast, unless one item is larger. The hash set is about ten times this size.
BLOCK_BYTES = 8 << 20

_SPAN_TYPE = "struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>"
_OUTPUT_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    keep_text: bool = False,
) -> DataFrame:
    """Flag the words in each document that belong to an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. An n-gram is ``width``
    consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted
    strings) and ``spans`` (runs of matched words, with ``start`` and ``end`` as byte offsets).

    A benchmark larger than ``block_bytes`` is processed in blocks, with one scan per block and the same result.

    Null text has no words. Items sharing an id count as one item, and a null item id is reported as an empty string.
    Documents are matched on text only, so duplicate rows and null ids are preserved. An empty benchmark matches
    nothing. Other columns pass through unless an output column has the same name; ``text`` is dropped unless
    ``keep_text`` is set.
    """
    sc = documents.sparkSession.sparkContext
    blocks = (
        sc.broadcast(BenchmarkNgramIndex(items, width))
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return with_isolated_columns(
        documents, ["text"], lambda df: _scan_blocks(df, blocks, keep_text)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    scanned = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, width
    )
    return scanned.where("n_hit = 0").select("row.*")


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Replace each span that ``find_contamination`` finds in ``text`` with a newline, keeping all rows."""
    scanned = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, width
    )
    data = sanitize_text("row.text").cast("binary")
    starts = array_prepend("spans.end", lit(0))
    ends = array_append("spans.start", length(data))
    clean_parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    text = when(col("n_hit") > 0, array_join(clean_parts, "\n")).otherwise(
        col("row.text")
    )
    return scanned.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


class BenchmarkNgramIndex:
    """N-gram index for a block of benchmark items, with one hash set per n-gram length. Word codes start at 1."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        item_indices, item_ids = pd.factorize(
            np.array([item_id for item_id, _ in items], object), sort=True
        )
        words = _split_words(pa.array([text for _, text in items], pa.large_string()))
        self._item_ids = pa.array(item_ids, pa.string())
        self._codes = dict(zip(words.vocabulary.to_pylist(), count(1)))
        codes = words.codes.values + 1
        ngrams = WordNgrams(words.codes, width)
        starts = ngrams.starts.values
        ngram_items = item_indices[ngrams.starts.rows]
        self._sets = [
            _NgramSet(
                codes,
                starts[ngrams.sizes == size],
                ngram_items[ngrams.sizes == size],
                size,
            )
            for size in np.unique(ngrams.sizes)
        ]

    def scan(self, texts: pa.Array, prior_spans: pa.Array | None = None) -> list:
        words = _split_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        offsets = words.codes.offsets
        codes = np.fromiter(map(self._codes.get, vocabulary, repeat(0)), np.int32)[
            words.codes.values
        ]
        # An n-gram can only match within a run of words that are all in the benchmark vocabulary.
        run_starts, run_ends = find_runs(codes > 0, offsets)

        is_hit = np.zeros(len(codes), bool)
        matched_items = [set() for _ in range(len(texts))]
        for ngrams in self._sets:
            starts, ngram_ids = ngrams.find(
                codes,
                concat_ranges(
                    run_starts, np.maximum(run_ends - run_starts - ngrams.size + 1, 0)
                ),
            )
            for i in range(ngrams.size):
                is_hit[starts + i] = True
            ngrams_by_text = Ragged(
                ngram_ids, np.searchsorted(starts, offsets)
            ).distinct()
            for row in np.flatnonzero(ngrams_by_text.lengths):
                matched_items[row].update(
                    ngrams.owners.take(ngrams_by_text[row]).values.tolist()
                )
        if prior_spans is not None:
            spans = prior_spans.flatten()
            text_starts = np.repeat(
                offsets[:-1], prior_spans.value_lengths().fill_null(0).to_numpy()
            )
            is_hit[
                concat_ranges(
                    text_starts + spans.field("first_word").to_numpy(),
                    spans.field("n_words").to_numpy(),
                )
            ] = True

        item_indices = pa.array(map(sorted, matched_items), pa.list_(pa.int64()))
        item_ids = to_list_array(
            item_indices.offsets, self._item_ids.take(item_indices.values)
        )
        return [
            words.codes.lengths,
            row_sums(is_hit, offsets),
            _build_spans(words, is_hit),
            item_ids,
        ]


class _NgramSet:
    """Hash set of the distinct n-grams of one length, with the benchmark items that contain each."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, item_indices: np.ndarray, size: int
    ):
        self.size, self._codes = size, codes
        ngram_ids = factorize_rows(self._columns(codes, starts))
        order = np.argsort(ngram_ids, kind="stable")
        self.owners = Ragged.from_rows(
            item_indices[order], ngram_ids[order], ngram_ids.max() + 1
        )
        self._starts = starts[order[self.owners.offsets[:-1]]]
        for self._seed in count():
            self._hashes = pd.Index(
                hash_tuples(self._columns(codes, self._starts), self._seed)
            )
            if self._hashes.is_unique:
                break

    def find(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``starts`` where an indexed n-gram occurs, and the matching n-gram ids."""
        ngram_ids = self._hashes.get_indexer(
            hash_tuples(self._columns(codes, starts), self._seed)
        )
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        pairs = zip(
            self._columns(codes, starts),
            self._columns(self._codes, self._starts[ngram_ids]),
        )
        is_equal = np.all([actual == expected for actual, expected in pairs], axis=0)
        return starts[is_equal], ngram_ids[is_equal]

    def _columns(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        return (codes[starts + i] for i in range(self.size))


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


def _build_spans(words: TokenizedTexts, is_hit: np.ndarray) -> pa.Array:
    starts, ends = find_runs(is_hit, words.codes.offsets)
    spans = Ragged(starts, np.searchsorted(starts, words.codes.offsets))
    first_word = words.codes.offsets[spans.rows]
    first_byte = words.data.offsets[spans.rows]
    fields = [
        starts - first_word,
        ends - starts,
        words.starts[starts] - first_byte,
        words.ends[ends - 1] - first_byte,
    ]
    return to_list_array(
        spans.offsets,
        pa.StructArray.from_arrays(fields, ["first_word", "n_words", "start", "end"]),
    )


def _scan_block(
    documents: DataFrame, block: Broadcast, *arg_cols: str, keep_text: bool = False
) -> DataFrame:
    return map_texts(
        documents,
        lambda *columns: block.value.scan(*columns),
        _OUTPUT_SCHEMA,
        arg_cols,
        keep_text,
    )


def _scan_blocks(
    documents: DataFrame, blocks: Iterator[Broadcast], keep_text: bool
) -> DataFrame:
    """Scan once per block, materializing earlier blocks' hits by text hash and merging them into the final scan."""
    keyed = documents.withColumn("_text_key", sha2(sanitize_text(), 256))
    block, prior_hits = next(blocks), []
    for next_block in blocks:
        hits = _scan_block(keyed.select("_text_key", "text"), block).where("n_hit > 0")
        prior_hits.append(
            materialize(hits.dropDuplicates(["_text_key"]), "benchmark-hits")
        )
        block.destroy()
        block = next_block
    if not prior_hits:
        return _scan_block(documents, block, keep_text=keep_text)

    agg_exprs = [
        flatten(collect_list(name)).alias(f"_earlier_{name}")
        for name in ("spans", "item_ids")
    ]
    hits_by_text = LookupTable(
        reduce(DataFrame.unionByName, prior_hits).groupBy("_text_key").agg(*agg_exprs)
    )
    scanned = _scan_block(
        hits_by_text.join(keyed, ["_text_key"]),
        block,
        "_earlier_spans",
        keep_text=keep_text,
    )
    all_items = array_union("item_ids", coalesce("_earlier_item_ids", "item_ids"))
    return scanned.withColumn("item_ids", sort_array(all_items)).drop(
        "_text_key", "_earlier_item_ids"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Lazily fetch benchmark items in size-limited blocks. Always yields at least one block."""
    items, size = [], 0
    for item_id, text in benchmark.select(
        sanitize_text("item_id"), sanitize_text()
    ).toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if items and size + item_bytes > block_bytes:
            yield items
            items, size = [], 0
        items.append((item_id, text))
        size += item_bytes
    yield items
