"""Pack documents into fixed-capacity sequences, splitting only those that are longer than a sequence.

Pieces are hash-partitioned into groups of bounded size. Each group is packed with best-fit decreasing, then improved by
exchanging items between its underfull bins. Every exchange increases the sum of squared fills, which concentrates the
free space in a few bins until they are empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from modelkeel.llm.encoding import Encoder
from modelkeel.llm.frames import map_texts, with_isolated_columns
from modelkeel.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from modelkeel.sources.shipping import ship_library
from modelkeel.sources.workspace import materialize

SEQUENCE_LENGTH = 2048

# Approximate number of pieces packed together. Each group may leave one bin mostly empty.
PIECES_PER_GROUP = 50_000


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids`` (little-endian
    uint32). Null or empty text yields only ``end_id``. Every row is a document, even with a null or duplicate id.
    Other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def encode_and_split(texts: pa.Array) -> list:
        ids = encoder.value.encode(texts, end_id)
        n_pieces = -(-ids.lengths // capacity)
        starts = np.repeat(ids.offsets[:-1], n_pieces) + capacity * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        pieces = Ragged(ids.values.astype("<u4"), np.append(starts, len(ids.values)))
        return [to_list_array(lengths_to_offsets(n_pieces), pieces.to_binary())]

    pieces = map_texts(
        documents.select("doc_id", "text"), encode_and_split, "pieces array<binary>"
    )
    return pieces.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        "length(ids) DIV 4 AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length`` (1 to ``capacity``).

    Only lengths are sent to the packing tasks. Rows are grouped by a hash of the row id, so groups are balanced
    regardless of the data, and duplicate rows are each assigned once. Ties in length are broken by row order. Empty
    input gives empty output. Other columns pass through unless an output column has the same name.
    """
    return with_isolated_columns(
        pieces, ["length"], lambda df: _assign_sequences(df, capacity, group_pieces)
    )


def _assign_sequences(pieces: DataFrame, capacity: int, group_pieces: int) -> DataFrame:
    ship_library(pieces.sparkSession)
    with_row_id = materialize(
        pieces.withColumn("_row", monotonically_increasing_id()), "pieces"
    )
    n_groups = max(ceil(with_row_id.count() / group_pieces), 1)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("_row")
        lengths = group["length"].to_numpy()
        bins = pack_lengths(lengths.tolist(), capacity)
        bin_items = Ragged(
            np.concatenate(bins), lengths_to_offsets([len(bin_) for bin_ in bins])
        )
        token_offsets = lengths_to_offsets(lengths[bin_items.values])
        return pa.table(
            {
                "_row": group["_row"].take(bin_items.values),
                "sequence_id": bin_items.rows * n_groups + key[0].as_py(),
                "offset": token_offsets[:-1]
                - token_offsets[bin_items.offsets[bin_items.rows]],
            }
        )

    lengths = with_row_id.select(
        "_row", "length", pmod(xxhash64("_row"), lit(n_groups)).alias("group")
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, "_row bigint, sequence_id bigint, offset bigint"
    )
    return with_row_id.join(assignments, "_row").drop("_row")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins as lists of indices into ``lengths``. Stops when no exchange helps or the lower bound is reached."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    bins, min_bins = best_fit_decreasing(lengths, capacity), ceil(
        sum(lengths) / capacity
    )
    while len(bins) > min_bins and _ExchangePass(lengths, capacity).improve(bins):
        bins = [bin_ for bin_ in bins if bin_.items]
    return [bin_.items for bin_ in bins]


class Bin:
    def __init__(self):
        self.items: list[int] = []
        self.fill = 0


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        pos = bisect_left(free_spaces, lengths[item])
        if pos == len(free_spaces):
            bins.append(best_bin := Bin())
        else:
            best_bin = bins_by_free_space[free_spaces[pos]].pop()
            if not bins_by_free_space[free_spaces[pos]]:
                del free_spaces[pos]
        best_bin.items.append(item)
        best_bin.fill += lengths[item]
        if free_space := capacity - best_bin.fill:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(best_bin)
    return bins


class _ExchangePass:
    """One local search pass that visits the underfull bins, emptiest first, and fills each from earlier bins.

    A visited bin offers its items and item pairs for exchange. Offers are indexed by size, and a bitset tracks the
    available sizes, which avoids comparing bins pairwise.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._offers: dict[int, deque[tuple[Bin, tuple[int, ...]]]] = defaultdict(deque)
        self._sizes_on_offer = 0

    def improve(self, bins: list[Bin]) -> bool:
        improved = False
        for target in sorted(
            (bin_ for bin_ in bins if bin_.fill < self._capacity),
            key=lambda bin_: bin_.fill,
        ):
            while target.fill < self._capacity and self._exchange(target):
                improved = True
            if target.fill < self._capacity:
                self._offer(target, deque.append)
        return improved

    def _bundles(self, bin_: Bin) -> dict[int, tuple[int, ...]]:
        """Map each available size to one of the bin's items or item pairs with that total length."""
        items_by_length = defaultdict(list)
        for item in bin_.items:
            items_by_length[self._lengths[item]].append(item)
        items = [item for group in items_by_length.values() for item in group[:2]]
        pairs = {
            self._lengths[first] + self._lengths[second]: (first, second)
            for first, second in combinations(items, 2)
        }
        return pairs | {
            length: (group[0],) for length, group in items_by_length.items()
        }

    def _offer(self, source: Bin, enqueue: Callable) -> None:
        for size, items in self._bundles(source).items():
            enqueue(self._offers[size], (source, items))
            self._sizes_on_offer |= 1 << size

    def _exchange(self, target: Bin) -> bool:
        """Swap zero, one or two of the target bin's items for the offer that increases its fill the most."""
        free_space = self._capacity - target.fill
        bundles = {0: (), **self._bundles(target)}
        while True:
            gain, outgoing_size = max(
                (self._largest_offer(size + free_space) - size, size)
                for size in bundles
            )
            if gain <= 0:
                return False
            queue = self._offers[outgoing_size + gain]
            source, incoming = queue.popleft()
            if not queue:
                self._sizes_on_offer ^= 1 << (outgoing_size + gain)
            # The sum of squared fills increases only if the target ends up fuller than the source was.
            if target.fill + gain > source.fill and all(
                item in source.items for item in incoming
            ):
                break
        for bin_, removed, added, delta in (
            (target, bundles[outgoing_size], incoming, gain),
            (source, incoming, bundles[outgoing_size], -gain),
        ):
            bin_.items = [item for item in bin_.items if item not in removed] + list(
                added
            )
            bin_.fill += delta
        self._offer(source, deque.appendleft)
        return True

    def _largest_offer(self, limit: int) -> int:
        return (self._sizes_on_offer & ((2 << limit) - 1)).bit_length() - 1
