"""Pack rows into columnar blocks for models that make many passes over the same data.

Parsing a row and passing it to an optimiser costs far more than the arithmetic on it, so rows are parsed once and
stored in blocks of a few thousand, one block per table row. Each block dictionary-encodes its own categories, which
makes it independent of any model and of other blocks: a model only has to look up the ranks of the block's few distinct
categories. Each block also stores summary statistics, so means and standard deviations need no scan of its rows.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, concat_ws, lit
from pyspark.sql.types import StructType

from modelkeel.functions.columns import nested_literal
from modelkeel.functions.numbers import to_double_sql
from modelkeel.operators import vocabulary
from modelkeel.operators.features import FeatureStatistics, Preparation
from modelkeel.operators.prepare import (
    Moments,
    is_positive,
    is_trainable,
    ensure_row_weights,
)
from modelkeel.sources.shipping import ship_library
from modelkeel.sources.workspace import (
    to_arrow_table,
    to_nullable_schema,
    new_scratch_path,
)
from modelkeel.spec import ROW_WEIGHT_COL, SLICE_COL, DatasetSpec, require_columns

BLOCK_ROWS = 8192

# Limits file size, because a reader loads a whole file of blocks into memory.
BLOCKS_PER_FILE = 100

# Limits the task count of a pass, to avoid launching tasks for only a few rows.
MIN_ROWS_PER_TASK = 250_000

# Bytes of input a task buffers before grouping the rows into blocks.
_COALESCE_BYTES = 32 * 2**20

# Columns that are constant within a block.
_BLOCK_GROUP_COLUMNS = [SLICE_COL, "trainable", "actual", ROW_WEIGHT_COL]

# Arrow conversion is per value, so a row's categories are serialized as one string. A letter identifies each escape.
_MARKER_CHAR = "\x1f"
_LITERAL_MARK, _NEXT_CATEGORY, _NO_CATEGORY = (
    _MARKER_CHAR + letter for letter in "abc"
)

_PACKED_SCHEMA = f"""{SLICE_COL} int, trainable boolean, actual boolean, {ROW_WEIGHT_COL} bigint, block_id string, size int,
              feature_nos array<int>, categories array<string>, counts array<bigint>, moments binary,
              codes binary, numbers binary"""
_CELLS_SCHEMA = f"""{SLICE_COL} int, trainable boolean, {ROW_WEIGHT_COL} bigint, feature_no int, n_rows bigint, n_positive bigint,
             moments struct<n bigint, low double, high double, mean double, spread double,
                            shrunk_mean double, shrunk_spread double>"""


@dataclass(frozen=True)
class BlockHeader:
    """Block metadata available to every task. ``entries`` holds (feature index, category key) pairs."""

    slice_no: int
    trainable: bool
    actual: bool | None
    copies: int
    size: int
    entries: list[tuple[int, bytes | None]]
    rare_ranks: list[dict]


@dataclass(frozen=True)
class Block(BlockHeader):
    """A block with its row data.

    ``codes`` has one row per categorical feature, holding indices into ``entries``. ``numbers`` has one row per numeric
    feature, with NaN for missing values.
    """

    codes: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class BlockSummary(BlockHeader):
    """Block statistics without the row data: the row count of each entry and the moments of each numeric feature."""

    counts: np.ndarray
    moments: list[Moments]


@dataclass(frozen=True)
class Blocks:
    """Stored blocks. ``sizes`` is the stored row count per slice, and ``repeats`` the number of times each is listed."""

    spark: SparkSession
    spec: DatasetSpec
    folders: Sequence[str]
    sizes: Mapping[int, int]
    repeats: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        spec: DatasetSpec,
        trainable: Column | None = None,
        actual: Column | None = None,
    ) -> "Blocks":
        """Write raw rows as blocks in one scan, without a shuffle. ``SLICE_COL`` and ``ROW_WEIGHT_COL`` are optional.

        By default the spec determines which rows are trainable and which are positive.
        """
        spark = df.sparkSession
        schema = require_columns(
            df, spec.required if actual is None else spec.features, "training set"
        ).schema
        category_cols = [
            F.expr(vocabulary.category_text_sql(name, spec.flags))
            for name in spec.categorical
        ]
        numeric_exprs = {
            f"number_{i}": to_double_sql(schema[name])
            for i, name in enumerate(spec.numeric)
        }
        parsed_df = ensure_row_weights(df).select(
            (F.col(SLICE_COL) if SLICE_COL in df.columns else lit(0)).alias(SLICE_COL),
            (is_trainable(spec) if trainable is None else trainable).alias("trainable"),
            (is_positive(spec) if actual is None else actual).alias("actual"),
            ROW_WEIGHT_COL,
            _serialize_categories(category_cols).alias("texts"),
            *[F.expr(f"{expr} AS {name}") for name, expr in numeric_exprs.items()],
        )
        ship_library(spark)
        packed_schema = to_nullable_schema(_PACKED_SCHEMA)
        n_categorical = len(category_cols)
        packed_df = parsed_df.mapInArrow(
            lambda batches: _pack(
                batches, n_categorical, list(numeric_exprs), packed_schema
            ),
            packed_schema,
        )
        keys = F.expr(
            f"transform(categories, category -> binary({vocabulary.category_key_sql('category')}))"
        )
        stored = cls(
            spark, spec, [_write_blocks(packed_df.withColumn("keys", keys))], {}
        )
        return replace(
            stored, sizes=dict(stored.read().groupBy(SLICE_COL).sum("size").collect())
        )

    @classmethod
    def together(cls, block_sets: Sequence["Blocks"]) -> "Blocks":
        """Merge ``pack`` results with disjoint slices. Each is read once and weighted by how often it is listed."""
        folders = list(
            dict.fromkeys(folder for blocks in block_sets for folder in blocks.folders)
        )
        sizes = {
            slice_no: size
            for blocks in block_sets
            for slice_no, size in blocks.sizes.items()
        }
        repeats = Counter(
            slice_no for blocks in block_sets for slice_no in blocks.sizes
        )
        return replace(block_sets[0], folders=folders, sizes=sizes, repeats=repeats)

    def read(self) -> DataFrame:
        stored = self.spark.read.schema(
            f"{_PACKED_SCHEMA}, keys array<binary>"
        ).parquet(*self.folders)
        repeats = nested_literal(dict(self.repeats), "map<string, int>")[
            F.col(SLICE_COL).cast("string")
        ]
        return stored.withColumn(
            ROW_WEIGHT_COL, F.col(ROW_WEIGHT_COL) * coalesce(repeats, lit(1))
        )

    @property
    def most_tasks(self) -> int:
        return max(math.ceil(sum(self.sizes.values()) / MIN_ROWS_PER_TASK), 1)


class BlockStatistics(FeatureStatistics):
    """``FeatureStatistics`` computed from block summaries, without reading the row data."""

    def __init__(self, blocks: Blocks, training_sets: Sequence[Collection[int]]):
        stored = blocks.read()
        n_categorical = len(blocks.spec.categorical)
        schema = to_nullable_schema(_CELLS_SCHEMA)

        def aggregate_summaries(
            summaries: Iterator[BlockSummary],
        ) -> Iterator[pa.RecordBatch]:
            row_counts = Counter()
            positive_counts = Counter()
            moments = defaultdict(list)
            for block in summaries:
                # The first cell also holds the row count, so emit it even if there are no numeric features.
                for feature_no, feature_moments in enumerate(
                    block.moments or [Moments()], n_categorical
                ):
                    key = block.slice_no, block.trainable, block.copies, feature_no
                    row_counts[key] += block.size * block.copies
                    positive_counts[key] += (
                        block.size * block.copies if block.actual else 0
                    )
                    moments[key].append(feature_moments)
            cells = [
                (
                    *key,
                    row_counts[key],
                    positive_counts[key],
                    Moments.pool(moments[key]).to_row(),
                )
                for key in row_counts
            ]
            yield from to_arrow_table(cells, schema).to_batches()

        entries_sql = "inline(arrays_zip(feature_nos, categories, counts)) AS (feature_no, category, n_stored)"
        counts_df = stored.where("trainable").selectExpr(
            SLICE_COL, ROW_WEIGHT_COL, entries_sql
        )
        self._learn(
            map_summaries(
                stored.coalesce(blocks.most_tasks), aggregate_summaries, schema
            ),
            counts_df.withColumn("n_rows", F.col("n_stored") * F.col(ROW_WEIGHT_COL)),
            blocks.spec,
            training_sets,
        )


@dataclass(frozen=True)
class Encoder:
    """The executor-side form of a ``Preparation``, used to encode blocks."""

    place: int
    ranks: dict[tuple[int, bytes], int]
    sizes: list[int]
    scalings: list[tuple[float, float, float]]

    @classmethod
    def of(cls, index: int, preparation: Preparation) -> "Encoder":
        vocab = preparation.vocabulary
        names = preparation.spec.categorical
        moments = preparation.moments
        common = (enumerate(vocab.common[name]) for name in names)
        ranks = {
            (feature_no, key.encode()): rank
            for feature_no, keys in enumerate(common)
            for rank, key in keys
        }
        scalings = [
            (fill, moments[name].mean, moments[name].deviation)
            for name, fill in preparation.fills.items()
        ]
        return cls(index, ranks, [vocab.sizes[name] for name in names], scalings)

    def features(self, block: Block) -> np.ndarray:
        """Return the feature matrix: one row per feature, plus a row of ones for the intercept."""
        features = np.empty((len(self.sizes) + len(self.scalings) + 1, block.size))
        self._entry_ranks(block).take(
            block.codes, out=features[: len(self.sizes)], mode="clip"
        )
        for feature_no, (values, (fill, mean, std)) in enumerate(
            zip(block.numbers, self.scalings), len(self.sizes)
        ):
            features[feature_no] = (
                (np.where(np.isnan(values), fill, values) - mean) / std if std else 0
            )
        features[-1] = 1
        return features

    def sums(self, block: BlockSummary) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and the sum of squares of each row of ``features``."""
        ranks = self._entry_ranks(block)
        feature_nos = np.array([feature_no for feature_no, _ in block.entries], int)
        sums, squares = (
            [*np.bincount(feature_nos, block.counts * ranks**power)] for power in (1, 2)
        )
        for moments, (fill, mean, std) in zip(block.moments, self.scalings):
            scaled_mean, scaled_std, scaled_fill = np.array(
                [moments.mean - mean, moments.spread, fill - mean]
            ) / (std or np.inf)
            scaled_mean = scaled_mean if moments.count else 0
            n_missing = block.size - moments.count
            sums.append(moments.count * scaled_mean + n_missing * scaled_fill)
            squares.append(
                moments.count * (scaled_mean**2 + scaled_std**2)
                + n_missing * scaled_fill * scaled_fill
            )
        return np.array([*sums, block.size], float), np.array(
            [*squares, block.size], float
        )

    def _entry_ranks(self, block: BlockHeader) -> np.ndarray:
        ranks = np.array(
            [self.ranks.get(entry, self.sizes[entry[0]]) for entry in block.entries],
            float,
        )
        for rare in block.rare_ranks:
            if rare["place"] == self.place:
                ranks[rare["entry_no"]] = rare["category_index"]
        return ranks


class EncodedBlocks:
    """Blocks with one encoder per preparation.

    The encoders also hold the ranks of rare categories. If there are too many to broadcast, those ranks are joined to
    the blocks instead.
    """

    def __init__(self, blocks: Blocks, preparations: Sequence[Preparation]):
        self.stored = blocks.read()
        self.encoders = [
            Encoder.of(index, preparation)
            for index, preparation in enumerate(preparations)
        ]
        vocabs = [preparation.vocabulary for preparation in preparations]
        n_rare = sum(
            size - len(vocab.common[name])
            for vocab in vocabs
            for name, size in vocab.sizes.items()
        )
        if n_rare > vocabulary.BROADCAST_CATEGORIES:
            self.stored = _with_rare_ranks(
                self.stored, _rare_category_ranks(preparations)
            )
        elif n_rare:
            for index, feature_no, key, rank in _rare_category_ranks(
                preparations
            ).collect():
                self.encoders[index].ranks[feature_no, bytes(key)] = rank
        self.trainable = self.stored.where("trainable").coalesce(blocks.most_tasks)

    def sum_up(
        self, block_fn: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``block_fn`` over all trainable blocks in one pass, weighting each block by its row weight."""
        return self._sum(map_blocks, block_fn, shape)

    def sum_summaries(
        self, block_fn: Callable[[BlockSummary], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Like ``sum_up``, for a function that needs only the block summaries."""
        return self._sum(map_summaries, block_fn, shape)

    def _sum(
        self,
        map_fn: Callable[..., DataFrame],
        block_fn: Callable,
        shape: tuple[int, ...],
    ) -> np.ndarray:
        def sum_partition(blocks: Iterator[BlockHeader]) -> Iterator[pa.RecordBatch]:
            totals = sum(
                (block.copies * block_fn(block) for block in blocks), np.zeros(shape)
            )
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        partial_sums_df = map_fn(
            self.trainable, sum_partition, "place bigint, total double"
        )
        totals_df = partial_sums_df.groupBy("place").agg(F.sum("total").alias("total"))
        return totals_df.toArrow().sort_by("place")["total"].to_numpy().reshape(shape)


def map_blocks(
    stored: DataFrame,
    function: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that takes an iterator over a partition's blocks."""
    pruned_df = stored.drop("block_id", "categories", "counts", "moments")
    return pruned_df.mapInArrow(
        lambda batches: function(map(_parse_block, _iter_rows(batches))), schema
    )


def map_summaries(
    stored: DataFrame,
    function: Callable[[Iterator[BlockSummary]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_blocks``, without reading the blocks' row data."""
    pruned_df = stored.drop("block_id", "categories", "codes", "numbers")
    return pruned_df.mapInArrow(
        lambda batches: function(map(_parse_summary, _iter_rows(batches))), schema
    )


def _serialize_categories(category_cols: Sequence[Column]) -> Column:
    escaped = (
        F.replace(col, lit(_MARKER_CHAR), lit(_LITERAL_MARK)) for col in category_cols
    )
    return concat_ws(
        _NEXT_CATEGORY, *[coalesce(col, lit(_NO_CATEGORY)) for col in escaped]
    )


def _dictionary_encode(
    serialized: pa.Array, n_categorical: int
) -> tuple[pa.Array, list[int], np.ndarray]:
    """Parse ``_serialize_categories`` output into concatenated per-feature dictionaries, their sizes and row codes."""
    encoded = (
        pc.split_pattern(serialized.cast(pa.string()), _NEXT_CATEGORY)
        .flatten()
        .dictionary_encode()
    )
    indices = encoded.indices.to_numpy()
    features = [
        pa.array(indices[i::n_categorical]).dictionary_encode()
        for i in range(n_categorical)
    ]
    sizes = [len(feature.dictionary) for feature in features]
    codes = np.array(
        [feature.indices.to_numpy() for feature in features],
        np.min_scalar_type(max(sizes, default=0)),
    )
    escaped = encoded.dictionary.take(
        pa.concat_arrays(
            [encoded.indices[:0], *(feature.dictionary for feature in features)]
        )
    )
    categories = pc.if_else(
        pc.equal(escaped, _NO_CATEGORY),
        None,
        pc.replace_substring(escaped, _LITERAL_MARK, _MARKER_CHAR),
    )
    return categories, sizes, codes


def _pack(
    batches: Iterator[pa.RecordBatch],
    n_categorical: int,
    numeric_cols: Sequence[str],
    packed_schema: StructType,
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_table([], packed_schema).schema
    for batch in _split_by_group(batches):
        categories, sizes, codes = _dictionary_encode(batch["texts"], n_categorical)
        values = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in numeric_cols], float
        )
        columns = {name: [batch[name][0].as_py()] for name in _BLOCK_GROUP_COLUMNS} | {
            "block_id": [uuid4().hex],
            "size": [len(batch)],
            "feature_nos": [
                [
                    feature_no
                    for feature_no, size in enumerate(sizes)
                    for _ in range(size)
                ]
            ],
            "categories": pa.ListArray.from_arrays([0, len(categories)], categories),
            "counts": [
                [
                    count
                    for feature_codes in codes
                    for count in np.bincount(feature_codes).tolist()
                ]
            ],
            "moments": [
                np.array(
                    [astuple(Moments.of(feature_values)) for feature_values in values],
                    float,
                ).tobytes()
            ],
            "codes": [codes.tobytes()],
            "numbers": [values.tobytes()],
        }
        yield pa.record_batch(columns, schema)


def _split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows by ``_BLOCK_GROUP_COLUMNS`` into batches of at most ``BLOCK_ROWS`` rows."""
    for batch in _coalesce_batches(batches):
        group_keys = pa.table(batch.select(_BLOCK_GROUP_COLUMNS)).append_column(
            "row_no", [np.arange(len(batch))]
        )
        for row_nos in group_keys.group_by(
            _BLOCK_GROUP_COLUMNS, use_threads=False
        ).aggregate([("row_no", "list")])["row_no_list"]:
            for start in range(0, len(row_nos), BLOCK_ROWS):
                yield batch.take(row_nos.values[start : start + BLOCK_ROWS])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _COALESCE_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _parse_header(row: dict) -> tuple:
    entries = list(zip(row["feature_nos"], row["keys"]))
    return (
        *(row[name] for name in _BLOCK_GROUP_COLUMNS),
        row["size"],
        entries,
        row.get("rare_ranks") or [],
    )


def _parse_block(row: dict) -> Block:
    _, starts, sizes = np.unique(
        row["feature_nos"], return_index=True, return_counts=True
    )
    codes = np.frombuffer(
        row["codes"], np.min_scalar_type(sizes.max(initial=0))
    ).reshape(-1, row["size"])
    return Block(
        *_parse_header(row),
        codes + starts[:, None],
        np.frombuffer(row["numbers"]).reshape(-1, row["size"]),
    )


def _parse_summary(row: dict) -> BlockSummary:
    raw_moments = np.frombuffer(row["moments"]).reshape(-1, 3).tolist()
    moments = [Moments(int(count), mean, std) for count, mean, std in raw_moments]
    return BlockSummary(*_parse_header(row), np.array(row["counts"]), moments)


def _rare_category_ranks(preparations: Sequence[Preparation]) -> DataFrame:
    """Return ``place`` (the preparation index), ``feature_no``, ``key`` and ``category_index`` per rare category."""
    indexed_dfs = enumerate(preparation.vocabulary.rare for preparation in preparations)
    tagged_dfs = [
        rare_df.withColumn("place", lit(index))
        for index, rare_df in indexed_dfs
        if rare_df is not None
    ]
    names = nested_literal(preparations[0].spec.categorical, "array<string>")
    feature_no = (
        (array_position(names, F.col("feature")) - 1).cast("int").alias("feature_no")
    )
    key = F.col("category_key").cast("binary").alias("key")
    return reduce(DataFrame.union, tagged_dfs).select(
        "place", feature_no, key, "category_index"
    )


def _with_rare_ranks(stored: DataFrame, ranks_df: DataFrame) -> DataFrame:
    block_ranks_df = (
        stored.selectExpr(
            "block_id", "posexplode(arrays_zip(feature_nos, keys)) AS (entry_no, entry)"
        )
        .selectExpr(
            "block_id",
            "entry_no",
            "entry.feature_nos AS feature_no",
            "entry.keys AS key",
        )
        .join(ranks_df, ["feature_no", "key"])
        .groupBy("block_id")
        .agg(
            F.expr(
                "collect_list(struct(place, entry_no, category_index)) AS rare_ranks"
            )
        )
    )
    joined_df = stored.join(block_ranks_df.hint("merge"), "block_id", "left")
    return stored.sparkSession.read.schema(joined_df.schema).parquet(
        _write_blocks(joined_df)
    )


def _write_blocks(blocks_df: DataFrame) -> str:
    path = new_scratch_path(blocks_df.sparkSession, "blocks")
    blocks_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)
    return path
