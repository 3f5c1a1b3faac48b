"""Frequency-based indexing of categorical features, fitted on training data.

MLlib's ``StringIndexer`` produces the same indices, but holds every category of a column in one process, and the
cardinality of a free-text column grows with every batch. Here only the most frequent categories are inlined in the
query plan. The rest are stored in a lookup table.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, posexplode

from modelkeel.functions.columns import nested_literal, parameter_columns
from modelkeel.operators.categories import frequency_order, index_categories
from modelkeel.operators.joins import salted_join
from modelkeel.operators.ordering import top_n_per_group
from modelkeel.operators.prepare import flag_sql, with_feature_names
from modelkeel.sources.files import to_spark_uri
from modelkeel.sources.workspace import materialize
from modelkeel.spec import SLICE_COL, DatasetSpec

# Maximum number of categories per feature that are looked up without a join.
COMMON_CATEGORIES = 900

# Maximum number of rare categories to broadcast. No key is longer than a digest, so this stays under 20 MB.
BROADCAST_CATEGORIES = 200_000

_DIGEST_LENGTH = 64


def encoded(feature: str) -> str:
    """Return the name of a feature's encoded column."""
    return f"{feature}_encoded"


@dataclass(frozen=True)
class Vocabulary:
    """Category-to-rank mapping for each categorical feature.

    ``common`` lists the keys of the most frequent categories in rank order, ``rare`` holds the ranks of any remaining
    ones, and ``sizes`` counts both. A key is the category itself or, for long values, its SHA-256 digest.
    """

    flags: Sequence[str]
    common: Mapping[str, Sequence[str]]
    sizes: Mapping[str, int]
    rare: DataFrame | None = None

    def with_ranks(self, df: DataFrame) -> DataFrame:
        """Add each feature's rank as ``encoded(feature)``. Null and unseen categories map to its vocabulary size."""
        sizes = {f"_size_{name}": size for name, size in self.sizes.items()}
        rank_exprs = [
            f"coalesce(`{encoded(name)}`, `_size_{name}`) AS `{encoded(name)}`"
            for name in self.sizes
        ]
        return (
            self._with_rare_ranks(self._with_common_ranks(df))
            .select("*", parameter_columns(sizes))
            .selectExpr(*[f"`{name}`" for name in df.columns], *rank_exprs)
        )

    def n_unknown(self) -> Column:
        """Return a column counting the null or unseen categories in each encoded row."""
        return expr(
            " + ".join(
                f"int(`{encoded(name)}` = {size})" for name, size in self.sizes.items()
            )
            or "0"
        )

    def to_document(self, base_path: str) -> dict:
        """Serialize to a JSON-compatible dict, writing any rare categories to a new table under ``base_path``."""
        rare_dir = None
        if self.rare is not None:
            rare_dir = f"rare-categories-{uuid4().hex}"
            self.rare.write.parquet(
                f"{to_spark_uri(self.rare.sparkSession, base_path)}/{rare_dir}"
            )
        return {
            "flags": self.flags,
            "common": self.common,
            "sizes": self.sizes,
            "rare": rare_dir,
        }

    @classmethod
    def from_document(
        cls, spark: SparkSession, document: dict, base_path: str
    ) -> "Vocabulary":
        rare_df = (
            spark.read.parquet(f"{to_spark_uri(spark, base_path)}/{document['rare']}")
            if document["rare"]
            else None
        )
        return cls(
            tuple(document["flags"]), document["common"], document["sizes"], rare_df
        )

    def key_sql(self, feature: str) -> str:
        """Return a SQL expression that converts a raw feature value to its lookup key."""
        return category_key_sql(category_text_sql(feature, self.flags))

    def _with_common_ranks(self, df: DataFrame) -> DataFrame:
        """Look up common categories in map literals. Lookup is a linear scan, so frequent categories match early."""
        rank_maps, rank_exprs = [], []
        for i, (name, keys) in enumerate(self.common.items()):
            rank_maps.append({key: rank for rank, key in enumerate(keys)})
            key_expr = (
                self.key_sql(name)
                if _DIGEST_LENGTH in map(len, keys)
                else category_text_sql(name, self.flags)
            )
            rank_exprs.append(f"_ranks[{i}][{key_expr}] AS `{encoded(name)}`")
        rank_lookup = nested_literal(rank_maps, "array<map<string, int>>")
        return df.withColumn("_ranks", rank_lookup).selectExpr(
            "* EXCEPT (_ranks)", *rank_exprs
        )

    def _with_rare_ranks(self, df: DataFrame) -> DataFrame:
        rare_counts = {
            name: size - len(self.common[name]) for name, size in self.sizes.items()
        }
        features = [name for name, count in rare_counts.items() if count]
        if sum(rare_counts.values()) <= BROADCAST_CATEGORIES:
            return self._join_rare_ranks(df, features, broadcast=True)
        # Shuffle only the rows that the common-category lookup did not match.
        is_unmatched = expr(
            " OR ".join(
                f"`{name}` IS NOT NULL AND `{encoded(name)}` IS NULL"
                for name in features
            )
        )
        joined_df = self._join_rare_ranks(
            df.where(is_unmatched), features, broadcast=False
        )
        return df.where(~is_unmatched).unionByName(joined_df)

    def _join_rare_ranks(
        self, df: DataFrame, features: Sequence[str], broadcast: bool
    ) -> DataFrame:
        for name in features:
            ranks_df = self.rare.where(col("feature") == name).select(
                "category_key", "category_index"
            )
            key_expr = self.key_sql(name)
            keyed_df = df.selectExpr(
                "*", f"if(`{encoded(name)}` IS NULL, {key_expr}, NULL) AS category_key"
            )
            if broadcast:
                joined_df = keyed_df.join(F.broadcast(ranks_df), "category_key", "left")
            else:
                joined_df = salted_join(keyed_df, ranks_df, ["category_key"])
            df = joined_df.withColumn(
                encoded(name), coalesce("category_index", encoded(name))
            ).select(*df.columns)
        return df


def fit_vocabularies(
    slice_counts_df: DataFrame,
    spec: DatasetSpec,
    training_sets: Sequence[Collection[int]],
) -> list[Vocabulary]:
    """Fit one vocabulary per slice set from stored ``n_rows`` per ``SLICE_COL``, ``feature_no`` and ``category``."""
    features = spec.categorical
    counts_df = _count_categories_by_model(slice_counts_df, training_sets)
    top_df = top_n_per_group(
        counts_df,
        ["model", "feature_no"],
        frequency_order(),
        COMMON_CATEGORIES + 1,
        "place",
    )
    keys = defaultdict(list)
    for _, model, feature_no, key in sorted(
        top_df.select("place", "model", "feature_no", "category_key").collect()
    ):
        keys[model, features[feature_no]].append(key)

    sizes, rare_df = (
        Counter({group: len(group_keys) for group, group_keys in keys.items()}),
        None,
    )
    if any(size > COMMON_CATEGORIES for size in sizes.values()):
        counts_df = materialize(counts_df, "category-counts")
        ranks_df = index_categories(counts_df, ["model"]).where(
            col("category_index") >= COMMON_CATEGORIES
        )
        rare_df = materialize(
            with_feature_names(ranks_df, features).drop("category", "n_rows"),
            "rare-categories",
        )
        for model, name, n_rare in (
            rare_df.groupBy("model", "feature").count().collect()
        ):
            sizes[model, name] = COMMON_CATEGORIES + n_rare
    return [
        Vocabulary(
            flags=spec.flags,
            common={name: keys[model, name][:COMMON_CATEGORIES] for name in features},
            sizes={name: sizes[model, name] for name in features},
            rare=(
                None
                if rare_df is None
                else rare_df.where(col("model") == model).drop("model")
            ),
        )
        for model in range(len(training_sets))
    ]


def _count_categories_by_model(
    slice_counts_df: DataFrame, training_sets: Sequence[Collection[int]]
) -> DataFrame:
    slices = nested_literal(
        [list(slice_ids) for slice_ids in training_sets], "array<array<int>>"
    )
    return (
        slice_counts_df.select("*", posexplode(slices).alias("model", "slices"))
        .where(f"category IS NOT NULL AND array_contains(slices, {SLICE_COL})")
        .groupBy("model", "feature_no", "category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"{category_key_sql('category')} AS category_key"),
        )
    )


def category_text_sql(feature: str, flags: Sequence[str]) -> str:
    """Return a SQL expression that converts a raw feature value to its category string."""
    return flag_sql(feature) if feature in flags else f"string(`{feature}`)"


def category_key_sql(text_expr: str) -> str:
    return f"if(octet_length({text_expr}) < {_DIGEST_LENGTH}, {text_expr}, sha2({text_expr}, 256))"
