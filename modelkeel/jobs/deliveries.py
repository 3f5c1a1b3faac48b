"""Incremental row counts and drift scores for datasets composed of stored deliveries.

A delivery is an immutable part of a versioned table, identified by the ``DELIVERY`` column. Its numeric features are
parsed and summarized once, and dataset statistics are merged from the per-delivery summaries. A drift check therefore
reads only the new batch. If a promotion changes the bucket edges, histograms are recomputed from the stored values.
"""

import threading
from collections import Counter
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from modelkeel.functions.columns import nested_literal
from modelkeel.operators.blocks import Blocks
from modelkeel.operators.histograms import merge_histograms
from modelkeel.operators.number_runs import (
    SORTED_RUN_SCHEMA,
    RUNS_PER_FILE,
    aggregate_run_bounds,
    build_sorted_runs,
    compute_run_histograms,
)
from modelkeel.session import map_concurrently
from modelkeel.sources.files import Folder, VersionedDocument
from modelkeel.sources.versioned import Part, VersionedTable
from modelkeel.spec import ROW_WEIGHT_COL, SLICE_COL, DatasetSpec

DELIVERY = "delivery"


class Deliveries:
    """Reads deliveries with the schema of ``table`` and caches their numeric values and summaries at ``cache_uri``."""

    def __init__(self, table: VersionedTable, features: Sequence[str], cache_uri: str):
        self._table, self._features = table, features
        self._folder = Folder(table.spark, cache_uri)
        self._stored = VersionedDocument(table.spark, cache_uri)
        self._known = (
            self._stored.read()
            if self._stored.latest() >= 0
            else {"extremes": {}, "spans": {}, "cells": {}}
        )

    def read(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts. A repeated part is read once, with its occurrence count in ``ROW_WEIGHT_COL``."""
        part_counts = Counter(parts)
        weights = nested_literal(
            {part.batch: count for part, count in part_counts.items() if count > 1},
            "map<string, int>",
        )
        return self._table.read_parts(list(part_counts)).withColumn(
            ROW_WEIGHT_COL, coalesce(weights[col(DELIVERY)], lit(1))
        )

    def measure(self, parts: Sequence[Part]) -> list[Row]:
        """Return the row count and per-feature min and max of each non-empty part."""
        return self._summarize(
            "extremes",
            parts,
            lambda runs_df: aggregate_run_bounds(runs_df, len(self._features)),
        )

    def size(self, parts: Sequence[Part]) -> int:
        return sum(stats.n_rows for stats in self.measure(parts))

    def scores(self, baseline: Sequence[Part], batch: Part) -> dict[str, float | None]:
        """Compute each feature's population stability index for a batch that is not part of the baseline."""
        baseline_stats = self.measure(baseline)
        bounds = {}
        for i, name in enumerate(self._features):
            edges = [
                edge
                for stats in baseline_stats
                for edge in (stats.lows[i], stats.highs[i])
                if edge is not None
            ]
            bounds[name] = [min(edges, default=None), max(edges, default=None)]
        if bounds != self._known["spans"]:
            self._known |= {"spans": bounds, "cells": {}}
        histogram_rows = self._summarize(
            "cells",
            [*baseline, batch],
            lambda runs_df: compute_run_histograms(runs_df, bounds),
        )
        baseline_histograms = merge_histograms(
            [row for row in histogram_rows if row[DELIVERY] != batch.batch], bounds
        )
        batch_histograms = merge_histograms(
            [row for row in histogram_rows if row[DELIVERY] == batch.batch], bounds
        )
        return {
            name: baseline_histograms[name].psi(batch_histograms[name])
            for name in self._features
        }

    def _summarize(
        self,
        cache_key: str,
        parts: Sequence[Part],
        summary_fn: Callable[[DataFrame], DataFrame],
    ) -> list[Row]:
        """Return each part's summary rows, once per occurrence. Uncached summaries are computed in a single pass."""
        cache = self._known[cache_key]
        if uncached_parts := [part for part in set(parts) if part.batch not in cache]:
            run_locations = self._runs(uncached_parts)
            paths = [
                f"{self._folder.uri}/{folder}"
                for _, folder in run_locations.values()
                if folder
            ]
            summary_rows = (
                summary_fn(
                    self._table.spark.read.schema(SORTED_RUN_SCHEMA).parquet(*paths)
                ).collect()
                if paths
                else []
            )
            for name, (slice_id, _) in run_locations.items():
                cache[name] = [
                    {DELIVERY: name, **row.asDict()}
                    for row in summary_rows
                    if row[SLICE_COL] == slice_id
                ]
            self._stored.write(self._known)
        return [Row(**row) for part in parts for row in cache[part.batch]]

    def _runs(self, parts: Sequence[Part]) -> dict[str, tuple[int, str | None]]:
        """Return each part's slice id and sorted-run directory (None if empty). Write uncached runs in one pass."""
        cache = self._known.setdefault("runs", {})
        if uncached_parts := [part for part in parts if part.batch not in cache]:
            slice_ids = {
                part.batch: slice_id
                for slice_id, part in enumerate(uncached_parts, len(cache))
            }
            df = self._table.read_parts(uncached_parts).withColumn(
                SLICE_COL, nested_literal(slice_ids, "map<string, int>")[col(DELIVERY)]
            )
            runs_df = build_sorted_runs(df, self._features).withColumn(
                "part", col(SLICE_COL)
            )
            folder = f"runs/{uuid4().hex}"
            uri = f"{self._folder.uri}/{folder}"
            runs_df.write.option("maxRecordsPerFile", RUNS_PER_FILE).parquet(
                uri, partitionBy="part"
            )
            written_partitions = Folder(self._table.spark, uri).names()
            for name, slice_id in slice_ids.items():
                cache[name] = slice_id, (
                    f"{folder}/part={slice_id}"
                    if f"part={slice_id}" in written_partitions
                    else None
                )
        return {part.batch: cache[part.batch] for part in parts}


class PackedDeliveries:
    """Packs each delivery into training blocks on first use and caches them for later training runs."""

    def __init__(self, table: VersionedTable, spec: DatasetSpec):
        self._table, self._spec = table, spec
        self._packed: dict[Part, Blocks] = {}
        self._lock = threading.Lock()

    def read(self, parts: Sequence[Part]) -> Blocks:
        """Return the combined blocks of the given parts. A repeated part is counted once per occurrence."""
        with self._lock:
            uncached_parts = [
                part for part in dict.fromkeys(parts) if part not in self._packed
            ]
            indexed_parts = enumerate(uncached_parts, len(self._packed))
            self._packed.update(
                zip(
                    uncached_parts,
                    map_concurrently(
                        self._table.spark, lambda args: self._pack(*args), indexed_parts
                    ),
                )
            )
            return Blocks.together([self._packed[part] for part in parts])

    def _pack(self, slice_id: int, part: Part) -> Blocks:
        return Blocks.pack(
            self._table.read_parts([part]).withColumn(SLICE_COL, lit(slice_id)),
            self._spec,
        )
