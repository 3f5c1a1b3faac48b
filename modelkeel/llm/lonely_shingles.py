"""Count each document's exclusive shingles (those in no other component) without exploding to a row per shingle.

Each task first pre-aggregates the shingles that are shared within its batch, so a passage quoted by millions of
documents is emitted only twice per batch. The remaining entries are shuffled as arrays, one per shard of the hash
space, and the same exclusivity check is then applied to each shard.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.llm.frames import split_batches
from modelkeel.llm.ragged import to_list_array, lengths_to_offsets
from modelkeel.llm.shingles import JaccardSimilarity
from modelkeel.sources.shipping import ship_library

# Approximate maximum number of shingles per shard.
SHARD_SHINGLES = 2_000_000

_SHARDS_SCHEMA = "shard bigint, entries array<struct<shingle: bigint, component_id: bigint, doc_id: bigint>>"


def count_exclusive_shingles(
    members: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and the exclusive shingle count ``n_lonely`` for each ``is_tested`` member that has any.

    ``members`` must also have ``component_id`` and ``text``. ``n_shingles`` estimates their total shingle count.
    """
    ship_library(members.sparkSession)
    n_shards = max(
        ceil(n_shingles / SHARD_SHINGLES),
        members.sparkSession.sparkContext.defaultParallelism,
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = similarity.hashed_sets(batch["text"])
            metadata = batch.select(["doc_id", "component_id", "is_tested"]).take(
                shingle_sets.rows
            )
            doc_ids, components, is_tested = (
                column.to_numpy(zero_copy_only=False) for column in metadata.columns
            )
            shingles = shingle_sets.values.view(np.int64)
            is_exclusive, is_representative = _find_exclusive_shingles(
                shingles, components
            )
            is_candidate = is_exclusive & is_tested
            emit_idx = np.flatnonzero(is_candidate | is_representative)
            emit_idx = emit_idx[np.argsort(shingles[emit_idx] % n_shards)]
            shards, sizes = np.unique(shingles[emit_idx] % n_shards, return_counts=True)
            fields = [
                shingles[emit_idx],
                components[emit_idx],
                pa.array(doc_ids[emit_idx], mask=~is_candidate[emit_idx]),
            ]
            entries = pa.StructArray.from_arrays(
                fields, ["shingle", "component_id", "doc_id"]
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    "entries": to_list_array(lengths_to_offsets(sizes), entries),
                }
            )

    def count_exclusive_in_shard(shard: pa.Table) -> pa.Table:
        shingles, components, doc_ids = (
            shard["entries"].combine_chunks().flatten().flatten()
        )
        is_exclusive, _ = _find_exclusive_shingles(
            shingles.to_numpy(), components.to_numpy()
        )
        return pa.table(
            doc_ids.filter(is_exclusive).drop_null().value_counts().flatten(),
            ["doc_id", "n_lonely"],
        )

    shard_counts = (
        members.mapInArrow(shard_shingles, _SHARDS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(count_exclusive_in_shard, "doc_id bigint, n_lonely bigint")
    )
    return shard_counts.groupBy("doc_id").agg(F.sum("n_lonely").alias("n_lonely"))


def _find_exclusive_shingles(
    shingles: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the entries whose shingle occurs in only one component, and for representative entries.

    An exclusive shingle has one representative. A shared shingle has two, from different components, which is enough
    to identify it as shared downstream.
    """
    _, first_idx, inverse = np.unique(shingles, return_index=True, return_inverse=True)
    mismatch_idx = np.flatnonzero(components != components[first_idx][inverse])
    other_idx = first_idx.copy()
    other_idx[inverse[mismatch_idx]] = mismatch_idx
    is_representative = np.zeros(len(shingles), bool)
    is_representative[first_idx] = is_representative[other_idx] = True
    return (other_idx == first_idx)[inverse], is_representative
