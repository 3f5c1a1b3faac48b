"""Near-duplicate detection using LSH banding of similarity sketches, followed by exact comparison.

1. Sketch every text, and keep one representative of the documents with identical shingle sets.
2. The smallest id in a band bucket is its *pivot*, and the members of all of a pivot's buckets form a *neighbourhood*.
   Any two documents that share a band also share a neighbourhood, so candidate pairs are never enumerated.
3. Compare each neighbourhood exactly in a *cell*, which emits only the spanning edges of its groups. An oversized
   neighbourhood is partitioned into cells that each include the pivot, which already connects a large duplicate group.
4. Compare the remaining cross-cell candidates exactly, in tiles of bounded size.
5. Compute the connected components of the edges.

Hot buckets and large duplicate groups are aggregated before each shuffle. They are joined with plain shuffles on both
sides, so adaptive query execution can split the skewed partitions.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from modelkeel.llm.components import connected_components
from modelkeel.llm.frames import filter_by_id, map_texts, sanitize_text
from modelkeel.llm.lonely_shingles import count_exclusive_shingles
from modelkeel.llm.shingles import JaccardSimilarity
from modelkeel.operators.joins import null_safe_join
from modelkeel.sources.workspace import materialize

# Approximate limits on the documents and shingles per block, whichever is reached first. A tile is two blocks.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 400_000


def near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Matches are transitive, and the smallest id of a group is kept. Text that is null or has no words never matches.
    Neither does a row with a null id: it is kept, with a null component. Rows with the same id are one document,
    matched through any of its texts, and get the same result. Empty input gives empty output. Other columns are ignored.
    """
    sketches, components = _find_duplicate_groups(documents, similarity)
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        components["component_id"].isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns."""
    return filter_by_id(
        documents, _find_duplicate_groups(documents, similarity)[1], "anti"
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row, and the component of every document except each group's smallest id."""
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    distinct_sketches = materialize(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs),
        "distinct-sets",
    )
    exact_matches = null_safe_join(
        eligible.select("doc_id", "digest"),
        distinct_sketches.selectExpr("digest", "doc_id AS first"),
        ["digest"],
    )

    members = materialize(_build_neighbourhoods(distinct_sketches), "neighbourhoods")
    assigned_block = array(pmod(xxhash64("doc_id", "pivot"), "n_blocks"))
    blocks = when(
        col("doc_id") == col("pivot"), _index_range(col("n_blocks"))
    ).otherwise(assigned_block)
    cells = members.select("doc_id", "pivot", explode(blocks).alias("block"))
    edges = _find_similarity_edges(_get_member_texts(texts, members), cells, similarity)

    oversized = members.where("n_blocks > 1")
    if oversized.count():
        edges = connected_components(edges)
        unresolved = materialize(
            _find_unresolved_candidates(texts, oversized, edges, similarity),
            "unsettled",
        )
        if unresolved.where("is_outside").count():
            edges = edges.union(
                _find_similarity_edges(
                    _get_member_texts(texts, unresolved),
                    _build_comparison_cells(unresolved),
                    similarity,
                )
            )
    exact_match_edges = materialize(
        exact_matches.where("doc_id != first").select("doc_id", "first"), "copies"
    )
    return sketches, connected_components(edges.union(exact_match_edges))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = similarity.hashed_sets(batch)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets[row])
            for row in range(len(shingle_sets))
        ]
        return [
            shingle_sets.lengths,
            digests,
            similarity.band_keys(shingle_sets).to_arrow(),
        ]

    return map_texts(
        texts, sketch_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )


def _build_neighbourhoods(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per pivot and member, with the member's ``n_shingles`` and the pivot's ``n_blocks``."""
    entries = distinct_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    with_pivot = null_safe_join(
        entries, buckets.where("size > 1").drop("size"), ["bucket"], "inner"
    )
    members = materialize(
        with_pivot.groupBy("pivot", "doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        ),
        "members",
    )
    return null_safe_join(
        members,
        members.groupBy("pivot").agg(_block_count(lit(True)).alias("n_blocks")),
        ["pivot"],
    )


def _get_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    return (
        filter_by_id(texts, members, "semi")
        .select("doc_id", sanitize_text().alias("text"))
        .distinct()
    )


def _find_similarity_edges(
    texts: DataFrame, cells: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize the spanning edges of the groups in each cell. All columns except ``doc_id`` form the cell key."""

    def find_spanning_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids = cell["doc_id"].to_numpy()
        root_ids = ids[similarity.groups(cell["text"].combine_chunks())]
        return pa.table(
            {"doc_id": ids[ids != root_ids], "first": root_ids[ids != root_ids]}
        )

    assignments = cells.select(
        "doc_id", xxhash64(*cells.drop("doc_id").columns).alias("cell")
    )
    cell_texts = null_safe_join(assignments, texts, ["doc_id"], "inner")
    return materialize(
        cell_texts.groupBy("cell").applyInArrow(
            find_spanning_edges, "doc_id bigint, first bigint"
        ),
        "links",
    )


def _find_unresolved_candidates(
    texts: DataFrame,
    oversized: DataFrame,
    components: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the rows of ``_build_candidate_groups``, pruning ``is_outside`` members that cannot match another component.

    A match requires enough of a member's shingles to occur in other components. This prunes, in linear time, the many
    documents that share a bucket only because they quote the same passage. A main component, which may be a huge
    duplicate group, is not tested and only contributes its distinct shingles.
    """
    members = materialize(_build_candidate_groups(oversized, components), "crowds")
    member_flags = members.groupBy("doc_id", "component_id").agg(
        F.max("is_outside").alias("is_outside")
    )
    has_one_text = F.count("*").over(Window.partitionBy("doc_id")) == 1
    member_texts = _get_member_texts(texts, members).join(member_flags, "doc_id")
    member_texts = member_texts.withColumn(
        "is_tested", col("is_outside") & has_one_text
    )
    exclusive_counts = count_exclusive_shingles(
        member_texts, similarity, members.agg(F.sum("n_shingles")).first()[0] or 0
    )
    n_shared = col("n_shingles") - coalesce("n_lonely", lit(0))
    return members.join(exclusive_counts, "doc_id", "left").where(
        100 * n_shared >= similarity.percent * col("n_shingles")
    )


def _build_candidate_groups(oversized: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of oversized neighbourhoods that span several components, keyed by the largest one, ``main``.

    Neighbourhoods with the same main component are merged, since their documents largely overlap.
    """
    labelled = oversized.join(components, "doc_id", "left").selectExpr(
        "pivot",
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    )
    main_components = (
        labelled.groupBy("pivot", "component_id")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "component_id"))["component_id"].alias("main"),
            F.count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )
    members = null_safe_join(labelled, main_components, ["pivot"], "inner").groupBy(
        "main", "doc_id", "component_id"
    )
    return members.agg(F.max("n_shingles").alias("n_shingles")).withColumn(
        "is_outside", expr("component_id != main")
    )


def _build_comparison_cells(unresolved: DataFrame) -> DataFrame:
    """Build cells that compare each member outside the main component with every other member of its candidate group.

    Members of the main component are already connected and need not be compared with each other.
    """
    is_outside = col("is_outside")
    outer_blocks = _block_count(is_outside)
    inner_blocks = _block_count(~is_outside)
    block_counts = (
        unresolved.groupBy("main")
        .agg(outer_blocks.alias("n_outer"), inner_blocks.alias("n_inner"))
        .where("n_outer > 0")
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    id_hash = xxhash64("doc_id")
    block = when(is_outside, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    partner_blocks = _index_range(
        when(is_outside, n_outer + n_inner).otherwise(n_outer)
    )
    return (
        null_safe_join(unresolved, block_counts, ["main"], "inner")
        .select(
            "doc_id",
            "main",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .selectExpr(
            "doc_id",
            "main",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _block_count(condition: Column) -> Column:
    """Count the blocks needed for the members matching ``condition``. Decimals make the sum order-independent."""
    block_fraction = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)), lit(0.5)
    )
    return ceil(
        F.sum(when(condition, block_fraction).otherwise(0).cast("decimal(8, 7)"))
    ).cast("bigint")


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)
