"""Line-level deduplication across documents, backed by an LSM-style index of sorted runs.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A *run* is a Parquet table of
128-bit key hashes and their document frequencies. Every batch adds a run to level 0, and the runs of a full level are
compacted into one run of the next level. Each hash is therefore rewritten only once per level, and the number of runs
grows logarithmically with the number of batches.

The runs of an incremental index share one bucketing and are sorted within each bucket. A batch's hashes are partitioned
the same way and sort-merge joined with the runs, so a lookup's shuffle scales with the batch rather than the index.

Only DataFrame expressions are used. Lines are shuffled as hashes, and each text is shuffled once, to be rebuilt.
"""

import uuid
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from modelkeel.llm.buckets import BucketSpec
from modelkeel.llm.frames import let, sanitize_text, with_isolated_columns
from modelkeel.operators.joins import null_safe_join, salted_join
from modelkeel.sources.files import VersionedDocument
from modelkeel.sources.versioned import Part, VersionedTable
from modelkeel.sources.workspace import materialize, new_scratch_path

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 4

_RUN_SCHEMA = "line_hash binary, n_documents bigint"
_ROW_KEY = ["doc_id", "text_hash"]


class LineIndex:
    """Tracks the document frequency of each line across all ingested batches. Supports one writer at a time.

    Runs are immutable, and a batch is committed by replacing the list of runs, so an interrupted job is safe to rerun.
    Keys shorter than ``min_key_chars`` code points are not counted, and their lines are never removed.

    Set ``n_buckets`` for an incremental index, so that later batches do not shuffle its runs. The value is fixed when
    the index is created, so choose it for the expected final size, at about 10^7 hashes per bucket. Without it, each
    run is sorted globally and its file count depends on its size, which suits one-off use.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        runs_per_level: int = RUNS_PER_LEVEL,
        min_key_chars: int = 1,
        n_buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._runs_per_level = runs_per_level
        self._min_key_chars = min_key_chars
        self._table = VersionedTable(spark, location, _RUN_SCHEMA)
        layout = VersionedDocument(spark, f"{self._table.uri}/layout")
        if layout.latest() < 0:
            layout.write({"n_buckets": n_buckets})
        n_buckets = layout.read()["n_buckets"]
        self._buckets = BucketSpec("line_hash", n_buckets) if n_buckets else None

    @property
    def runs(self) -> tuple[Part, ...]:
        """The current runs. Each is named after its level."""
        return self._table.version().parts

    def ingest(
        self, documents: DataFrame, batch_name: str, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Index a batch and return it without the lines seen in at least ``min_documents`` documents so far.

        A batch name that is already indexed is not counted again. See ``remove_repeated_lines`` for the output.
        """
        hashed = materialize(self._hash_lines(documents), "line-hashes")
        self._add(hashed, batch_name)
        return self._without_frequent(documents, hashed, min_documents)

    def backfill(
        self,
        documents: DataFrame,
        name: str,
        n_batches: int,
        min_documents: int = MIN_DOCUMENTS,
    ) -> DataFrame:
        """Like ``ingest``, for a corpus too large to sort at once. All batches are indexed before any is cleaned."""
        batch_col = pmod(xxhash64(*_ROW_KEY), lit(n_batches))
        hashed = materialize(
            self._hash_lines(documents).withColumn("batch", batch_col),
            "line-hashes",
            ["batch"],
        )
        for batch in range(n_batches):
            self._add(
                hashed.where(col("batch") == batch), f"{name} {batch + 1}/{n_batches}"
            )
        return self._without_frequent(documents, hashed, min_documents)

    def look_up(self, hashes: DataFrame) -> DataFrame:
        """Return each distinct ``line_hash`` with ``n_documents``, its document frequency in the index."""
        lookup_keys = hashes.select("line_hash").distinct()
        counts = (
            self._buckets.align(lookup_keys) if self._buckets else lookup_keys
        ).withColumn("n_documents", lit(0))
        for run in self.runs:
            joined = counts.join(
                self._read_run(run).toDF("line_hash", "n_in_run").hint("merge"),
                "line_hash",
                "left",
            )
            counts = joined.selectExpr(
                "line_hash", "n_documents + coalesce(n_in_run, 0) AS n_documents"
            )
        return counts

    def _hash_lines(self, documents: DataFrame) -> DataFrame:
        """Return the line hashes of each row, with null for lines that are too short to count."""

        def hash_line(line: Column) -> Column:
            key = btrim(line, lit(" \t\n\v\f\r"))
            lowercased = translate(key, ascii_uppercase, ascii_lowercase)
            return when(length(key) >= self._min_key_chars, unhex(md5(lowercased)))

        hashes = transform(split(sanitize_text(), "\n"), hash_line)
        return _with_row_key(documents).select(*_ROW_KEY, hashes.alias("line_hashes"))

    def _add(self, hashed: DataFrame, batch_name: str) -> None:
        if self._table.has_label(batch_name):
            return
        distinct_hashes = let(
            sort_array(array_compact("line_hashes")), _deduplicate_sorted
        )
        lines = hashed.select(
            explode(distinct_hashes).alias("line_hash"), lit(1).alias("n_documents")
        )
        run, compacted_runs = self._write_run(lines, 0), []
        for level in count(1):
            level_runs = [part for part in self.runs if part.batch == run.batch]
            if len(level_runs) + 1 < self._runs_per_level:
                break
            run = self._write_run(self._table.read_parts([*level_runs, run]), level)
            compacted_runs += level_runs
        self._table.commit(
            [run], batch_name, keep=lambda part: part not in compacted_runs
        )

    def _without_frequent(
        self, documents: DataFrame, hashed: DataFrame, min_documents: int
    ) -> DataFrame:
        lines = hashed.select(
            *_ROW_KEY, posexplode("line_hashes").alias("place", "line_hash")
        )
        exempt = lines.where("line_hash IS NULL")
        counted = lines.where("line_hash IS NOT NULL")
        # A single run already has the final counts, so the frequency filter can be pushed down to its scan.
        counts = self._table.read() if len(self.runs) == 1 else self.look_up(counted)
        frequent = counts.where(col("n_documents") >= min_documents).select("line_hash")
        infrequent = salted_join(
            counted, frequent.hint("merge"), ["line_hash"], "anti", spread_by=["doc_id"]
        )
        retained = (
            infrequent.unionByName(exempt)
            .groupBy(*_ROW_KEY)
            .agg(collect_set("place").alias("places"))
        )
        return with_isolated_columns(
            documents, ["doc_id", "text"], lambda df: _rebuild_documents(df, retained)
        )

    def _read_run(self, run: Part) -> DataFrame:
        if self._buckets:
            return self._buckets.read(self._table.spark, run.path, _RUN_SCHEMA)
        return self._table.read_parts([run])

    def _write_run(self, counts: DataFrame, level: int) -> Part:
        totals = counts.groupBy("line_hash").agg(
            F.sum("n_documents").alias("n_documents")
        )
        name = f"level {level}"
        if not self._buckets:
            return self._table.stage(totals.orderBy("line_hash"), name)
        run = Part(f"{self._table.uri}/runs/{uuid.uuid4().hex}", name)
        self._buckets.write(totals, run.path)
        return run


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    n_batches: int = RUNS_PER_LEVEL,
) -> DataFrame:
    """Remove from every ``text`` all lines whose key occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (before removal) and ``n_dropped``. The result does not depend on ``n_batches``. Blank lines are
    kept, and null text is treated as one empty line. A line counts once per document, and every row is a document,
    even with a null or duplicate id. Empty input gives empty output. Other columns pass through unless an output
    column has the same name.
    """
    spark = documents.sparkSession
    return LineIndex(spark, new_scratch_path(spark, "line-index")).backfill(
        documents, "corpus", n_batches, min_documents
    )


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish rows with null or duplicate ids."""
    return documents.withColumn("text_hash", xxhash64("text"))


def _rebuild_documents(documents: DataFrame, retained: DataFrame) -> DataFrame:
    """Rebuild each text from the line positions listed in the ``places`` column of ``retained``."""
    positions = sort_array(coalesce("places", array().cast("array<int>")))
    lines = split(sanitize_text(), "\n")
    output_cols = {
        "text": let(
            lines,
            lambda arr: array_join(transform(positions, lambda pos: arr[pos]), "\n"),
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": (size(lines) - size(positions)).cast("bigint"),
    }
    return (
        null_safe_join(_with_row_key(documents), retained, _ROW_KEY)
        .withColumns(output_cols)
        .drop("text_hash", "places")
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array. ``array_distinct`` is quadratic on binary values, too slow for long documents."""
    return F.filter(
        ordered, lambda value, pos: ~value.eqNullSafe(get(ordered, pos - 1))
    )
