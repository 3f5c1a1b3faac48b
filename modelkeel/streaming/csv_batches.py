"""Incrementally ingest monthly CSV files into a pending set and keep each month's drift verdict up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from modelkeel.functions.stability import has_drift
from modelkeel.jobs.drift import ANY_SHIFT
from modelkeel.jobs.upkeep import stage_batches
from modelkeel.operators.psi import Baseline
from modelkeel.operators.tracking import DRIFT_METRIC, psi_metric
from modelkeel.sources.tables import BATCH_COL, record_schema
from modelkeel.sources.versioned import VersionedTable
from modelkeel.spec import CHURN, DatasetSpec
from modelkeel.streaming.files import process_available_csv
from modelkeel.streaming.monitors import load_or_fit_baseline


class CsvIngestor:
    """Maintains the ``pending`` and ``verdicts`` tables in one directory. A month may span many micro-batches.

    Bucket counts are persisted per micro-batch, so updating a month's verdict does not rescan its earlier rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: float = ANY_SHIFT,
        spec: DatasetSpec = CHURN,
    ):
        self._spark = spark
        self._location = location
        self._threshold = threshold
        self._spec = spec
        psi_ddl = ", ".join(f"`{psi_metric(name)}` double" for name in spec.numeric)
        self.pending = VersionedTable(spark, f"{location}/pending", record_schema(spec))
        self.verdicts = VersionedTable(
            spark,
            f"{location}/verdicts",
            f"{BATCH_COL} date, {psi_ddl}, {DRIFT_METRIC} int",
        )

    def take_arrived(self, landing_dir: str, training_df: DataFrame) -> None:
        """Ingest all rows from new files under ``landing_dir``, then stop. Only the first run fits the baseline."""
        baseline = load_or_fit_baseline(
            training_df, f"{self._location}/baseline", self._spec
        )
        counts_schema = baseline.tally(self.pending.read_parts([]), [BATCH_COL]).schema
        counts_table = VersionedTable(
            self._spark, f"{self._location}/tallies", counts_schema
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            if not self.pending.has_label(label):
                self.pending.commit(
                    stage_batches(self.pending, batch_df, BATCH_COL), label
                )
            counts_table.append(
                baseline.tally(
                    self.pending.read_parts(self.pending.added_by(label)), [BATCH_COL]
                ),
                label,
            )
            self.verdicts.publish(self._verdicts(baseline, counts_table.read()), label)

        checkpoint = f"{self._location}/checkpoint"
        process_available_csv(
            self._spark,
            landing_dir,
            self.pending.schema,
            self._spec.required,
            checkpoint,
            write_batch,
        )

    def _verdicts(self, baseline: Baseline, counts_df: DataFrame) -> DataFrame:
        psi_cols = [
            F.max(when(col("feature") == name, col("psi"))).alias(psi_metric(name))
            for name in baseline.features
        ]
        drift_flag = F.max(
            has_drift(col("psi"), lit(self._threshold)).cast("int")
        ).alias(DRIFT_METRIC)
        return (
            baseline.compare_tallies(counts_df, [BATCH_COL])
            .groupBy(BATCH_COL)
            .agg(*psi_cols, drift_flag)
        )
