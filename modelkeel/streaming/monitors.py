"""Monitoring tables maintained by streaming aggregations.

Each aggregation's state is about as large as its result. There is no watermark, because late data must always be
counted. The aggregation output overwrites stored rows, so writes are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from modelkeel.functions.columns import month_start, week_start
from modelkeel.operators.evaluation import (
    QUALITY_COLUMNS,
    filter_valid_predictions,
    quality,
)
from modelkeel.operators.prepare import (
    unpivot_categorical_features,
    get_string_columns,
    with_feature_names,
)
from modelkeel.operators.psi import HISTOGRAM_SCHEMA, Baseline
from modelkeel.operators.tracking import (
    DRIFT_METRIC,
    pivot_latest_metrics,
    next_step,
    psi_metric,
)
from modelkeel.sources.keyed import KeyedTable
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec
from modelkeel.streaming.files import process_available


def load_or_fit_baseline(
    training: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> Baseline:
    """Load the baseline from ``location``, or fit it on ``training`` and save it there if none exists."""
    baseline_table = VersionedTable(training.sparkSession, location, HISTOGRAM_SCHEMA)
    if baseline_table.version().parts:
        return Baseline.from_table(baseline_table.read(), spec.numeric)
    baseline = Baseline.fit(training, spec.numeric)
    baseline_table.publish(baseline.to_table(training.sparkSession))
    return baseline


def follow_weekly_psi(
    records: DataFrame, training: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Update and return the PSI per numeric feature and calendar week of ``observed_at``.

    The state is only a few dozen bucket counts per week, so all scores are republished after each micro-batch.
    The baseline is saved on the first run and then reused, because the counts depend on its bucket edges.
    """
    spark = records.sparkSession
    group_cols = ["week_start"]
    baseline = load_or_fit_baseline(training, f"{location}/baseline", spec)
    scores_table = VersionedTable(
        spark,
        f"{location}/table",
        "week_start date, feature string, n_rows bigint, psi double",
    )

    def publish_scores(counts_df: DataFrame, _label: str) -> None:
        scores_table.publish(baseline.compare_tallies(counts_df, group_cols))

    with_week_df = records.dropna(subset="observed_at").withColumn(
        "week_start", week_start("observed_at")
    )
    process_available(
        baseline.tally(with_week_df, group_cols),
        f"{location}/checkpoint",
        publish_scores,
        "complete",
    )
    return scores_table.read()


def follow_new_categories(
    records: DataFrame, training: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Update and return the string categories unseen in ``training``, with row counts and first and last arrival times.

    Known categories are aggregated too and then removed with an anti join. Joining first would cause skew by
    shuffling all rows of a frequent category to the same task.
    """
    features = get_string_columns(training, spec.categorical)
    keys = ["feature_no", "category"]
    known_df = materialize(
        unpivot_categorical_features(training, features).distinct(), "known-categories"
    )
    category_stats_df = (
        unpivot_categorical_features(records, features, ["arrived_at"])
        .dropna(subset="category")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    alerts_df = _upsert_stream(
        category_stats_df,
        keys,
        location,
        lambda batch_df: batch_df.join(known_df, keys, "left_anti"),
    )
    return with_feature_names(alerts_df, features)


def follow_monthly_quality(
    scored: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Update and return accuracy and weighted precision, recall and F1 per run and month of ``scored_at``."""
    keys = ["run_id", "score_month"]
    valid_df = filter_valid_predictions(scored, spec).withColumn(
        "score_month", month_start("scored_at")
    )
    return _upsert_stream(
        quality(valid_df, keys).select(*keys, *QUALITY_COLUMNS), keys, location
    )


def follow_drift_runs(
    metrics: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Update and return each drift run's verdict, scores and ``next_step`` (``waiting`` until a verdict is logged)."""
    metric_keys = [DRIFT_METRIC, *map(psi_metric, spec.numeric)]
    step_col = next_step(col(DRIFT_METRIC), "waiting").alias("next_step")
    return _upsert_stream(
        pivot_latest_metrics(metrics, metric_keys).select(
            "run_id", *metric_keys, step_col, "last_logged_at"
        ),
        ["run_id"],
        location,
    )


def _upsert_stream(
    summary_df: DataFrame,
    keys: Sequence[str],
    location: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    table = KeyedTable(
        summary_df.sparkSession, f"{location}/table", summary_df.schema, keys
    )
    process_available(
        summary_df,
        f"{location}/checkpoint",
        lambda batch_df, _: table.upsert(transform(batch_df)),
        "update",
    )
    return table.read()
