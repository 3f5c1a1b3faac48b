"""Drift reports. Unless noted otherwise, each compares the monthly batches of ``prod_data`` with ``train_data``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from modelkeel.jobs.drift import ANY_SHIFT, LARGE_SHIFT, MODERATE_SHIFT
from modelkeel.operators import categories, distributions
from modelkeel.operators.psi import (
    Baseline,
    explode_bucket_terms,
    compare_consecutive_batches,
    compare_segments,
    verdicts,
)
from modelkeel.operators.tracking import next_step
from modelkeel.sources.tables import BATCH_COL, load_table, load_tables
from modelkeel.sources.workspace import new_scratch_path, store
from modelkeel.spec import CHURN


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a histogram with ten equal-width buckets for each numeric training column."""
    baseline = Baseline.fit(load_table(spark, data_dir, "train_data"), CHURN.numeric)
    return store(baseline.to_table(spark), new_scratch_path(spark, "baseline"))


def psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per batch, with counts of imputed missing values and ignored out-of-range values."""
    psi_df = _compute_monthly_psi(spark, data_dir)
    return psi_df.select(
        BATCH_COL,
        "feature",
        "n_rows",
        "n_missing",
        "n_below",
        "n_above",
        "psi",
        "psi_status",
    )


def bucket_shares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's histogram with the baseline's and report each bucket's contribution to PSI."""
    return explode_bucket_terms(_compute_monthly_psi(spark, data_dir), [BATCH_COL])


def drift_verdicts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches and features would trigger retraining at PSI thresholds 0, 0.1 and 0.25."""
    verdicts_df = verdicts(
        _compute_monthly_psi(spark, data_dir),
        [BATCH_COL],
        [ANY_SHIFT, MODERATE_SHIFT, LARGE_SHIFT],
    )
    return verdicts_df.withColumn("next_step", next_step(col("drift_detected")))


def psi_noise_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of PSI for each batch size, assuming no drift."""
    baseline, prod_df = _load_baseline_and_production(spark, data_dir)
    batch_sizes_df = prod_df.groupBy(BATCH_COL).agg(count("*").alias("n_rows"))
    return baseline.noise_level(batch_sizes_df).select(
        BATCH_COL, "feature", "n_rows", "noise_psi"
    )


def psi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI between training and production for each combination of contract and internet service."""
    train_df, prod_df = _load_training_and_production(spark, data_dir)
    segment_cols = ["contract", "internetservice"]
    psi_df = compare_segments(train_df, prod_df, CHURN.numeric, segment_cols)
    return psi_df.selectExpr(
        *segment_cols, "feature", "base_rows", "n_rows AS prod_rows", "psi"
    )


def psi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's PSI against the previous batch to distinguish sudden shifts from gradual drift."""
    psi_df = compare_consecutive_batches(
        load_table(spark, data_dir, "prod_data"), CHURN.numeric, BATCH_COL
    )
    return psi_df.selectExpr(
        BATCH_COL,
        "feature",
        "base_batch AS base_month",
        "base_rows",
        "n_rows AS batch_rows",
        "psi",
    )


def psi_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI over a trailing 30-day window for each observation date, to pinpoint when a shift began."""
    baseline, prod_df = _load_baseline_and_production(spark, data_dir)
    dated_df = prod_df.selectExpr("*", "date(observed_at) AS window_end")
    psi_df = baseline.compare_trailing(dated_df, "window_end", days=30)
    return psi_df.select("window_end", "feature", "n_rows", "psi")


def psi_decile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI over baseline deciles, which bucket skewed columns evenly and leave no value out of range."""
    return distributions.quantile_psi(
        *_load_training_and_production(spark, data_dir), CHURN.numeric, [BATCH_COL]
    )


def ks_distance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift without bucketing, using the Kolmogorov-Smirnov distance (the largest gap between the CDFs)."""
    return distributions.ks_distance(
        *_load_training_and_production(spark, data_dir), CHURN.numeric, [BATCH_COL]
    )


def categorical_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for the categorical features, with one bucket per category and one for nulls."""
    return categories.categorical_psi(
        *_load_training_and_production(spark, data_dir), CHURN.categorical, [BATCH_COL]
    )


def label_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's labelled rows and compare its churn rate with the baseline's using a z-test."""
    return categories.label_drift(
        *_load_training_and_production(spark, data_dir), [BATCH_COL]
    ).withColumnRenamed("rate", "churn_rate")


def approx_batch_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each batch, and of the training set if every batch up to it were promoted."""
    deciles_df = distributions.running_quantiles(
        *_load_training_and_production(spark, data_dir), CHURN.numeric, BATCH_COL
    )
    return deciles_df.withColumnRenamed("quantile_no", "decile")


def approx_customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count of each batch, and of the training set after promoting it."""
    counts_df = distributions.running_distinct_counts(
        *_load_training_and_production(spark, data_dir), CHURN.id_column, BATCH_COL
    )
    return counts_df.withColumnsRenamed(
        {"batch_distinct": "batch_customers", "combined_distinct": "combined_customers"}
    )


def _load_training_and_production(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return load_tables(spark, data_dir, "train_data", "prod_data")


def _load_baseline_and_production(
    spark: SparkSession, data_dir: str
) -> tuple[Baseline, DataFrame]:
    train_df, prod_df = _load_training_and_production(spark, data_dir)
    return Baseline.fit(train_df, CHURN.numeric), prod_df


def _compute_monthly_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, prod_df = _load_baseline_and_production(spark, data_dir)
    return baseline.compare(prod_df, [BATCH_COL])
