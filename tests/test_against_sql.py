"""Compare every query that can be expressed in SQL with its reference SQL on typical, edge-case and empty tables."""

import pytest

from modelkeel.errors import NoNumbersError
from modelkeel.plans import (
    datasets,
    datasets_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
    tracking,
    tracking_sql,
    uploads,
    uploads_sql,
    workflows,
    workflows_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    workflows.detect_drift_job: workflows_sql.DRIFT_METRICS,
    workflows.combine_data_job: datasets_sql.COMBINED_DATASET,
    workflows.consume_prod_workflow: workflows_sql.SINGLE_STEP,
    workflows.consume_with_restart: workflows_sql.STEPS_AT_MODERATE_SHIFT,
    uploads.ingest_csv_uploads: uploads_sql.INGESTED_RECORDS,
    uploads.check_csv_headers: uploads_sql.HEADER_CHECKS,
    uploads.infer_csv_types: uploads_sql.INFERRED_TYPES,
    uploads.quarantine_csv_lines: uploads_sql.QUARANTINED_LINES,
    uploads.resolve_dataset_uris: uploads_sql.DATASET_URIS,
    uploads.psi_by_upload: uploads_sql.PSI_BY_UPLOAD,
    datasets.export_monthly_csv: datasets_sql.MONTHLY_CSV_EXPORT,
    datasets.accumulate_pending: datasets_sql.ACCUMULATED_PENDING,
    datasets.promote_pending_once: datasets_sql.PROMOTED_TRAINING,
    datasets.publish_training_versions: datasets_sql.TRAINING_VERSIONS,
    datasets.upsert_training_customers: datasets_sql.UPSERTED_CUSTOMERS,
    datasets.audit_repeated_batches: datasets_sql.REPEATED_BATCHES,
    preparation.clean_training_rows: preparation_sql.CLEAN_TRAINING_ROWS,
    preparation.impute_batch_means: preparation_sql.IMPUTE_BATCH_MEANS,
    preparation.profile_numeric_columns: preparation_sql.PROFILE_NUMERIC_COLUMNS,
    preparation.fit_category_indexes: preparation_sql.CATEGORY_INDEXES,
    preparation.standardize_numerics: preparation_sql.STANDARDIZED_NUMERICS,
    preparation.assemble_feature_vectors: preparation_sql.FEATURE_VECTORS,
    preparation.encode_prod_features: preparation_sql.ENCODED_PROD_FEATURES,
    preparation.unseen_categories_by_month: preparation_sql.UNSEEN_CATEGORIES_BY_MONTH,
    drift.baseline_histogram: drift_sql.BASELINE_HISTOGRAM,
    drift.bucket_shares_by_month: drift_sql.BUCKET_SHARES_BY_MONTH,
    drift.psi_by_month: drift_sql.PSI_BY_MONTH,
    drift.drift_verdicts_by_threshold: drift_sql.DRIFT_VERDICTS_BY_THRESHOLD,
    drift.categorical_psi_by_month: drift_sql.CATEGORICAL_PSI_BY_MONTH,
    drift.psi_by_segment: drift_sql.PSI_BY_SEGMENT,
    drift.psi_month_over_month: drift_sql.PSI_MONTH_OVER_MONTH,
    drift.psi_rolling_window: drift_sql.PSI_ROLLING_WINDOW,
    drift.psi_decile_buckets: drift_sql.PSI_DECILE_BUCKETS,
    drift.ks_distance_by_month: drift_sql.KS_DISTANCE_BY_MONTH,
    drift.label_drift_by_month: drift_sql.LABEL_DRIFT_BY_MONTH,
    evaluation.score_drift_by_month: evaluation_sql.SCORE_DRIFT_BY_MONTH,
    evaluation.weighted_metrics_by_run: evaluation_sql.WEIGHTED_METRICS_BY_RUN,
    evaluation.confusion_matrix_by_run: evaluation_sql.CONFUSION_MATRIX_BY_RUN,
    evaluation.roc_auc_by_run: evaluation_sql.ROC_AUC_BY_RUN,
    evaluation.auc_by_month: evaluation_sql.AUC_BY_MONTH,
    evaluation.threshold_sweep_by_run: evaluation_sql.THRESHOLD_SWEEP_BY_RUN,
    evaluation.calibration_by_run: evaluation_sql.CALIBRATION_BY_RUN,
    evaluation.model_quality_by_contract: evaluation_sql.MODEL_QUALITY_BY_CONTRACT,
    evaluation.compare_with_champion: evaluation_sql.COMPARISON_WITH_CHAMPION,
    evaluation.top_churn_risks: evaluation_sql.TOP_CHURN_RISKS,
    tracking.create_missing_runs: tracking_sql.REQUESTED_RUNS,
    tracking.append_metric_history: tracking_sql.METRIC_HISTORY,
    tracking.latest_run_metrics: tracking_sql.LATEST_RUN_METRICS,
    tracking.decide_retrain: tracking_sql.RETRAIN_DECISIONS,
    tracking.log_run_params: tracking_sql.EARLIEST_RUN_PARAMS,
    tracking.trace_run_inputs: tracking_sql.INPUT_LINEAGE,
    tracking.best_runs_by_experiment: tracking_sql.BEST_RUNS_BY_EXPERIMENT,
    tracking.audit_workflow_executions: tracking_sql.EXECUTION_OUTCOMES,
    streams.stream_consume_batches: workflows_sql.STEPS_AT_LARGE_SHIFT,
    streams.stream_accumulate_pending: streams_sql.PENDING_BY_BATCH,
    streams.stream_weekly_psi: streams_sql.WEEKLY_PSI,
    streams.stream_new_categories: streams_sql.NEW_CATEGORIES,
    streams.stream_monthly_quality: streams_sql.MONTHLY_QUALITY,
    streams.stream_drift_run_status: streams_sql.DRIFT_RUN_STATUS,
    streams.stream_csv_batches: streams_sql.CSV_BATCH_VERDICTS,
    workflows.publish_csv_datasets: datasets_sql.PUBLISHED_CSV_COLUMNS,
    datasets.repair_training_sets: datasets_sql.REPAIRED_SETS,
    tracking.replay_drift_runs: uploads_sql.REPLAYED_DRIFT_CHECKS,
}

QUERIES_REQUIRING_TRAINING_ROWS = [
    workflows.consume_prod_workflow,
    preparation.clean_training_rows,
    preparation.assemble_feature_vectors,
    preparation.encode_prod_features,
]

SIZE_DEPENDENT_QUERIES = [
    *[
        query
        for query in REFERENCE_SQL
        if query.__module__
        in (uploads.__name__, tracking.__name__, preparation.__name__)
    ],
    datasets.repair_training_sets,
    datasets.upsert_training_customers,
    drift.categorical_psi_by_month,
    drift.ks_distance_by_month,
    drift.psi_by_segment,
    drift.psi_decile_buckets,
    drift.psi_month_over_month,
    evaluation.model_quality_by_contract,
    evaluation.roc_auc_by_run,
]

TRAINING_COMPARISON_QUERIES = [
    *[query for query in REFERENCE_SQL if query.__module__ == drift.__name__],
    datasets.publish_training_versions,
    preparation.unseen_categories_by_month,
    streams.stream_new_categories,
    streams.stream_weekly_psi,
    uploads.psi_by_upload,
    workflows.consume_prod_workflow,
    workflows.detect_drift_job,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_typical_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_edge_case_tables(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths(spark, awkward_dir, as_if_huge, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", TRAINING_COMPARISON_QUERIES)
def test_empty_training_set(spark, untrained_dir, query):
    assert_matches_sql(query(spark, untrained_dir), untrained_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [query for query in REFERENCE_SQL if query not in QUERIES_REQUIRING_TRAINING_ROWS],
)
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", QUERIES_REQUIRING_TRAINING_ROWS)
def test_queries_requiring_training_rows_raise_on_empty_tables(spark, empty_dir, query):
    with pytest.raises(NoNumbersError, match="totalcharges"):
        query(spark, empty_dir)
