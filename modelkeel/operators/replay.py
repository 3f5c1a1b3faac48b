"""Replay recorded drift checks against the uploads that were current when their inputs were logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from modelkeel.functions.stability import psi
from modelkeel.operators.histograms import compute_min_max, densify_bucket_counts, tally
from modelkeel.operators.joins import as_of_join, salted_join
from modelkeel.operators.ordering import first_row_per_group
from modelkeel.operators.prepare import with_feature_names, cast_to_double
from modelkeel.operators.uploads import extract_values_by_file
from modelkeel.session import run_concurrently
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec

_SIDE_PREFIXES = {"baseline": "base", "production": "prod"}
_FILE_PAIR_KEYS = ["base_file_id", "prod_file_id"]


def replay_drift_checks(
    inputs: DataFrame, files: DataFrame, lines: DataFrame, spec: DatasetSpec = CHURN
) -> tuple[DataFrame, DataFrame]:
    """Return the PSI per run and feature, and the runs that cannot be replayed with the first applicable ``reason``.

    Each upload is parsed once and each pair of uploads is scored once, regardless of how many runs compared them.
    """
    parsed = cast_to_double(
        extract_values_by_file(lines, spec.numeric, spec.features), spec.numeric
    )
    values, uploads = run_concurrently(
        lines.sparkSession,
        lambda: materialize(parsed, "uploaded-numbers"),
        lambda: _resolve_run_uploads(inputs, files),
    )
    ranges = materialize(
        compute_min_max(values, spec.numeric, ["file_id"]).drop("n_rows"),
        "upload-spans",
    )
    checks = materialize(
        _build_replay_checks(
            salted_join(uploads, ranges, ["file_id"], spread_by=["run_id"])
        ),
        "drift-checks",
    )
    replayable = checks.where("reason IS NULL").drop("reason")
    scores = _score_file_pairs(
        replayable.select(_FILE_PAIR_KEYS).distinct(), values, ranges, spec
    )
    replayed = salted_join(
        replayable, scores, _FILE_PAIR_KEYS, "inner", spread_by=["run_id"]
    )
    return (
        replayed.select(
            "run_id", "feature", *_FILE_PAIR_KEYS, "base_rows", "prod_rows", "psi"
        ),
        checks.dropna(subset="reason"),
    )


def _resolve_run_uploads(inputs: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each run's latest baseline and production inputs to the ``file_id`` at their URI as of ``logged_at``."""
    logged = inputs.where(col("input_context").isin(*_SIDE_PREFIXES)).dropna(
        subset="dataset_uri"
    )
    latest = first_row_per_group(
        logged, ["run_id", "input_context"], [desc("logged_at"), desc("dataset_uri")]
    )
    uploads = files.selectExpr("file_uri AS dataset_uri", "uploaded_at", "file_id")
    return materialize(
        as_of_join(
            latest, uploads, "dataset_uri", "logged_at", "uploaded_at", "file_id"
        ),
        "run-uploads",
    )


def _build_replay_checks(uploads: DataFrame) -> DataFrame:
    file_id_exprs, reason_clauses = [], []
    for context, prefix in _SIDE_PREFIXES.items():
        context_filter = f"input_context = '{context}'"
        file_id_exprs.append(
            expr(f"max(if({context_filter}, file_id, NULL)) AS {prefix}_file_id")
        )
        reason_clauses += [
            f"WHEN NOT bool_or({context_filter}) THEN 'no_{context}_input'",
            f"WHEN NOT bool_or({context_filter} AND file_id IS NOT NULL) THEN '{context}_not_uploaded'",
            f"WHEN NOT bool_or({context_filter} AND lows IS NOT NULL) THEN '{context}_header_unusable'",
        ]
    return uploads.groupBy("run_id").agg(
        *file_id_exprs, expr(f"CASE {' '.join(reason_clauses)} END AS reason")
    )


def _score_file_pairs(
    pairs: DataFrame, values: DataFrame, ranges: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Compute PSI for each pair of baseline and production files.

    Each file is bucketed once per baseline it is compared with, and each baseline once using its own value ranges.
    """
    keys = ["base_file_id", "file_id"]
    baseline_to_file = pairs.selectExpr(
        "base_file_id", "explode(array(base_file_id, prod_file_id)) AS file_id"
    ).distinct()
    base_ranges = baseline_to_file.join(
        ranges.withColumnRenamed("file_id", "base_file_id"), "base_file_id"
    )
    values_with_ranges = salted_join(
        values, base_ranges, ["file_id"], "inner", spread_by=spec.numeric
    )
    histograms = materialize(
        densify_bucket_counts(tally(values_with_ranges, spec.numeric, keys), keys),
        "histograms",
    )
    base_histograms = histograms.where("file_id = base_file_id").selectExpr(
        "base_file_id", "feature_no", "n_rows AS base_rows", "counts AS base_counts"
    )
    return (
        histograms.join(base_histograms, ["base_file_id", "feature_no"])
        .withColumn("psi", psi(col("base_counts"), col("counts")))
        .selectExpr(
            "base_file_id",
            "file_id AS prod_file_id",
            "feature_no",
            "base_rows",
            "n_rows AS prod_rows",
            "psi",
        )
        .transform(with_feature_names, spec.numeric)
    )
