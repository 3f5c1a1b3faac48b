"""Model evaluation metrics computed from predictions and labels.

Inputs need the boolean columns ``actual`` and ``predicted``, or ``actual`` and a score. Each metric starts with a
map-side partial aggregation, so skew (such as one model having a third of all rows) adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lit, posexplode, when

from modelkeel.functions.stability import psi
from modelkeel.operators.ordering import first_row_per_group, top_n_per_group
from modelkeel.operators.prepare import is_positive, clamped_mean, ensure_row_weights
from modelkeel.operators.skew import (
    RANGE_ID_COL,
    assign_range_ids,
    partition_into_ranges,
)
from modelkeel.spec import CHURN, ROW_WEIGHT_COL, DatasetSpec

# Maps each logged metric key to its column in the output of `quality`.
QUALITY_METRICS = {
    "accuracy": "accuracy",
    "f1_score": "f1_score",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
}
QUALITY_COLUMNS = [
    "n_rows",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "f1_score",
]
UNKNOWN = "Unknown"

_PROBABILITY_BINS = 10
_PROBABILITY_BIN_SQL = (
    f"int(least({_PROBABILITY_BINS - 1}, floor({_PROBABILITY_BINS} * probability)))"
)


def filter_valid_labels(df: DataFrame, spec: DatasetSpec = CHURN) -> DataFrame:
    """Keep rows with a valid label and add the boolean column ``actual``."""
    return df.where(col(spec.label).isin(spec.positive, spec.negative)).withColumn(
        "actual", is_positive(spec)
    )


def filter_valid_predictions(df: DataFrame, spec: DatasetSpec = CHURN) -> DataFrame:
    """Keep rows with a valid label and ``prediction``, and add the boolean columns ``actual`` and ``predicted``."""
    prediction = col("prediction")
    valid_df = filter_valid_labels(df, spec).where(
        prediction.isin(spec.positive, spec.negative)
    )
    return valid_df.withColumn("predicted", prediction == spec.positive)


def filter_valid_probabilities(df: DataFrame) -> DataFrame:
    return df.where("probability BETWEEN 0 AND 1")


def quality(
    df: DataFrame, keys: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy and class-weighted precision, recall and F1 per group.

    Undefined per-class ratios count as 0. ``also`` adds aggregates to the same pass. Supports streaming DataFrames.
    """
    filters = {
        "n_rows": "true",
        "n_yes": "actual",
        "n_predicted_yes": "predicted",
        "n_true_yes": "actual AND predicted",
    }
    counts = [
        expr(f"coalesce(sum(if({cond}, {ROW_WEIGHT_COL}, 0)), 0) AS {name}")
        for name, cond in filters.items()
    ]

    def average_over_classes(metric_template: str) -> Column:
        terms = (
            f"n_{label} * coalesce({metric_template.format(label)}, 0)"
            for label in ("yes", "no")
        )
        return expr(f"try_divide({' + '.join(terms)}, n_rows)")

    return (
        ensure_row_weights(df)
        .groupBy(*keys)
        .agg(*counts, *also)
        .selectExpr(
            "*",
            "n_rows - n_yes AS n_no",
            "n_rows - n_predicted_yes AS n_predicted_no",
            "n_rows - n_yes - n_predicted_yes + n_true_yes AS n_true_no",
        )
        .withColumn("accuracy", expr("try_divide(n_true_yes + n_true_no, n_rows)"))
        .withColumns(
            {
                "weighted_precision": average_over_classes(
                    "try_divide(n_true_{0}, n_predicted_{0})"
                ),
                # Weighted recall equals accuracy because each class's support cancels its recall denominator.
                "weighted_recall": col("accuracy"),
                "f1_score": average_over_classes(
                    "try_divide(2 * n_true_{0}, n_predicted_{0} + n_{0})"
                ),
            }
        )
        .drop("n_no", "n_predicted_no", "n_true_no")
    )


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], spec: DatasetSpec = CHURN
) -> DataFrame:
    """Compute a 3x3 confusion matrix per group, mapping invalid labels and predictions to the Unknown class."""
    classes = [spec.positive, spec.negative, UNKNOWN]

    def encode_class(column: str) -> Column:
        return (
            when(col(column) == spec.positive, 0)
            .when(col(column) == spec.negative, 1)
            .otherwise(2)
        )

    counts_sql = ", ".join(f"count_if(cell = {cell})" for cell in range(9))
    return (
        df.withColumn("cell", 3 * encode_class(spec.label) + encode_class("prediction"))
        .groupBy(*keys)
        .agg(expr(f"array({counts_sql}) AS cells"))
        .select(
            "*",
            lit(classes).alias("classes"),
            posexplode("cells").alias("cell", "n_rows"),
        )
        .withColumn("row_start", expr("cell - cell % 3"))
        .selectExpr(
            *keys,
            "classes[cell DIV 3] AS actual",
            "classes[cell % 3] AS predicted",
            "n_rows",
            "try_divide(n_rows, cells[row_start] + cells[row_start + 1] + cells[row_start + 2]) AS share_of_actual",
        )
    )


def count_outcomes(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per group, ``actual`` and ``log_odds``, with the row count in ``ROW_WEIGHT_COL``."""
    return scored_df.groupBy(*keys, "actual", "log_odds").agg(
        F.count("*").alias(ROW_WEIGHT_COL)
    )


def roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, n_partitions: int | None = None
) -> DataFrame:
    """Compute ``n_yes``, ``n_no`` and the exact ROC AUC per group. The AUC is null if a class is absent.

    The AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as half.
    Pairs are counted using cumulative sums, first within balanced score ranges and then across ranges.

    ``n_partitions`` sets the number of tasks regardless of the session config. Rows are then shuffled without partial
    aggregation, so very frequent scores must be pre-aggregated into ``ROW_WEIGHT_COL`` to avoid skew.
    """

    def count_concordant_pairs(
        counts_df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        negatives_below = F.sum("n_no").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        ) - col("n_no")
        agg_exprs = [
            "sum(n_yes) AS n_yes",
            "sum(n_no) AS n_no",
            "sum(wins + double(n_yes) * no_below) AS wins",
        ]
        return (
            counts_df.withColumn("no_below", negatives_below)
            .groupBy(*group_cols)
            .agg(*map(expr, agg_exprs))
        )

    order_cols = [*keys, score_col]
    per_score_df = (
        ensure_row_weights(
            df.repartitionByRange(n_partitions, *order_cols) if n_partitions else df
        )
        .groupBy(*order_cols)
        .agg(
            expr(f"sum(if(actual, {ROW_WEIGHT_COL}, 0)) AS n_yes"),
            expr(f"sum(if(actual, 0, {ROW_WEIGHT_COL})) AS n_no"),
        )
        .withColumn("wins", expr("double(n_yes) * n_no / 2"))
    )
    if n_partitions:
        ranged_df = assign_range_ids(per_score_df, order_cols).repartition(
            n_partitions, RANGE_ID_COL, *keys
        )
    else:
        ranged_df = partition_into_ranges(per_score_df, order_cols)
    totals_df = count_concordant_pairs(
        count_concordant_pairs(ranged_df, [RANGE_ID_COL, *keys], score_col),
        keys,
        RANGE_ID_COL,
    )
    return totals_df.selectExpr(
        *keys, "n_yes", "n_no", "try_divide(wins, double(n_yes) * n_no) AS roc_auc"
    )


def threshold_sweep(
    df: DataFrame, keys: Sequence[str], threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute positive-class metrics per group and ``threshold_pct``, flagging probabilities above the threshold."""
    structs_sql = ", ".join(
        f"""named_struct('threshold_pct', {percent},
                         'n_flagged', count_if(probability > {percent}D / 100),
                         'n_true_yes', count_if(actual AND probability > {percent}D / 100))"""
        for percent in threshold_pcts
    )
    return (
        df.groupBy(*keys)
        .agg(expr("count_if(actual) AS n_yes"), expr(f"array({structs_sql}) AS levels"))
        .selectExpr(*keys, "n_yes", "inline(levels)")
        .selectExpr(
            "* EXCEPT (n_yes)",
            "coalesce(try_divide(n_true_yes, n_flagged), 0) AS yes_precision",
            "coalesce(try_divide(n_true_yes, n_yes), 0) AS yes_recall",
            "coalesce(try_divide(2 * n_true_yes, n_flagged + n_yes), 0) AS yes_f1",
        )
    )


def calibration(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare mean predicted probability with the observed positive ``rate`` in ten equal-width bins per group."""
    return df.groupBy(*keys, expr(_PROBABILITY_BIN_SQL).alias("bucket")).agg(
        F.count("*").alias("n_rows"),
        clamped_mean("probability").alias("mean_probability"),
        expr("avg(int(actual)) AS rate"),
        expr(
            "avg((probability - int(actual)) * (probability - int(actual))) AS brier_score"
        ),
    )


def probability_drift(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Compute the ``psi`` of predicted probabilities per group and period, relative to the group's first period."""
    counts_sql = ", ".join(f"count_if(band = {i})" for i in range(_PROBABILITY_BINS))
    window = Window.partitionBy(*keys).orderBy(period_col)
    return (
        df.withColumn("band", expr(_PROBABILITY_BIN_SQL))
        .groupBy(*keys, period_col)
        .agg(
            F.count("*").alias("n_rows"),
            clamped_mean("probability").alias("mean_probability"),
            expr(f"array({counts_sql}) AS counts"),
        )
        .withColumns(
            {
                "base_period": first(period_col).over(window),
                "base_counts": first("counts").over(window),
            }
        )
        .withColumn("psi", psi(col("base_counts"), col("counts")))
        .drop("counts", "base_counts")
    )


def compare_with_most_used(
    df: DataFrame, model_col: str, entity_col: str, time_col: str
) -> DataFrame:
    """Compare each model with the ``champion`` (the model with the most rows) on the entities both have scored.

    Uses each model's latest prediction per entity, preferring positive predictions when timestamps tie.
    """
    most_used = df.groupBy(model_col).count().orderBy(desc("count"), model_col).first()
    champion = lit(most_used[model_col] if most_used else None).cast(
        df.schema[model_col].dataType
    )
    order_cols = [desc(time_col), desc("predicted"), desc("actual")]

    def evaluate_latest(condition: Column, output_col: str) -> DataFrame:
        latest_df = first_row_per_group(
            df.where(condition).dropna(subset=entity_col),
            [model_col, entity_col],
            order_cols,
        )
        return latest_df.selectExpr(
            model_col, entity_col, f"actual = predicted AS {output_col}"
        )

    agg_exprs = [
        "count(*) AS n_shared",
        "count_if(champion_right AND is_right) AS both_right",
        "count_if(champion_right AND NOT is_right) AS only_champion",
        "count_if(NOT champion_right AND is_right) AS only_challenger",
        "count_if(NOT champion_right AND NOT is_right) AS both_wrong",
    ]
    return (
        evaluate_latest(col(model_col) != champion, "is_right")
        .join(
            evaluate_latest(col(model_col) == champion, "champion_right").drop(
                model_col
            ),
            entity_col,
        )
        .groupBy(model_col)
        .agg(champion.alias("champion"), *map(expr, agg_exprs))
    )


def rank_top_risks(
    df: DataFrame, model_col: str, entity_col: str, time_col: str, count: int
) -> DataFrame:
    """Return each model's top ``count`` entities by latest probability, ranked in ``risk_rank``."""
    valid_df = df.where(col(entity_col) != "").select(
        model_col, entity_col, "probability", time_col
    )
    latest_df = first_row_per_group(
        valid_df, [model_col, entity_col], [desc(time_col), desc("probability")]
    )
    return top_n_per_group(
        latest_df, [model_col], [desc("probability"), entity_col], count, "risk_rank"
    )
