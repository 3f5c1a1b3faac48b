"""DuckDB reference queries for the model evaluation reports."""

from modelkeel.plans.shared_sql import PSI_TERM, weighted_metrics_sql

_LABELLED_PREDICTIONS = (
    "(FROM scored_rows WHERE churn IN ('Yes', 'No') AND prediction IN ('Yes', 'No'))"
)
_VALID_PROBABILITIES = """(
    SELECT *, date_trunc('month', scored_at)::DATE AS score_month, least(9, floor(10 * probability))::INT AS bucket
    FROM scored_rows WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""
_OUTCOMES = f"(SELECT *, (churn = 'Yes')::INT AS outcome FROM {_VALID_PROBABILITIES} WHERE churn IN ('Yes', 'No'))"


def _roc_auc_sql(group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, sum(outcome)::BIGINT AS n_yes, count(*) - n_yes AS n_no,
           (sum(outcome * mid_rank) - n_yes * (n_yes + 1) / 2) / nullif(n_yes * n_no, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
                    + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank FROM {_OUTCOMES})
    GROUP BY {group_cols}"""


WEIGHTED_METRICS_BY_RUN = weighted_metrics_sql("run_id")
ROC_AUC_BY_RUN = _roc_auc_sql("run_id")
AUC_BY_MONTH = _roc_auc_sql("run_id, score_month")

CONFUSION_MATRIX_BY_RUN = """
WITH cells AS (
    SELECT run_id, actual, predicted,
           count(*) FILTER (if(churn IN ('Yes', 'No'), churn, 'Unknown') = actual
                            AND if(prediction IN ('Yes', 'No'), prediction, 'Unknown') = predicted) AS n_rows
    FROM (SELECT *, unnest(['Yes', 'No', 'Unknown']) AS predicted
          FROM (SELECT *, unnest(['Yes', 'No', 'Unknown']) AS actual FROM scored_rows))
    GROUP BY ALL
)
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY run_id, actual), 0) AS share_of_actual FROM cells"""

THRESHOLD_SWEEP_BY_RUN = f"""
SELECT run_id, threshold_pct, count(*) FILTER (probability > threshold_pct / 100) AS n_flagged,
       count(*) FILTER (probability > threshold_pct / 100 AND outcome = 1) AS n_true_yes,
       coalesce(n_true_yes / nullif(n_flagged, 0), 0) AS yes_precision,
       coalesce(n_true_yes / nullif(sum(outcome), 0), 0) AS yes_recall,
       coalesce(2 * n_true_yes / nullif(n_flagged + sum(outcome), 0), 0) AS yes_f1
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {_OUTCOMES}) GROUP BY run_id, threshold_pct"""

CALIBRATION_BY_RUN = f"""
SELECT run_id, bucket, count(*) AS n_rows, avg(probability) AS mean_probability, avg(outcome) AS churn_rate,
       avg((probability - outcome) ** 2) AS brier_score
FROM {_OUTCOMES} GROUP BY ALL"""

SCORE_DRIFT_BY_MONTH = f"""
WITH shares AS (
    SELECT run_id, score_month, band, count(*) AS n_rows, avg(probability) AS mean, avg((bucket = band)::INT) AS q
    FROM (SELECT *, unnest(range(10)) AS band FROM {_VALID_PROBABILITIES}) GROUP BY ALL
)
SELECT run_id, score_month, n_rows, min(mean) AS mean_probability, base_month, sum({PSI_TERM}) AS psi
FROM (SELECT *, first(score_month) OVER months AS base_month, first(q) OVER months AS p
      FROM shares WINDOW months AS (PARTITION BY run_id, band ORDER BY score_month))
GROUP BY ALL"""

MODEL_QUALITY_BY_CONTRACT = f"""
WITH states AS (
    SELECT customerid, observed_at, first(contract ORDER BY record_id DESC) AS contract
    FROM prod_data WHERE observed_at IS NOT NULL GROUP BY ALL
)
SELECT run_id, contract, count(*) AS n_rows, count(*) FILTER (churn = 'Yes') AS n_yes,
       count(*) FILTER (prediction = 'Yes') AS n_predicted_yes, avg((churn = prediction)::INT) AS accuracy
FROM {_LABELLED_PREDICTIONS} scored ASOF LEFT JOIN states ON scored.customerid = states.customerid AND scored_at >= observed_at
GROUP BY ALL"""

COMPARISON_WITH_CHAMPION = f"""
WITH kept AS (
    SELECT run_id, customerid, first(churn = prediction ORDER BY scored_at DESC, prediction DESC, churn DESC) AS correct
    FROM {_LABELLED_PREDICTIONS} GROUP BY ALL
), champion AS (
    FROM kept WHERE run_id = (SELECT run_id FROM {_LABELLED_PREDICTIONS} GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
)
SELECT kept.run_id, champion.run_id AS champion_run_id, count(*) AS n_shared,
       count(*) FILTER (champion.correct AND kept.correct) AS both_right,
       count(*) FILTER (champion.correct AND NOT kept.correct) AS only_champion,
       count(*) FILTER (NOT champion.correct AND kept.correct) AS only_challenger,
       count(*) FILTER (NOT champion.correct AND NOT kept.correct) AS both_wrong
FROM kept JOIN champion ON kept.customerid = champion.customerid AND kept.run_id != champion.run_id GROUP BY ALL"""

TOP_CHURN_RISKS = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, customerid))::INT AS risk_rank,
       customerid, probability, scored_at
FROM (FROM {_VALID_PROBABILITIES} WHERE customerid != ''
      QUALIFY row_number() OVER (PARTITION BY run_id, customerid ORDER BY scored_at DESC, probability DESC) = 1)
QUALIFY risk_rank <= 100"""
