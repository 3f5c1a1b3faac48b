"""Model promotion gate: promote a retrained model only if it outperforms the serving model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelkeel.errors import NoLabelledRowsError
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.evaluation import roc_auc, filter_valid_labels
from modelkeel.operators.model import Classifier
from modelkeel.operators.prepare import is_labelled
from modelkeel.operators.tracking import TRAINING_EXPERIMENT
from modelkeel.session import map_concurrently
from modelkeel.sources.files import VersionedDocument
from modelkeel.sources.tables import BATCH_COL
from modelkeel.sources.workspace import create_local_df
from modelkeel.spec import CHURN, DatasetSpec

SERVING, CANDIDATE = "serving", "candidate"

_REPORT_SCHEMA = "model_role string, run_id string, n_trained bigint, n_tested bigint, roc_auc double, in_service boolean"


class ModelPromotionGate:
    """Controls which of a tracker's models is the serving model.

    Each decision is committed as a single new file in the final step, so an interruption leaves the serving model
    unchanged.
    """

    def __init__(self, tracker: Tracker):
        self._tracker = tracker
        self._decisions = VersionedDocument(tracker.spark, f"{tracker.uri}/service")

    def has_serving_model(self) -> bool:
        return self._decisions.latest() >= 0

    def serving_run(self) -> str:
        return self._decisions.read()["in_service"]

    def serving_model(self) -> Classifier:
        return self._load(self.serving_run())

    def appoint(self, run_id: str) -> None:
        """Promote a run's model to serving without evaluating it."""
        self._load(run_id)
        self._decisions.write({"in_service": run_id})

    def challenge(self, run_id: str, test_df: DataFrame) -> DataFrame:
        """Evaluate the serving model and the run's model on ``test_df``, log both ROC AUCs and persist the decision.

        The candidate is promoted only if its AUC is strictly higher. Return one row per ``model_role``.
        """
        run_ids = [self.serving_run(), run_id]
        results = map_concurrently(
            self._tracker.spark, lambda run: self._test(run, test_df), run_ids
        )
        serving_auc, candidate_auc = (auc for *_, auc in results)
        should_promote = (
            None not in (serving_auc, candidate_auc) and candidate_auc > serving_auc
        )
        report_rows = [
            (SERVING, run_ids[0], *results[0], not should_promote),
            (CANDIDATE, run_ids[1], *results[1], should_promote),
        ]
        comparison = {
            role: {"run_id": run, "roc_auc": auc}
            for role, run, _, _, auc, _ in report_rows
        }
        self._decisions.write(
            {"in_service": run_id if should_promote else run_ids[0], **comparison}
        )
        return create_local_df(self._tracker.spark, report_rows, _REPORT_SCHEMA)

    def _test(self, run_id: str, test_df: DataFrame) -> tuple[int, int, float | None]:
        model = self._load(run_id)
        metrics = roc_auc(
            model.score(filter_valid_labels(test_df, model.preparation.spec)),
            [],
            "log_odds",
        ).first()
        if metrics.roc_auc is not None:
            self._tracker.log_metrics(run_id, {"roc_auc": metrics.roc_auc})
        return (
            model.preparation.n_rows,
            (metrics.n_yes or 0) + (metrics.n_no or 0),
            metrics.roc_auc,
        )

    def _load(self, run_id: str) -> Classifier:
        return Classifier.load(self._tracker.spark, self._tracker.model_folder(run_id))


def run_champion_challenger(
    tracker: Tracker,
    training_df: DataFrame,
    production_df: DataFrame,
    spec: DatasetSpec = CHURN,
) -> DataFrame:
    """Train a serving model on ``training_df`` and compare it with a candidate on the latest labelled batch.

    The candidate is trained on ``training_df`` plus all earlier batches. ``test_month`` identifies the holdout batch.
    """
    test_month = production_df.where(is_labelled(spec)).agg(F.max(BATCH_COL)).first()[0]
    if test_month is None:
        raise NoLabelledRowsError("no batch has a labelled row to test on")

    def train(df: DataFrame) -> str:
        with tracker.run(TRAINING_EXPERIMENT) as run_id:
            Classifier.train(df, spec).save(tracker.spark, tracker.model_folder(run_id))
        return run_id

    history_df = training_df.select(spec.required).union(
        production_df.where(col(BATCH_COL) < test_month).select(spec.required)
    )
    serving_run_id, candidate_run_id = map_concurrently(
        tracker.spark, train, [training_df, history_df]
    )
    gate = ModelPromotionGate(tracker)
    gate.appoint(serving_run_id)
    report_df = gate.challenge(
        candidate_run_id, production_df.where(col(BATCH_COL) == test_month)
    )
    return report_df.withColumn("test_month", lit(test_month))
