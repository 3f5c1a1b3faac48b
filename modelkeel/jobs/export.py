"""Export a model as a plain Spark ML pipeline that any Spark application can load without this library."""

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from modelkeel.errors import ExportMismatchError, PublishError
from modelkeel.functions.numbers import to_double_sql
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.features import Preparation
from modelkeel.operators.model import Classifier
from modelkeel.operators.vocabulary import encoded
from modelkeel.sources.files import Folder
from modelkeel.sources.workspace import materialize

PREDICTION_TOLERANCE = 1e-9

_OUTPUT_COLUMNS = ["probability", "prediction"]


def export_model(
    tracker: Tracker,
    run_id: str,
    destination_uri: str,
    validation_df: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Export a run's model to a new directory, reload it, and verify prediction parity on the raw ``validation_df``.

    ``PipelineModel.load(destination_uri).transform(raw_df)`` adds ``prediction`` and ``probability``, a vector whose
    second element is the positive class probability. ``signature.json`` contains the input and output schemas and is
    written last, so an export without it is incomplete or failed validation.

    Return one row per ``group_cols`` group with ``n_rows``, the export's mean, min and max probability, and
    ``max_gap``, the largest absolute difference from the original model.
    """
    spark = tracker.spark
    folder = Folder(tracker.spark, destination_uri)
    if folder.has("."):
        raise PublishError(f"{folder.uri} exists already")
    model = Classifier.load(spark, tracker.model_folder(run_id))
    rare_df = model.preparation.vocabulary.rare
    rare_uri = f"{folder.uri}/rare-categories"
    _as_pipeline(spark, model, rare_uri).save(folder.uri)
    if rare_df is not None:
        rare_df.write.parquet(rare_uri)

    features = model.preparation.spec.features
    expected_df = model.score(validation_df).select(
        *group_cols, *features, col("probability").alias("expected")
    )
    scored_df = PipelineModel.load(folder.uri).transform(expected_df)
    probability = vector_to_array("probability")[1].alias("exported")
    agg_exprs = [
        "count(*) AS n_rows",
        "avg(exported) AS mean_probability",
        "min(exported) AS min_probability",
        "max(exported) AS max_probability",
        "max(abs(exported - expected)) AS max_gap",
    ]
    report_df = materialize(
        scored_df.select(*group_cols, "expected", probability)
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )
    if mismatch := report_df.where(col("max_gap") > PREDICTION_TOLERANCE).first():
        raise ExportMismatchError(
            f"the export at {folder.uri} differs from its model by {mismatch.max_gap}"
        )

    signature = {
        "input": model.signature["input"].jsonValue(),
        "output": scored_df.select(_OUTPUT_COLUMNS).schema.jsonValue(),
    }
    folder.create("signature.json", json.dumps(signature).encode())
    tracker.log_params(run_id, {"export_uri": folder.uri})
    return report_df


def _as_pipeline(
    spark: SparkSession, model: Classifier, rare_uri: str
) -> PipelineModel:
    preparation = model.preparation
    spec = model.preparation.spec
    weights = _py2java(
        spark.sparkContext,
        Vectors.dense([model.coefficients[name] for name in preparation.order]),
    )
    # PySpark has no constructor for building a model from existing coefficients, so call the JVM one.
    constructor = getattr(
        spark._jvm, "org.apache.spark.ml.classification.LogisticRegressionModel"
    )
    lr_model = LogisticRegressionModel(
        constructor("LogisticRegression", weights, float(model.intercept))
    )
    return PipelineModel(
        [
            SQLTransformer(statement=_preparation_sql(preparation, rare_uri)),
            VectorAssembler(
                inputCols=[encoded(name) for name in preparation.order],
                outputCol="features",
            ),
            lr_model.setPredictionCol("predicted_class"),
            IndexToString(
                inputCol="predicted_class",
                outputCol="prediction",
                labels=[spec.negative, spec.positive],
            ),
        ]
    )


def _preparation_sql(preparation: Preparation, rare_uri: str) -> str:
    """Express ``Preparation.transform`` as one SQL statement, joining any rare categories from their lookup table."""
    vocabulary = preparation.vocabulary
    columns = ["raw.*"]
    joins = []
    for i, (name, common_keys) in enumerate(vocabulary.common.items()):
        key_expr = vocabulary.key_sql(name)
        index_json = _json_literal(
            {key: index for index, key in enumerate(common_keys)}
        )
        index_exprs = [f"from_json({index_json}, 'map<string, int>')[{key_expr}]"]
        if vocabulary.sizes[name] > len(common_keys):
            subquery = f"(SELECT category_key, category_index FROM parquet.`{rare_uri}` WHERE feature = '{name}')"
            joins.append(
                f"LEFT JOIN {subquery} AS rare_{i} ON rare_{i}.category_key = {key_expr}"
            )
            index_exprs.append(f"rare_{i}.category_index")
        columns.append(
            f"double(coalesce({', '.join(index_exprs)}, {vocabulary.sizes[name]})) AS `{encoded(name)}`"
        )
    for name, fill_value in preparation.fills.items():
        moments = preparation.moments[name]
        value_expr = to_double_sql(preparation.spec.schema[name])
        scaled_expr = f"(coalesce({value_expr}, {fill_value}D) - ({moments.mean}D)) / {moments.deviation}D"
        columns.append(
            f"{scaled_expr if moments.deviation else '0D'} AS `{encoded(name)}`"
        )
    return f"SELECT {', '.join(columns)} FROM __THIS__ AS raw {' '.join(joins)}"


def _json_literal(value: object) -> str:
    """Serialize a value as JSON in a raw SQL string literal.

    Escapes single quotes and anything Spark could interpret as a variable or the ``__THIS__`` table placeholder.
    """
    escapes = {ord(character): f"\\u{ord(character):04x}" for character in "'$_"}
    return f"r'{json.dumps(value).translate(escapes)}'"
