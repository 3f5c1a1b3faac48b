"""Schema and column roles of a labelled dataset."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from modelkeel.errors import MissingColumnsError

# Optional column holding each row's frequency weight in drift scores and quality metrics.
ROW_WEIGHT_COL = "row_copies"

# Zero-based index of a row's slice. Training sets are assembled from a few slices, such as batches or folds.
SLICE_COL = "slice_no"


@dataclass(frozen=True)
class DatasetSpec:
    """Describes a dataset with an ID column, features and a binary string label.

    Every feature that is not listed in ``numeric`` is categorical. ``flags`` are categorical features stored
    as 1 or 0. Rows with a null or 0 in any ``nonzero`` column are excluded from training.
    ``label_is_feature`` includes the label in the features; it exists to measure the impact of target leakage.
    """

    schema: StructType
    id_column: str
    label: str
    numeric: tuple[str, ...]
    flags: tuple[str, ...] = ()
    nonzero: tuple[str, ...] = ()
    positive: str = "Yes"
    negative: str = "No"
    label_is_feature: bool = False

    @property
    def required(self) -> list[str]:
        """The feature and label column names, in schema order."""
        return [name for name in self.schema.names if name != self.id_column]

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.required
            if name != self.label or self.label_is_feature
        ]

    @property
    def categorical(self) -> list[str]:
        return [name for name in self.features if name not in self.numeric]

    def schema_of(self, columns: Iterable[str]) -> StructType:
        return StructType([self.schema[name] for name in columns])

    def input_schema(self, columns: Iterable[str]) -> StructType:
        """Like ``schema_of``, but widen integers to doubles so that numeric input values are read as is."""
        widened_types = {IntegerType(): DoubleType()}
        fields = self.schema_of(columns)
        return StructType(
            [
                StructField(
                    field.name, widened_types.get(field.dataType, field.dataType)
                )
                for field in fields
            ]
        )

    def to_document(self) -> dict:
        """Return the spec as a JSON-serializable dict."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_document(cls, document: dict) -> "DatasetSpec":
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in document.items()
        }
        return cls(**{**kwargs, "schema": StructType.fromJson(document["schema"])})


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset: str = "input"
) -> DataFrame:
    """Return ``df`` if it has all of ``columns``; otherwise raise ``MissingColumnsError`` listing those missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(missing, dataset)
    return df


# The customer columns of a telecom provider, in file order. ``totalcharges`` is a string because
# the field is blank until a customer's first bill.
CHURN = DatasetSpec(
    schema=StructType(
        [
            StructField("customerid", StringType()),
            StructField("gender", StringType()),
            StructField("seniorcitizen", IntegerType()),
            StructField("partner", StringType()),
            StructField("dependents", StringType()),
            StructField("tenure", IntegerType()),
            StructField("phoneservice", StringType()),
            StructField("multiplelines", StringType()),
            StructField("internetservice", StringType()),
            StructField("onlinesecurity", StringType()),
            StructField("onlinebackup", StringType()),
            StructField("deviceprotection", StringType()),
            StructField("techsupport", StringType()),
            StructField("streamingtv", StringType()),
            StructField("streamingmovies", StringType()),
            StructField("contract", StringType()),
            StructField("paperlessbilling", StringType()),
            StructField("paymentmethod", StringType()),
            StructField("monthlycharges", DoubleType()),
            StructField("totalcharges", StringType()),
            StructField("churn", StringType()),
        ]
    ),
    id_column="customerid",
    label="churn",
    numeric=("tenure", "monthlycharges", "totalcharges"),
    flags=("seniorcitizen",),
    nonzero=("tenure",),
)

# Feature and label column names as they appear in the provider's CSV headers.
CHURN_HEADER = (
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)
