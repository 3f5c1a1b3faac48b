"""Keep a tabular classifier up to date with drift detection, dataset maintenance, training and run tracking."""

from modelkeel.spec import CHURN, DatasetSpec

__all__ = ["CHURN", "DatasetSpec"]
