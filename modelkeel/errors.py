"""Exceptions that jobs raise on invalid input."""

from collections.abc import Iterable


class ModelkeelError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class MissingColumnsError(ModelkeelError):
    """A dataset is missing required columns. The message lists all of them."""

    def __init__(self, columns: Iterable[str], dataset: str = "input"):
        self.columns = list(columns)
        super().__init__(f"{dataset} lacks required columns: {', '.join(self.columns)}")


class MalformedFileError(ModelkeelError):
    """A CSV file contains a record that cannot be parsed without losing or shifting values."""

    def __init__(self, file: str, excerpt: str, n_fields: int):
        super().__init__(
            f"{file} holds a record that is not {n_fields} well-quoted fields: {excerpt!r}"
        )


class UnsafeCastError(ModelkeelError):
    """A value being written cannot be safely cast to its column's declared type."""


class MissingBatchError(ModelkeelError, ValueError):
    """Incoming rows have no batch identifier."""


class NoNumbersError(ModelkeelError):
    """Numeric columns contain no valid values, so mean imputation is not possible."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"no usable number in columns: {', '.join(self.columns)}")


class NoTrainingRowsError(ModelkeelError):
    """No training rows remain after cleaning."""


class NoLabelledRowsError(ModelkeelError):
    """No labelled rows are available for model evaluation."""


class ExportMismatchError(ModelkeelError):
    """An exported model's predictions differ from the original model's."""


class SingleClassError(ModelkeelError):
    """A dataset that must contain both classes contains at most one."""


class MissingMetricError(ModelkeelError):
    """A metric required for a decision was never logged for the run."""


class PublishError(ModelkeelError):
    """A new version was rejected. The current version is unchanged."""


class NotFoundError(ModelkeelError):
    """The requested dataset, version or model does not exist."""


class NoSharedFolderError(ModelkeelError):
    """The session runs on a cluster, but no directory shared by all nodes is configured."""
