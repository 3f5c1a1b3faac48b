"""Object store URI parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

_URI_PATTERN = r"^[A-Za-z0-9]++://([^/?#]++)/++([^?#]++)"


def parse_bucket_and_key(uri: Column) -> tuple[Column, Column]:
    """Extract the bucket and key from ``scheme://bucket/key``. Both are null if any component is missing.

    The query string, fragment and the key's leading slashes are stripped. Nothing is URL-decoded or case-folded.
    """
    is_valid = uri.rlike(_URI_PATTERN)
    return when(is_valid, regexp_extract(uri, _URI_PATTERN, 1)), when(
        is_valid, regexp_extract(uri, _URI_PATTERN, 2)
    )
