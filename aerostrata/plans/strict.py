"""Strict mode: fail a job on invalid input instead of quarantining it."""

from uuid import uuid4

from pyspark.sql import DataFrame

# Maximum number of invalid rows, and columns per row, to include in the error message.
_QUOTED_ROWS, _QUOTED_COLUMNS = 10, 3


class BadInputError(RuntimeError):
    """Raised on invalid input in strict mode. The table at ``path`` contains all invalid rows."""

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def fail_on_invalid_rows(invalid_df: DataFrame, message: str, output_dir: str) -> None:
    """If there are invalid rows, write them to a new table in ``output_dir`` and raise."""
    if invalid_df.isEmpty():
        return
    path = f"{output_dir}/{uuid4().hex}"
    invalid_df.write.parquet(path)
    saved_df = invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(path)
    sample_rows = saved_df.orderBy(saved_df.columns).take(_QUOTED_ROWS)
    preview = "; ".join(
        " ".join(map(str, row[:_QUOTED_COLUMNS])) for row in sample_rows
    )
    raise BadInputError(
        f"{message}: {preview}. All {saved_df.count()} are listed in {path}", path
    )
