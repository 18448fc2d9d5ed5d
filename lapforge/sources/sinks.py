"""Writing results out: JSON folders with null fields kept."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row into ``path``, keeping null fields.

    The write replaces the folder's contents as a whole (overwrite mode): a
    rerun never leaves rows of an earlier run behind.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
