"""Taking in the public CSV export: typed stored tables, a report of their columns, and a log of what a new export changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, path_exists, run_folder
from lapforge.sources.tables import SCHEMAS, RacingTables, load_tables


def store_tables(t: RacingTables, folder: str) -> None:
    """Write every racing table of ``t`` as ``<folder>/<name>.parquet``, from where any job reads it; a rerun replaces them."""
    for name in SCHEMAS:
        t.table(name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _column_facts(name: str, kind: str) -> Column:
    """What a column holds: filled cells, and the characters of a text or the total of a number column."""
    column = F.col(f"`{name}`")
    none = F.lit(None)
    characters = F.coalesce(F.sum(F.char_length(column)), F.lit(0)) if kind == "string" else none
    total = F.coalesce(F.sum(column), F.lit(0)) if kind in ("int", "bigint", "double") else none
    return F.struct(
        F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(column).alias("filled"),
        characters.cast("long").alias("characters"), total.cast("double").alias("total"),
    )


def column_report(t: RacingTables) -> DataFrame:
    """Per table and column: rows, filled cells, characters of text columns and totals of number columns; one pass per table."""
    reports = []
    for name, columns in SCHEMAS.items():
        facts = t.table(name).agg(F.array(*[_column_facts(*c) for c in columns]).alias("facts"))
        reports.append(facts.select(F.lit(name).alias("table_name"), F.inline("facts")))
    return reduce(DataFrame.unionAll, reports)


def import_export(spark: SparkSession, export_dir: str, folder: str) -> DataFrame:
    """Load the CSV export in ``export_dir`` into typed tables under ``folder`` and report what they hold."""
    store_tables(load_tables(spark, export_dir, fmt="csv"), folder)
    return column_report(load_tables(spark, folder))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two versions of a table: ``key``, ``change`` (added, removed, changed) and the ``fields`` that do.

    ``key`` names each row once; two nulls are equal.  Added and removed rows have no fields.
    """
    a, b = old.select(F.struct("*").alias("old")), new.select(F.struct("*").alias("new"))
    both = a.join(b, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    differ = [F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in sorted(old.columns)]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    fields = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array_compact(F.array(*differ)))
    rows = both.select(
        F.coalesce(f"new.{key}", f"old.{key}").alias(key), change.alias("change"),
        F.coalesce(fields, F.array().cast("array<string>")).alias("fields"),
    )
    return rows.filter("change != 'changed' OR size(fields) > 0")


def refresh_table(new: DataFrame, path: str, key: str) -> DataFrame:
    """Bring the stored table at ``path`` up to date with ``new`` and return the log of changes.

    The log is written before the table is replaced.  If nothing differs, the
    table is left alone and the log is empty; so applying an export again is harmless.
    """
    spark = new.sparkSession
    old = spark.read.parquet(path) if path_exists(spark, path) else new.limit(0)
    log = materialize(table_changes(old, new, key), run_folder(spark, "table-changes"))
    if not log.isEmpty():
        new.write.mode("overwrite").parquet(path)
    return log
