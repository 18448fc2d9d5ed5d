"""Load report: rows, exact copies and unresolved references of every racing table.

The report reads each table by column name with declared types and changes
nothing.  Exact copies are counted with one grouped aggregate per table
(rows minus distinct rows); references are checked with left joins of the
distinct rows against the dimension keys, weighted by copy counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.operators import agreement
from lapforge.sources.storage import job_folder, materialize, run_folder
from lapforge.sources.tables import FIXED_SIZE_TABLES, SCHEMAS, TABLE_NAMES, RacingTables, load_tables

# Reference columns and the dimension table each must resolve to.
REFERENCES = {
    "raceId": "races",
    "driverId": "drivers",
    "constructorId": "constructors",
    "statusId": "status_codes",
}
DIMENSIONS = ("races", "drivers", "constructors", "status_codes")


def table_report(tables: RacingTables, name: str) -> DataFrame:
    """One row for table ``name``: rows, repeated_rows and orphan_rows."""
    df = tables.table(name)
    cols = [c for c, _ in SCHEMAS[name]]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    orphan = F.lit(False)
    if name not in DIMENSIONS:
        for ref, dim in REFERENCES.items():
            if ref not in cols:
                continue
            keys = tables.table(dim).select(F.col(ref).alias(f"_k_{ref}")).distinct().withColumn(f"_hit_{ref}", F.lit(True))
            if dim in FIXED_SIZE_TABLES:
                keys = F.broadcast(keys)
            grouped = grouped.join(keys, grouped[ref] == keys[f"_k_{ref}"], "left")
            orphan = orphan | F.col(f"_hit_{ref}").isNull()
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_copies")).otherwise(0)), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def racing_tables_report(tables: RacingTables) -> DataFrame:
    """The load report, one row per racing table, for already opened tables."""
    return reduce(DataFrame.unionByName, [table_report(tables, n) for n in TABLE_NAMES])


def load_racing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load report for the ten tables under ``data_dir``.

    The typed tables opened here are kept for the session (see
    ``load_tables``), so later jobs over the same folder reuse them.
    """
    return racing_tables_report(load_tables(spark, data_dir))


def _report_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        cols = [c for c, _ in SCHEMAS[name]]
        checks = []
        if name not in DIMENSIONS:
            for ref, dim in REFERENCES.items():
                if ref in cols:
                    checks.append(f"{ref} IS NULL OR {ref} NOT IN (SELECT {ref} FROM {dim} WHERE {ref} IS NOT NULL)")
        orphan = " OR ".join(f"({c})" for c in checks) if checks else "false"
        parts.append(
            f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows, "
            f"CAST(COUNT(*) FILTER (WHERE {orphan}) AS BIGINT) AS orphan_rows FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_RACING_TABLES_SQL = _report_sql()


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source tables with one another, store what differs with both values, and count it by check and year."""
    t = load_tables(spark, data_dir)
    compared = agreement.source_comparisons(t.results, t.races, t.lap_times, t.qualifying, t.driver_standings)
    compared = materialize(compared, run_folder(spark, "source-comparisons"))
    differences = job_folder(spark, "source-differences", data_dir)
    compared.filter("differs").drop("differs").write.mode("overwrite").parquet(differences)
    return agreement.source_agreement(compared)
