"""Reading the ten racing tables with declared types.

Each table is read by column name and cast to the declared type, so extra
columns and a different column order in the files do not matter.  Parquet is
the default storage; delimited text (the public results database ships CSV
with ``\\N`` for null) is read as strings first and converted with
``try_cast`` so that a malformed value becomes null instead of failing a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lapforge.sources.storage import path_exists

# Declared column types per table, in the order the public results database lists them.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "races": [
        ("raceId", "bigint"), ("year", "int"), ("round", "int"), ("name", "string"),
        ("date", "date"), ("time", "string"), ("url", "string"),
    ],
    "drivers": [
        ("driverId", "bigint"), ("driverRef", "string"), ("number", "int"), ("code", "string"),
        ("forename", "string"), ("surname", "string"), ("dob", "date"), ("nationality", "string"),
        ("url", "string"),
    ],
    "constructors": [
        ("constructorId", "bigint"), ("constructorRef", "string"), ("name", "string"),
        ("nationality", "string"), ("url", "string"),
    ],
    "status_codes": [("statusId", "bigint"), ("status", "string")],
    "results": [
        ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"), ("constructorId", "bigint"),
        ("number", "int"), ("grid", "int"), ("position", "int"), ("positionText", "string"),
        ("positionOrder", "int"), ("points", "double"), ("laps", "int"), ("time", "string"),
        ("milliseconds", "bigint"), ("fastestLap", "int"), ("rank", "int"), ("fastestLapTime", "string"),
        ("fastestLapSpeed", "string"), ("statusId", "bigint"),
    ],
    "sprint_results": [
        ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"), ("constructorId", "bigint"),
        ("number", "int"), ("grid", "int"), ("position", "int"), ("positionText", "string"),
        ("positionOrder", "int"), ("points", "double"), ("laps", "int"), ("time", "string"),
        ("milliseconds", "bigint"), ("fastestLap", "int"), ("fastestLapTime", "string"), ("statusId", "bigint"),
    ],
    "qualifying": [
        ("qualifyId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"), ("constructorId", "bigint"),
        ("number", "int"), ("position", "int"), ("q1", "string"), ("q2", "string"), ("q3", "string"),
    ],
    "lap_times": [
        ("raceId", "bigint"), ("driverId", "bigint"), ("lap", "int"), ("position", "int"),
        ("time", "string"), ("milliseconds", "bigint"),
    ],
    "pit_stops": [
        ("raceId", "bigint"), ("driverId", "bigint"), ("stop", "int"), ("lap", "int"),
        ("time", "string"), ("duration", "string"), ("milliseconds", "bigint"),
    ],
    "driver_standings": [
        ("driverStandingsId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"), ("points", "double"),
        ("position", "int"), ("positionText", "string"), ("wins", "int"),
    ],
}

TABLE_NAMES = tuple(SCHEMAS)

# Spark types of the type names used in the declared schemas.
SPARK_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "array<int>": ArrayType(IntegerType()),
    "array<boolean>": ArrayType(BooleanType()),
    "array<string>": ArrayType(StringType()),
}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A StructType from (name, type name) pairs; usable without a running session."""
    return StructType([StructField(c, SPARK_TYPES[t], True) for c, t in columns])


def table_schema(name: str) -> StructType:
    """The declared schema of racing table ``name``."""
    return struct_of(SCHEMAS[name])

# Tables whose size is fixed whatever the data volume; only these are broadcast unconditionally.
FIXED_SIZE_TABLES = ("constructors", "status_codes")

# The null token of the delimited-text export; "NA" stays text.
CSV_NULL_TOKEN = "\\N"

# Tables that the public export stores under another name.
EXPORT_NAMES = {"status_codes": "status"}


def _typed(df: DataFrame, name: str, text_input: bool) -> DataFrame:
    missing = [c for c, _ in SCHEMAS[name] if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    cast = "TRY_CAST" if text_input else "CAST"
    return df.selectExpr(*[f"{cast}(`{c}` AS {t}) AS `{c}`" for c, t in SCHEMAS[name]])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file, or a folder of them, as text columns; ``\\N`` and empty cells are null, quoted or not.

    Quoted text may hold line breaks.  A file with such text can only be read by
    one task, so files are first searched for it: for a line with an odd number
    of quote marks.  Files without it, as those of laps, are read in parts.
    """
    marks = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).filter(marks % 2 == 1).isEmpty()
    rows = (
        spark.read.option("header", True)
        .option("multiLine", broken)
        .option("escape", '"')
        .option("nullValue", CSV_NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one racing table from ``root`` by column name with declared types.

    ``fmt`` is "parquet" (``<root>/<name>.parquet``, a file or a folder of
    parts) or "csv" (``<root>/<name>.csv`` with a header row; quotes inside
    quoted text are doubled).  The public export names the status codes ``status``.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown racing table {name!r}")
    if fmt == "parquet":
        return _typed(spark.read.parquet(f"{root}/{name}.parquet"), name, text_input=False)
    if fmt == "csv":
        path = f"{root}/{name}.csv"
        if name in EXPORT_NAMES and not path_exists(spark, path):
            path = f"{root}/{EXPORT_NAMES[name]}.csv"
        return _typed(read_export(spark, path), name, text_input=True)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class RacingTables:
    """Lazily read, typed racing tables under one root folder.

    Attribute access (``tables.results``) builds the scan once per instance;
    nothing is read until an action runs.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> RacingTables:
    """The typed tables under ``root``, with their files listed anew, so that a job sees files added since the last one."""
    return RacingTables(spark, root, fmt)


def fixed(df: DataFrame) -> DataFrame:
    """Broadcast hint for a dimension of fixed size (teams, status codes)."""
    return F.broadcast(df)
