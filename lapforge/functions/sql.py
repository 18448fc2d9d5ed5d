"""Text building blocks for the DuckDB reference queries kept beside each operator.

The reference queries restate each result independently of the Spark code, so
that tests can compare the two.  They share the same exact rounding rule.
"""

from __future__ import annotations


def sql_round_ratio(num: str, den: str, places: int) -> str:
    """DuckDB text rounding the exact quotient of two integers half to even (null for a zero divisor)."""
    s = 10**places
    d0 = f"CAST({den} AS HUGEINT)"
    n = f"(CAST({num} AS HUGEINT) * {s} * (CASE WHEN {d0} < 0 THEN -1 ELSE 1 END))"
    d = f"abs(NULLIF({d0}, 0))"
    r = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {r}) // {d})"
    bump = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND ((({q} % 2) + 2) % 2) = 1) THEN 1 ELSE 0 END)"
    return f"(CAST(({q} + {bump}) AS DOUBLE) / {float(s)})"


def sql_digits(col: str) -> str:
    """DuckDB text: the column is one or more ASCII digits (never null)."""
    return f"coalesce(regexp_full_match({col}, '[0-9]+'), false)"


def sql_fin(col: str) -> str:
    """DuckDB text: the finishing place when the text is all digits, else null."""
    return f"(CASE WHEN {sql_digits(col)} THEN TRY_CAST({col} AS INTEGER) END)"


def sql_lap_ms(col: str) -> str:
    """DuckDB text: "[m:]ss.fff" lap time in milliseconds, the fraction read as thousandths."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pat = "^(?:([0-9]+):)?([0-9]+)\\.([0-9]+)$"
    mins = f"regexp_extract({t}, '{pat}', 1)"
    secs = f"TRY_CAST(regexp_extract({t}, '{pat}', 2) AS BIGINT)"
    frac = f"TRY_CAST(regexp_extract({t}, '{pat}', 3) AS BIGINT)"
    m = f"(CASE WHEN {mins} = '' THEN 0 ELSE TRY_CAST({mins} AS BIGINT) END)"
    return f"(CASE WHEN regexp_matches({t}, '{pat}') THEN {m} * 60000 + {secs} * 1000 + {frac} END)"


# Results rows matched to a race, a status code and a team, with the classification columns.
RES_CTE = f"""res AS (
  SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.points, r.positionText, r.position,
         r.statusId, r.rank, ra.year, ra.round, ra.date, ra.name AS race, s.status, c.name AS team,
         {sql_digits('r.positionText')} AS classified,
         {sql_fin('r.positionText')} AS fin,
         NULLIF(r.grid, 0) AS grid,
         coalesce(r.rank = 1, false) AS fastest_lap
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN status_codes s ON r.statusId = s.statusId
  JOIN constructors c ON r.constructorId = c.constructorId
)"""


def laps_cte(since: int, name: str = "laps") -> str:
    """Distinct lap rows of races from ``since`` on, tagged with the year."""
    return f"""{name} AS (
  SELECT DISTINCT l.raceId, l.driverId, l.lap, l.position, l.milliseconds, ra.year
  FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
  WHERE ra.year >= {since}
)"""


def names_cte(name: str = "names") -> str:
    """DuckDB CTE: display name per driver."""
    return f"""{name} AS (
  SELECT driverId, forename || ' ' || surname AS driver FROM drivers
)"""
