"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions, so it stays inside
whole-stage codegen; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A finishing place is a classified result only when its text is all ASCII digits.
DIGITS_ONLY = r"^[0-9]+\z"

# Qualifying lap text: optional minutes, seconds, a dot and a fraction read as thousandths.
LAP_TIME_PATTERN = r"^(?:([0-9]+):)?([0-9]+)\.([0-9]+)\z"

# Leading and trailing white space, stripped before parsing lap times and names.
EDGE_SPACE = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    """A Column from a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def round_half_even_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """Round the exact quotient ``num / den`` of two integers half to even.

    Works in integer arithmetic (floor quotient and remainder), so ties are
    detected exactly and never depend on the binary value of a double.  A null
    or zero denominator gives null.  Arguments are SQL expressions (a column
    name is one) or Columns; SQL text is turned into one expression with a
    single call, which keeps plan building cheap.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_round_sql(num, den, places))
    scale = 10**places
    n = col_of(num).cast("long") * F.lit(scale)
    d = F.when(col_of(den) != 0, col_of(den).cast("long"))
    sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    n = n * sign
    d = F.abs(d)
    r = F.pmod(n, d)
    q = F.call_function("div", n - r, d)
    twice = r * 2
    bump = F.when((twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1)), 1).otherwise(0)
    return (q + bump).cast("double") / F.lit(float(scale))


def _round_sql(num: str, den: str, places: int) -> str:
    scale = 10**places
    d0 = f"CAST(({den}) AS BIGINT)"
    n = f"(CAST(({num}) AS BIGINT) * {scale} * IF({d0} < 0, -1, 1))"
    d = f"ABS(NULLIF({d0}, 0))"
    r = f"PMOD({n}, {d})"
    q = f"(({n} - {r}) DIV {d})"
    bump = f"IF(2 * {r} > {d} OR (2 * {r} = {d} AND PMOD({q}, 2) = 1), 1, 0)"
    return f"CAST({q} + {bump} AS DOUBLE) / {float(scale)}"


def digits_only(text: str | Column) -> Column:
    """True when the text is one or more ASCII digits; never null."""
    return F.coalesce(col_of(text).rlike(DIGITS_ONLY), F.lit(False))


def finishing_place(position_text: str | Column) -> Column:
    """The finishing place of a classified result, else null."""
    t = col_of(position_text)
    return F.when(digits_only(t), t.try_cast("int"))


def grid_slot(grid: str | Column) -> Column:
    """Starting slot with 0 (pit lane or no start) read as null."""
    return F.nullif(col_of(grid).cast("int"), F.lit(0))


# White-space characters stripped from the edges of lap-time text (those of the regex class \s).
EDGE_CHARS = " \t\n\x0b\f\r"


def lap_time_ms(text: str | Column) -> Column:
    """Parse "[m:]ss.fff" text to whole milliseconds, the fraction read as thousandths.

    "1:23.4" is 83004 ms.  Hours, empty text, codes like "DNF" and null give
    null.  One full-match test and one split per value; the parts are then
    read by position from the end (fraction, seconds, optional minutes).
    """
    t = F.btrim(col_of(text), F.lit(EDGE_CHARS))
    parts = F.split(t, "[:.]")
    n = F.size(parts)
    fraction = F.element_at(parts, -1).try_cast("long")
    seconds = F.element_at(parts, -2).try_cast("long")
    minutes = F.when(n == 3, F.element_at(parts, 1).try_cast("long")).otherwise(F.lit(0).cast("long"))
    total = F.try_add(F.try_add(F.try_multiply(minutes, F.lit(60000)), F.try_multiply(seconds, F.lit(1000))), fraction)
    return F.when(t.rlike(LAP_TIME_PATTERN), total)


def display_name(forename: str | Column = "forename", surname: str | Column = "surname") -> Column:
    """Forename, one space, surname, exactly as stored; null if either is null."""
    return F.concat(col_of(forename), F.lit(" "), col_of(surname))


def last_token(name: str | Column) -> Column:
    """Final white-space separated token of a name, ignoring edge spaces."""
    trimmed = F.regexp_replace(col_of(name), EDGE_SPACE, "")
    return F.element_at(F.split(trimmed, r"\s+"), -1)


def strip_grand_prix(name: str | Column) -> Column:
    """Race name with every " Grand Prix" removed, for compact labels."""
    return F.replace(col_of(name), F.lit(" Grand Prix"), F.lit(""))


def repeats_previous(order: WindowSpec, *columns: str) -> Column:
    """Whether a row equals the one before it in ``order`` in all ``columns``; finds every copy where ``order`` sorts by them."""
    row = F.struct(*columns)
    return F.lag(row).over(order).eqNullSafe(row)
