"""Scalar rules: half-even rounding on exact quotients, lap-time parsing, classification, names."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapforge.functions.expressions import display_name, lap_time_ms, last_token, round_half_even_ratio, strip_grand_prix
from lapforge.operators.results import classify_results


def test_half_even_rounding_on_exact_quotients(spark):
    cases = [(500, 8, 0, 62.0), (100, 16, 1, 6.2), (107, 40, 2, 2.68), (-107, 40, 2, -2.68), (2, 3, 2, 0.67),
             (-1, 2, 0, 0.0), (-3, 2, 0, -2.0), (5, 0, 1, None), (None, 3, 1, None), (15, 2, 0, 8.0), (25, 10, 0, 2.0)]
    df = spark.createDataFrame([c[:3] for c in cases], "a long, b long, k int")
    for k in (0, 1, 2):
        got = {(r.a, r.b): r.v for r in df.filter(F.col("k") == k).select("a", "b", round_half_even_ratio("a", "b", k).alias("v")).collect()}
        for a, b, kk, want in cases:
            if kk == k:
                assert got[(a, b)] == want, (a, b, k)


def test_lap_time_parsing(spark):
    cases = [(" 1:23.456 ", 83456), ("1:23.456", 83456), ("59.123", 59123), ("1:23.4", 83004), ("1:23", None),
             ("1:02:03.456", None), ("", None), (None, None), ("DNF", None), ("DNS", None), ("\t58.738\n", 58738)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.ms for r in df.select(lap_time_ms("t").alias("ms")).collect()]
    assert got == [ms for _, ms in cases]


def test_classification_cases(spark):
    # Made-up rows: digits classify, letters and null do not, grid 0 is a pit-lane start.
    rows = [(1, "1", 1, 3, 1), (2, "R", 22, 4, None), (3, "5", 5, 0, 2), (4, None, None, 1, 1), (5, "-1", None, 2, None)]
    df = spark.createDataFrame(rows, "resultId long, positionText string, position int, grid int, rank int")
    got = {r.resultId: r for r in classify_results(df).collect()}
    assert (got[1].classified, got[1].fin, got[1].grid, got[1].gain, got[1].fastest_lap) == (True, 1, 3, 2, True)
    assert (got[2].classified, got[2].fin, got[2].grid, got[2].gain, got[2].fastest_lap) == (False, None, 4, None, False)
    assert (got[3].classified, got[3].fin, got[3].grid, got[3].gain, got[3].fastest_lap) == (True, 5, None, None, False)
    assert (got[4].classified, got[4].fin, got[4].grid, got[4].fastest_lap) == (False, None, 1, True)
    assert (got[5].classified, got[5].fin) == (False, None)


def test_names_and_labels(spark):
    # Made-up names with particles, edge spaces and a missing part.
    df = spark.createDataFrame(
        [("Ana", "de la Vega"), (" Jo", "Smith "), ("Li", None)], "forename string, surname string"
    )
    got = [(r.d, r.l) for r in df.select(display_name().alias("d"), last_token(display_name()).alias("l")).collect()]
    assert got == [("Ana de la Vega", "Vega"), (" Jo Smith ", "Smith"), (None, None)]
    lab = spark.createDataFrame([("Circuit 3 Grand Prix",), ("Grand Prix of Spa",)], "n string")
    assert [r.x for r in lab.select(strip_grand_prix("n").alias("x")).collect()] == ["Circuit 3", "Grand Prix of Spa"]
