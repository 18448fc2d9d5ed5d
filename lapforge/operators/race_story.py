"""How races unfolded: gaps to the leader, spells in the lead, and places won by stopping earlier or later than a rival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import repeats_previous
from lapforge.sources.storage import partitions_for, spread

# A rival's stop counts as an answer up to so many laps later.
ANSWER_LAPS = 5


def lead_stints(lap_times: DataFrame) -> DataFrame:
    """Per spell in the lead of a race: driver, first and last lap, and the number of lead laps.

    A spell ends when the driver is seen in another place or another driver
    leads a lap; missing lap rows alone do not end it.  Laps are moved once, by
    race; a race's laps are few however many races there are.  Copies change no
    greatest lap, so only those of lead laps are removed.
    """
    laps = spread(lap_times.select("raceId", "driverId", "lap", "position"), partitions_for(lap_times), "raceId")
    earlier = Window.partitionBy("raceId", "driverId").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    leads = laps.select(
        "*",
        F.max(F.when(F.col("position") == 1, F.col("lap"))).over(earlier).alias("led_before"),
        F.max(F.when(F.col("position") != 1, F.col("lap"))).over(earlier).alias("followed_before"),
    ).filter("position = 1").distinct()
    anyone = Window.partitionBy("raceId").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    leads = leads.withColumn("anyone_before", F.max("lap").over(anyone))
    begins = F.expr("led_before IS NULL OR coalesce(followed_before > led_before, false) OR anyone_before > led_before")
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap")
    return (
        leads.withColumn("spell", F.sum(begins.cast("int")).over(so_far))
        .groupBy("raceId", "driverId", "spell")
        .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"))
        .drop("spell")
    )


LEAD_STINTS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
lead_laps AS (SELECT *, lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS led_before FROM l WHERE position = 1),
broken AS (
  SELECT DISTINCT s.raceId, s.driverId, s.lap
  FROM lead_laps s JOIN l o ON o.raceId = s.raceId AND o.lap > s.led_before AND o.lap < s.lap
  WHERE (o.driverId = s.driverId AND o.position <> 1) OR (o.driverId <> s.driverId AND o.position = 1)
),
numbered AS (
  SELECT s.*, SUM(CASE WHEN s.led_before IS NULL OR b.lap IS NOT NULL THEN 1 ELSE 0 END)
    OVER (PARTITION BY s.raceId, s.driverId ORDER BY s.lap) AS spell
  FROM lead_laps s LEFT JOIN broken b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap
)
SELECT raceId, driverId, MIN(lap) AS first_lap, MAX(lap) AS last_lap, COUNT(*) AS laps
FROM numbered GROUP BY raceId, driverId, spell
"""


def pit_undercuts(pit_stops: DataFrame, lap_times: DataFrame, within: int = ANSWER_LAPS) -> DataFrame:
    """Per pair of neighbours on track who stopped within ``within`` laps of each other: who gained the place, if anyone.

    The rivals of a stop are looked up by their place on the lap before it, so
    no race's cars are paired with one another.
    """
    stops = pit_stops.select("raceId", "driverId", "lap").distinct()
    laps = lap_times.select("raceId", "driverId", "lap", "position").distinct()

    def place_of(role: str, lap: str, place: str) -> DataFrame:
        return laps.select("raceId", F.col("driverId").alias(role), F.col("lap").alias(lap), F.col("position").alias(place))

    first = stops.select("raceId", F.col("driverId").alias("early_driver"), F.col("lap").alias("early_lap"), (F.col("lap") - 1).alias("before"))
    first = first.join(place_of("early_driver", "before", "early_place"), ["raceId", "early_driver", "before"])
    first = first.withColumn("late_place", F.explode(F.array(F.col("early_place") - 1, F.col("early_place") + 1)))
    rivals = first.join(place_of("late_driver", "before", "late_place"), ["raceId", "before", "late_place"]).filter("late_driver != early_driver")
    answers = stops.select("raceId", F.col("driverId").alias("late_driver"), F.col("lap").alias("late_lap"))
    duel = ["raceId", "early_driver", "late_driver", "early_lap", "early_place", "late_place"]
    answered = (
        rivals.join(answers, ["raceId", "late_driver"])
        .filter(F.col("late_lap").between(F.col("early_lap"), F.col("early_lap") + within))
        .groupBy(*duel).agg(F.min("late_lap").alias("late_lap")).filter("late_lap > early_lap")
        .withColumn("after", F.col("late_lap") + 1)
    )
    seen = answered.join(place_of("early_driver", "after", "early_after"), ["raceId", "early_driver", "after"])
    seen = seen.join(place_of("late_driver", "after", "late_after"), ["raceId", "late_driver", "after"])
    gained = F.expr("""CASE WHEN early_place > late_place AND early_after < late_after THEN early_driver
                            WHEN late_place > early_place AND late_after < early_after THEN late_driver END""")
    return seen.select("raceId", "early_driver", "late_driver", "early_lap", "late_lap", gained.alias("gained_by"))


PIT_UNDERCUTS_SQL = f"""
WITH s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
duels AS (
  SELECT e.raceId, e.driverId AS early_driver, e.lap AS early_lap, r.driverId AS late_driver, p.position AS ep, r.position AS lp,
    (SELECT MIN(n.lap) FROM s n WHERE n.raceId = e.raceId AND n.driverId = r.driverId AND n.lap > e.lap) AS late_lap
  FROM s e
  JOIN l p ON p.raceId = e.raceId AND p.driverId = e.driverId AND p.lap = e.lap - 1
  JOIN l r ON r.raceId = e.raceId AND r.lap = e.lap - 1 AND abs(r.position - p.position) = 1 AND r.driverId <> e.driverId
  WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.raceId = e.raceId AND o.driverId = r.driverId AND o.lap = e.lap)
)
SELECT d.raceId, early_driver, late_driver, early_lap, late_lap,
  CASE WHEN (ep - lp) * (a.position - b.position) >= 0 THEN NULL WHEN ep > lp THEN early_driver ELSE late_driver END AS gained_by
FROM duels d
JOIN l a ON a.raceId = d.raceId AND a.driverId = early_driver AND a.lap = late_lap + 1
JOIN l b ON b.raceId = d.raceId AND b.driverId = late_driver AND b.lap = late_lap + 1
WHERE late_lap <= early_lap + {ANSWER_LAPS}
"""


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Per lap row: the car's time since the start and its gap to the leader on that lap, null once one of its laps is missing.

    Of several cars in first place the one with the least known time leads.
    """
    laps = spread(lap_times.select("raceId", "driverId", "lap", "position", "milliseconds"), partitions_for(lap_times), "raceId")
    by_car, order = Window.partitionBy("raceId", "driverId"), ["lap", "position", "milliseconds"]
    laps = laps.withColumn("_copy", repeats_previous(by_car.orderBy(*order), *order)).filter("NOT _copy")
    so_far = by_car.orderBy("lap")
    whole = F.count(F.lit(1)).over(so_far) == F.col("lap")
    laps = laps.withColumn("elapsed_ms", F.when(whole, F.sum("milliseconds").over(so_far)))
    leader = F.min(F.when(F.col("position") == 1, F.col("elapsed_ms"))).over(Window.partitionBy("raceId", "lap"))
    return laps.select("raceId", "driverId", "lap", "position", "elapsed_ms", (F.col("elapsed_ms") - leader).alias("gap_ms"))


RACE_TRACE_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
e AS (
  SELECT *, CASE WHEN COUNT(*) OVER w = lap THEN CAST(SUM(milliseconds) OVER w AS BIGINT) END AS elapsed_ms
  FROM l WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
),
leaders AS (SELECT raceId, lap, MIN(elapsed_ms) AS lead_ms FROM e WHERE position = 1 GROUP BY raceId, lap)
SELECT raceId, driverId, lap, position, elapsed_ms, elapsed_ms - lead_ms AS gap_ms FROM e LEFT JOIN leaders USING (raceId, lap)
"""
