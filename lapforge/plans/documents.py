"""The whole build: every section for every driver, written as JSON documents.

Output layout under the target folder:

* ``drivers/`` - one JSON object per driver: name, career totals, titles and
  title years, wins by starting slot (JSON object keys are text), per-season lists (season summary,
  round-range split, overtaking place, running title points), and the races:
  the timeline, the comebacks and the grand slams.  A document grows with its
  driver's career only.
* ``league/<section>/`` - sections stored once: lap leaders per season, slam
  leaders and totals, cross-era profiles and axis shares, overtaking tables,
  final standings and the date the data runs to.

Shared intermediates (matched results, parsed qualifying, per-season lap
facts, lead laps, slam flags, final standings) are written once to a run
folder under the shared checkpoint folder and read by every section.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapforge.functions.sql import RES_CTE
from lapforge.operators import championship as ch
from lapforge.operators import laps, profiles, qualifying, results, seasons, slams
from lapforge.sources.sinks import write_json
from lapforge.sources.storage import materialize, remove_run_folder, run_folder
from lapforge.sources.tables import RacingTables, load_tables


def _nest(df: DataFrame, order: list[str], name: str, key: str = "driverId") -> DataFrame:
    """Per ``key``, the rows of ``df`` as an ordered array of structs named ``name``."""
    cols = [c for c in df.columns if c != key]
    ordered = order + [c for c in cols if c not in order]
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*ordered))).alias(name))


def driver_documents(t: RacingTables, work: str, parallel: int = 4) -> dict[str, DataFrame]:
    """All sections of the build as DataFrames.

    The intermediates that several sections share are written once as tables
    in ``work`` (a run folder under the shared checkpoint folder): their lineage is cut,
    so each section's plan stays small, and a lost executor costs a re-read of
    those files rather than a recomputation from the raw tables.
    """
    shared = {
        "results": results.enriched(t.results, t.races, t.status_codes, t.constructors),
        "qualifying": qualifying.qualifying_times(t.qualifying, t.races),
        "lap_facts": laps.season_lap_facts(laps.flagged_laps(t.lap_times, t.pit_stops, t.races)),
        "lead_laps": laps.lead_laps(t.lap_times, t.races),
        "finals": ch.final_standings(t.driver_standings, t.races),
    }
    shared["slam_flags"] = slams.grand_slam_flags(shared["results"], t.lap_times, t.races)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = dict(pool.map(lambda kv: (kv[0], materialize(kv[1], f"{work}/{kv[0]}")), shared.items()))
    res, times, facts = written["results"], written["qualifying"], written["lap_facts"]
    lead, finals, flags = written["lead_laps"], written["finals"], written["slam_flags"]
    led = laps.laps_led(lead)
    fastest = qualifying.fastest_teammate(times)
    gaps = qualifying.weekend_gaps(fastest)
    season = results.season_results(res, with_poles=True)
    summary = seasons.season_summary(
        season,
        qualifying.teammate_h2h(times, t.drivers, with_summary=True),
        results.sprint_points(t.sprint_results, t.races),
        facts,
        laps.season_lead_totals(led),
        qualifying.season_quali_gap(gaps),
    )
    split = seasons.season_split(res, t.sprint_results, t.races, lead)
    pool = laps.overtake_pool_of(facts, t.results, t.races)
    fight = ch.title_fight(ch.counted_points(t.results, t.sprint_results, t.races), ch.calendar_rounds(t.races))
    prof = profiles.driver_profiles(res, finals, t.drivers)
    grid_wins = results.wins_by_grid(res).groupBy("driverId").agg(
        F.map_from_entries(
            F.transform(
                F.sort_array(F.collect_list(F.struct("grid", "wins"))),
                lambda e: F.struct(e["grid"].cast("string").alias("grid"), e["wins"].alias("wins")),
            )
        ).alias("wins_by_grid")
    )
    names = results.driver_names(t.drivers)
    career = results.career_totals(res, t.sprint_results, t.races, led)
    names = names.join(career.select("driverId"), "driverId", "full")
    career = career.select("driverId", F.struct(*[c for c in career.columns if c != "driverId"]).alias("career"))
    docs = (
        names.join(career, "driverId", "left")
        .join(ch.title_counts(finals, t.drivers), "driverId", "left")
        .join(ch.champion_years(finals).withColumnRenamed("years", "title_years"), "driverId", "left")
        .join(grid_wins, "driverId", "left")
        .join(_nest(summary, ["year"], "seasons"), "driverId", "left")
        .join(_nest(results.race_timeline(res), ["year", "round", "resultId"], "timeline"), "driverId", "left")
        .join(_nest(results.comebacks(res), ["rank"], "comebacks"), "driverId", "left")
        .join(_nest(slams.driver_slams(flags), ["date", "resultId"], "grand_slams"), "driverId", "left")
        .join(_nest(split, ["year", "label"], "split"), "driverId", "left")
        .join(_nest(laps.overtake_rank(pool), ["year"], "overtake_places"), "driverId", "left")
        .join(_nest(fight, ["year", "round"], "title_fight"), "driverId", "left")
        .join(prof.select("driverId", F.struct(*[c for c in prof.columns if c != "driverId"]).alias("profile")), "driverId", "left")
    )
    sections = {
        "drivers": docs,
        "league/excluded_slams": slams.excluded_slams(flags),
        "league/lap_leaders_by_season": laps.lap_leaders_by_season(led, results.scored_seasons(res), t.drivers),
        "league/slam_leaders": slams.slam_leaders(flags, res, t.results, t.drivers),
        "league/slam_totals": slams.slam_totals(flags),
        "league/driver_profiles": prof,
        "league/profile_axis_shares": profiles.profile_axis_shares(prof),
        "league/overtakes_by_volume": laps.overtakes_by_volume(pool, t.drivers),
        "league/overtakes_by_ratio": laps.overtakes_by_ratio(pool, t.drivers),
        "league/final_standings": finals,
        "league/data_through": results.data_through(res),
    }
    return sections


def build_driver_documents(t: RacingTables, out_dir: str, parallel_writes: int = 4) -> dict[str, tuple[str, StructType]]:
    """Compute every section and write each to ``out_dir/<section>``; returns each path and schema.

    The sections, independent of each other once the shared intermediates are
    written, are written by ``parallel_writes`` concurrent jobs so that small
    sections do not leave the cluster idle.  The work folder of the shared
    intermediates is removed once every section is written.
    """
    work = run_folder(t.spark, "driver_documents_work")
    sections = driver_documents(t, work, parallel_writes)

    def write(item: tuple[str, DataFrame]) -> tuple[str, tuple[str, StructType]]:
        name, df = item
        path = f"{out_dir}/{name}"
        write_json(df, path)
        return name, (path, df.schema)

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = dict(pool.map(write, sections.items()))
    remove_run_folder(t.spark, work)
    return written


def build_driver_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build into a fresh folder and return the per-driver documents written."""
    written = build_driver_documents(load_tables(spark, data_dir), run_folder(spark, "driver_documents"))
    path, schema = written["drivers"]
    return spark.read.schema(schema).json(path)


def section_sizes(documents: DataFrame) -> DataFrame:
    """The number of entries of each section per document with a timeline, so that a missing or cut section shows."""
    sections = {
        "seasons": "seasons", "timeline": "timeline", "comebacks": "comebacks", "wins_by_grid": "wins_by_grid",
        "title_years": "champion_years", "grand_slams": "grand_slams",
    }
    sizes = [F.coalesce(F.size(c), F.lit(0)).cast("long").alias(name) for c, name in sections.items()]
    return documents.filter("size(timeline) > 0").select("driverId", *sizes)


def driver_document_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the driver documents, read them back and count the entries of each section."""
    return section_sizes(build_driver_documents_job(spark, data_dir))


DRIVER_DOCUMENT_SECTIONS_SQL = f"""
WITH {RES_CTE},
titles AS (SELECT driverId, len(years) AS n FROM ({ch.CHAMPION_YEARS_SQL})),
slams AS (SELECT driverId, COUNT(*) AS n FROM ({slams.DRIVER_SLAMS_SQL}) GROUP BY driverId)
SELECT driverId, COUNT(DISTINCT year) FILTER (year >= 2015) AS seasons, COUNT(*) AS timeline,
       least(COUNT(*) FILTER (grid > 0 AND classified), 8) AS comebacks,
       COUNT(DISTINCT grid) FILTER (grid > 0 AND fin = 1) AS wins_by_grid,
       coalesce(MAX(titles.n), 0) AS champion_years, coalesce(MAX(slams.n), 0) AS grand_slams
FROM res LEFT JOIN titles USING (driverId) LEFT JOIN slams USING (driverId) GROUP BY driverId
"""
