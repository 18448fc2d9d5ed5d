"""Jobs: each reads the racing tables under a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the ten
tables as ``<name>.parquet``.  Most jobs only declare plans, and compute nothing
until the caller runs an action on the result; those that sort laps count them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapforge.operators import championship as ch
from lapforge.operators import comparisons, form, graph, laps, profiles, qualifying, race_story, results, seasons, slams
from lapforge.sources.sinks import write_json
from lapforge.sources.storage import job_folder, partitions_for
from lapforge.sources.tables import RacingTables, load_tables


def _res(t: RacingTables) -> DataFrame:
    return results.enriched(t.results, t.races, t.status_codes, t.constructors)


def _flagged(t: RacingTables) -> DataFrame:
    return laps.flagged_laps(t.lap_times, t.pit_stops, t.races)


def _pool(t: RacingTables, min_starts: int = 10) -> DataFrame:
    return laps.overtake_pool(_flagged(t), t.results, t.races, min_starts)


def _times(t: RacingTables) -> DataFrame:
    return qualifying.qualifying_times(t.qualifying, t.races)


def _gaps(t: RacingTables) -> DataFrame:
    return qualifying.weekend_gaps(qualifying.fastest_teammate(_times(t)))


def _finals(t: RacingTables) -> DataFrame:
    return ch.final_standings(t.driver_standings, t.races)


def _slam_flags(t: RacingTables) -> DataFrame:
    return slams.grand_slam_flags(_res(t), t.lap_times, t.races)


# Preparation


def driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name (forename, space, surname) and its last white-space token for every driver."""
    return results.driver_names(load_tables(spark, data_dir).drivers)


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per results row: classified, finishing place, starting slot (0 as null), gain and fastest-lap flag."""
    return results.classify_results(load_tables(spark, data_dir).results)


def enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched results joined to race, status and team, with the classification columns."""
    t = load_tables(spark, data_dir)
    return results.enrich_results(t.results, t.races, t.status_codes, t.constructors)


def scored_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons from 2015 that have matched results (calendar-only seasons left out)."""
    return results.scored_seasons(_res(load_tables(spark, data_dir)))


def qualifying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying rows of known races with q1-q3 parsed to milliseconds and the best of them."""
    return _times(load_tables(spark, data_dir))


# Results, seasons and careers


def sprint_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint points per season and driver."""
    t = load_tables(spark, data_dir)
    return results.sprint_points(t.sprint_results, t.races)


def season_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver-season from 2015: teams, entries, wins, podiums, retirements, rates, means, net gain, fastest laps, race points."""
    return results.season_results(_res(load_tables(spark, data_dir)))


def race_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched entry with season, round, race, grid, finish, points, status and classification."""
    return results.race_timeline(_res(load_tables(spark, data_dir)))


def comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, the eight classified races with the largest gain from starting slot to finish."""
    return results.comebacks(_res(load_tables(spark, data_dir)))


def wins_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, wins from each non-null starting slot."""
    return results.wins_by_grid(_res(load_tables(spark, data_dir)))


def data_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest race date that has matched results."""
    return results.data_through(_res(load_tables(spark, data_dir)))


def pole_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, starts from grid slot one, classified or not."""
    return results.pole_counts(_res(load_tables(spark, data_dir)))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver career totals over all years, with laps led from 2015 and wins from and off pole."""
    t = load_tables(spark, data_dir)
    led = laps.laps_led(laps.lead_laps(t.lap_times, t.races))
    return results.career_totals(_res(t), t.sprint_results, t.races, led)


def form_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known before the start about the driver and team of every race entry."""
    t = load_tables(spark, data_dir)
    return form.form_guide(t.results, t.sprint_results, t.races)


def career_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and wins by driver, team, race name and decade in every combination, with all subtotals."""
    return results.career_cube(_res(load_tables(spark, data_dir)))


def top_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty drivers with most classified wins over all years."""
    return results.top_winners(_res(load_tables(spark, data_dir)))


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, unclassified entries carrying a position, and net gain under both position columns."""
    return results.classification_audit(_res(load_tables(spark, data_dir)))


def round_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race plus sprint points per season, round and driver."""
    t = load_tables(spark, data_dir)
    return results.round_points(t.results, t.sprint_results, t.races)


def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver-season from 2015, results in rounds 1-12 and 13-24 with sprint points and laps led."""
    t = load_tables(spark, data_dir)
    return seasons.season_split(_res(t), t.sprint_results, t.races, laps.lead_laps(t.lap_times, t.races))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship season table for every driver and season from 2015."""
    return seasons.season_summary_of(load_tables(spark, data_dir))


def write_season_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the season summary as JSON, one object per row with null fields kept, and return the written rows.

    A rerun replaces the contents of ``folder``; without one, the job's own
    folder for ``data_dir`` under the shared checkpoint folder is used.
    """
    summary = season_summary(spark, data_dir)
    folder = folder or job_folder(spark, "season-summary", data_dir)
    write_json(summary, folder)
    return spark.read.schema(summary.schema).json(folder)


# Laps and overtaking


def season_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lap rows of seasons from 2015, tagged with their year."""
    t = load_tables(spark, data_dir)
    return laps.season_laps(t.lap_times, t.races)


def laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season from 2015 and driver, laps completed in first place."""
    t = load_tables(spark, data_dir)
    return laps.laps_led(laps.lead_laps(t.lap_times, t.races))


def lead_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, laps led, the season's lead-lap total and the driver's share of it."""
    t = load_tables(spark, data_dir)
    return laps.lead_share(laps.season_laps(t.lap_times, t.races))


def lap_leaders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored season, the five drivers with most laps led and their share."""
    t = load_tables(spark, data_dir)
    led = laps.laps_led(laps.lead_laps(t.lap_times, t.races))
    return laps.lap_leaders_by_season(led, results.scored_seasons(_res(t)), t.drivers)


def pit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap row from 2015 marked as a pit in-lap or the out-lap after it."""
    return laps.pit_flags(_flagged(load_tables(spark, data_dir)))


def lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lap-to-lap place changes, leaving out in-laps, out-laps and each car's first row."""
    return laps.lap_deltas(_flagged(load_tables(spark, data_dir)))


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, on-track places gained and lost outside pit laps, and their ratio."""
    return laps.position_moves(laps.lap_deltas(_flagged(load_tables(spark, data_dir))))


def lead_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in the lead of every race: driver, first and last lap, and lead laps."""
    return race_story.lead_stints(load_tables(spark, data_dir).lap_times)


def race_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's elapsed time and gap to the leader after every lap."""
    return race_story.race_trace(load_tables(spark, data_dir).lap_times)


def pit_undercuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours on track who stopped within five laps of each other, and who gained the place by it."""
    t = load_tables(spark, data_dir)
    return race_story.pit_undercuts(t.pit_stops, t.lap_times)


def overtake_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, drivers with at least ten starts and a counted move: gains, losses, ratio, mean grid."""
    return _pool(load_tables(spark, data_dir)).select(*laps.POOL_COLUMNS)


def overtake_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, each pool driver's place by places gained and the pool size."""
    return laps.overtake_rank(_pool(load_tables(spark, data_dir)))


def overtakes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the ten pool drivers with most places gained, plus driver 501 wherever placed."""
    t = load_tables(spark, data_dir)
    return laps.overtakes_by_volume(_pool(t), t.drivers)


def overtakes_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the eight pool drivers with the best gained-to-lost ratio."""
    t = load_tables(spark, data_dir)
    return laps.overtakes_by_ratio(_pool(t), t.drivers)


# Qualifying


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying entry paired with each other entry of its team at the same race."""
    return qualifying.teammate_pairs(_times(load_tables(spark, data_dir)))


def teammate_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, qualifying head-to-head against teammates, with teammates' names."""
    t = load_tables(spark, data_dir)
    return qualifying.teammate_h2h(_times(t), t.drivers)


def teammate_h2h_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, driver and teammate, the qualifying head-to-head record of that pairing."""
    return qualifying.teammate_h2h_by_pair(qualifying.teammate_pairs(_times(load_tables(spark, data_dir))))


def qualifying_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, qualifying rows, times first and mean qualifying place."""
    return qualifying.qualifying_summary(_times(load_tables(spark, data_dir)))


def fastest_teammate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver, own session times and those of the quickest timed teammate."""
    return qualifying.fastest_teammate(_times(load_tables(spark, data_dir)))


def weekend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver, the gap to the quickest teammate in the deepest common session, and the best-lap gap."""
    return _gaps(load_tables(spark, data_dir))


def season_quali_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, exact median qualifying gaps to the teammate and the weekends counted."""
    return qualifying.season_quali_gap(_gaps(load_tables(spark, data_dir)))


def approx_season_quali_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season qualifying-gap medians from a mergeable quantile sketch, for very large data."""
    return qualifying.approx_season_quali_gap(_gaps(load_tables(spark, data_dir)))


def deeper_session_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, the share of weekends reaching a later session than the quickest teammate."""
    return qualifying.deeper_session_rate(qualifying.fastest_teammate(_times(load_tables(spark, data_dir))))


def quali_gap_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, how much best-of-weekend qualifying gaps overstate same-session gaps."""
    return qualifying.quali_gap_inflation(qualifying.fastest_teammate(_times(load_tables(spark, data_dir))))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of drivers linked by chains of teammates, with the group's smallest driverId and size."""
    return graph.teammate_components(load_tables(spark, data_dir).results)


# Championships


def final_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's latest standings table, flagged when the calendar continues past it."""
    return _finals(load_tables(spark, data_dir))


def champion_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, the sorted seasons in which the driver topped a final table."""
    return ch.champion_years(_finals(load_tables(spark, data_dir)))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per listed driver, zero for those who never topped a final table."""
    t = load_tables(spark, data_dir)
    return ch.title_counts(_finals(t), t.drivers)


def title_fight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season from 2015, each driver's running points at every calendar round."""
    t = load_tables(spark, data_dir)
    points = ch.counted_points(t.results, t.sprint_results, t.races)
    return ch.title_fight(points, ch.calendar_rounds(t.races))


# Grand slams


def race_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race from 1982 with lap rows, the race length in laps."""
    t = load_tables(spark, data_dir)
    return slams.race_lengths(t.lap_times, t.races)


def led_every_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers who led every lap of a race, from 1982."""
    t = load_tables(spark, data_dir)
    return slams.led_every_lap(t.lap_times, t.races)


def race_fastest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race from 1982, the single fastest lap in the lap table."""
    t = load_tables(spark, data_dir)
    return slams.race_fastest_lap(t.lap_times, t.races)


def grand_slam_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched entry from 1982: won, led every lap, fastest lap, short race and grand slam."""
    return _slam_flags(load_tables(spark, data_dir)).select(*slams.FLAG_COLUMNS)


def driver_slams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grand slam from 1982 with its driver, season, date, race and length."""
    t = load_tables(spark, data_dir)
    return slams.driver_slams(_slam_flags(t))


def excluded_slams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries meeting every grand-slam condition except the minimum race length."""
    t = load_tables(spark, data_dir)
    return slams.excluded_slams(_slam_flags(t))


def slam_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight drivers with most grand slams, with spans, career starts and seasons, and their slams."""
    t = load_tables(spark, data_dir)
    return slams.slam_leaders(_slam_flags(t), _res(t), t.results, t.drivers)


def slam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-wide grand-slam total, seasons covered since 1982 and the two thresholds."""
    return slams.slam_totals(_slam_flags(load_tables(spark, data_dir)))


# Cross-era profiles


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-era profiles of the thirty leading winners."""
    t = load_tables(spark, data_dir)
    return profiles.driver_profiles(_res(t), _finals(t), t.drivers)


def era_neutral_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-six finish rate beside the points-finish rate for the thirty leading winners."""
    t = load_tables(spark, data_dir)
    return profiles.era_neutral_profiles(_res(t), t.drivers)


def profile_axis_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile measure of the leading winners as a share of the group's best."""
    t = load_tables(spark, data_dir)
    return profiles.profile_axis_shares(profiles.driver_profiles(_res(t), _finals(t), t.drivers))


# Same car, different driver


def constructor_h2h_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team, the qualifying record of every teammate pairing, with changes of drivers marked."""
    t = load_tables(spark, data_dir)
    return comparisons.constructor_h2h_matrix(qualifying.teammate_pairs(_times(t)), t.results, t.races)


def place_gain_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every classified drive from 2015, the places won at the start, on track, by pit stops and late."""
    t = load_tables(spark, data_dir)
    return comparisons.place_gain_sources(_flagged(t), t.results)


def race_pace_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and driver, the race pace gap to teammates on laps clear of pit stops."""
    t = load_tables(spark, data_dir)
    return comparisons.race_pace_gap(_flagged(t), t.results, partitions_for(t.lap_times))
