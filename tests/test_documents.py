"""The whole build: sections written as JSON, checked by extracting fields against the jobs."""

from __future__ import annotations

import json
import os
import tempfile

from support import assert_matches_sql, duck_for, rows_of

from lapforge.plans import documents, jobs
from lapforge.sources.tables import load_tables


def test_documents_carry_the_job_results(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "docs")
    written = documents.build_driver_documents(load_tables(spark, sf001), out)
    assert {"drivers", "league/slam_totals", "league/driver_profiles"} <= set(written)
    path, schema = written["drivers"]
    docs = spark.read.schema(schema).json(path)
    assert docs.count() == load_tables(spark, sf001).drivers.count()
    seasons = docs.selectExpr("driverId", "explode(seasons) AS s").selectExpr("driverId", "s.*")
    summary = jobs.season_summary(spark, sf001)
    assert rows_of(seasons.select(*summary.columns)) == rows_of(summary)
    careers = docs.filter("career IS NOT NULL").selectExpr("driverId", "career.*")
    assert rows_of(careers) == rows_of(jobs.career_totals(spark, sf001))
    # Every section of races equals its job.
    for section, job in {"timeline": jobs.race_timeline, "comebacks": jobs.comebacks, "grand_slams": jobs.driver_slams}.items():
        expected = job(spark, sf001)
        nested = docs.selectExpr("driverId", f"inline({section})").select(*expected.columns)
        assert rows_of(nested) == rows_of(expected), section
    assert_matches_sql(documents.section_sizes(docs), duck_for(sf001), documents.DRIVER_DOCUMENT_SECTIONS_SQL)
    # Null fields are kept in the JSON text.
    first = next(f for f in sorted(os.listdir(path)) if f.endswith(".json"))
    keys = set(json.loads(open(os.path.join(path, first)).readline()))
    assert {"driverId", "career", "seasons", "profile", "title_years"} <= keys
    totals_path, totals_schema = written["league/slam_totals"]
    assert rows_of(spark.read.schema(totals_schema).json(totals_path)) == rows_of(jobs.slam_totals(spark, sf001))
