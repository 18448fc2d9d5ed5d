"""Connected groups over links too many for one machine, and the teammate graph built on them.

Links are rewritten in alternating "large star" and "small star" steps: every
node hands its larger neighbours, then its smaller ones, to the smallest node
it knows.  Labels only ever fall, so the steps end when every node points
straight at the smallest node of its group; long chains shorten by about half
each round.  Each step is a grouped minimum with partial aggregation and a join
that adaptive execution can split, so a node with very many links does not
land whole in one task.  Every round is written as a table under the shared
checkpoint folder: a lost executor re-reads a round instead of recomputing all
of them, and a round's folder is removed once nothing reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, remove_run_folder, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Per node that some row of ``links`` (two columns) joins to another: ``node`` and ``root``, its group's smallest node.

    Repeated links, links of a node to itself and links with a null end do no
    harm.  The smallest node of a group has no row of its own.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    at = run_folder(spark, "links")
    stars = materialize(stars, at)
    while not _settled(stars):
        next_at = run_folder(spark, "links")
        stars = materialize(_small_star(_large_star(stars)), next_at)
        remove_run_folder(spark, at)
        at = next_at
    return stars


def _large_star(stars: DataFrame) -> DataFrame:
    """Every node's larger neighbours point to the smallest of the node and its neighbours."""
    ends = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
    lowest = ends.groupBy("node").agg(F.min("other").alias("lowest"))
    larger = stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
    return larger.join(lowest, "node").select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("root")
    ).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours point to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("root").alias("lowest"))
    smaller = stars.join(lowest, "node").filter("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    return smaller.union(lowest).distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one root and no root is a node."""
    roles = stars.select("node", F.lit(1).alias("roles")).union(stars.select("root", F.lit(1)).distinct())
    return roles.groupBy("node").agg(F.sum("roles").alias("roles")).filter("roles > 1").isEmpty()


def teammate_components(results: DataFrame) -> DataFrame:
    """Per driver in ``results``: the smallest driverId of its teammate group and the group's size.

    Two drivers are linked when they drove for the same team in the same race.
    A team's drivers are each linked to the lowest of them, never to one another.
    """
    entries = results.filter("driverId IS NOT NULL").select("driverId", "raceId", "constructorId")
    lowest = (
        entries.filter("raceId IS NOT NULL AND constructorId IS NOT NULL")
        .groupBy("raceId", "constructorId")
        .agg(F.min("driverId").alias("lowest"), F.collect_set("driverId").alias("drivers"))
    )
    links = lowest.select(F.explode("drivers").alias("driverId"), "lowest").distinct()
    roots = connected_components(links)
    labelled = (
        entries.select("driverId").distinct()
        .join(roots.withColumnRenamed("node", "driverId"), "driverId", "left")
        .select("driverId", F.coalesce("root", "driverId").alias("component"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("driverId", "component", "component_size")


def teammate_distance(results: DataFrame, subject: int) -> DataFrame:
    """Per driver in ``results``: ``steps``, the teammate links between it and ``subject``, and ``via``, the next driver on a shortest chain.

    Of several next drivers ``via`` is the lowest.  Both are null where no chain
    exists, and ``via`` is for the subject.  Each step goes from the drivers just
    reached to their crews, the drivers that shared a team in a race, and from
    there to the crews' other members; no crew is turned into pairs.
    """
    spark = results.sparkSession
    entries = results.filter("driverId IS NOT NULL").select("driverId", "raceId", "constructorId")
    crews = (
        entries.filter("raceId IS NOT NULL AND constructorId IS NOT NULL")
        .groupBy("raceId", "constructorId").agg(F.sort_array(F.collect_set("driverId")).alias("crew"))
        .filter("size(crew) > 1").select("crew").distinct()
    )
    crews = materialize(crews, run_folder(spark, "crews"))
    reached = entries.filter(F.col("driverId") == subject).select("driverId", F.lit(0).alias("steps"), F.lit(None).cast("long").alias("via")).distinct()
    reached = materialize(reached, run_folder(spark, "reached"))
    steps, latest = 0, reached
    while not latest.isEmpty():
        steps += 1
        # The lowest driver just reached of every crew is the way to all its members.
        met = crews.select("crew", F.explode("crew").alias("driverId")).join(latest.select("driverId"), "driverId")
        met = met.groupBy("crew").agg(F.min("driverId").alias("via")).select(F.explode("crew").alias("driverId"), "via")
        new = met.groupBy("driverId").agg(F.min("via").alias("via")).join(reached.select("driverId"), "driverId", "left_anti")
        latest = materialize(new.select("driverId", F.lit(steps).alias("steps"), "via"), run_folder(spark, "reached"))
        reached = reached.union(latest)
    return entries.select("driverId").distinct().join(reached, "driverId", "left")
