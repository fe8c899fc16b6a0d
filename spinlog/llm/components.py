"""Connected components of a distributed graph, and of links yet to be found."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex can reach, as (``id``, ``component``).

    ``edges`` has two integer columns, in any direction, with repeats and loops
    allowed; vertices without an edge are not listed. Alternating large-star and
    small-star steps hang every vertex onto the smallest one near it, until each
    component is a star. The number of steps grows with the logarithm of the
    largest component, and a vertex with very many neighbours is only ever
    aggregated, never gathered in one row. Every step is checkpointed."""
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
        before = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = hung.union(least.select("u", "m")).distinct().checkpoint()


def members(pairs: DataFrame) -> DataFrame:
    """The distinct ``id`` of both sides of pairs (``a``, ``b``)."""
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()


def linked_groups(listed: DataFrame, confirm: Callable[[DataFrame], DataFrame], fits: Callable[[Column, Column], Column], measures: DataFrame | None = None) -> DataFrame:
    """Groups items that ``confirm`` links, without comparing all pairs.

    ``listed`` holds a row for each ``value`` that an item can be found by, with
    the item's ``id`` and size ``n``; items that may be linked share a value.
    ``confirm`` takes pairs (``a``, ``b``) and returns those that are linked;
    ``fits`` tells from the ``n`` of two rows whether a link is possible at all. It
    must hold in at least one list of every linked pair. If an item's ``n`` is the
    same in all lists, it may come from ``measures`` (``id``, ``n``) instead.

    Each item is first compared with the one it shares most values with among the
    smallest ids of its lists. This joins a large group of copies in a step that
    grows with their number, not its square. In every list, the items outside its
    largest group are then compared with the items of other groups. So each pair is
    compared or already in one group. Returns (``id``, ``component``) for items with
    a link."""
    lists = listed.groupBy("value").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").select("value", "leader")
    shared_dir(listed.sparkSession)
    listed = listed.join(lists, "value").checkpoint()

    partners = listed.where("id <> leader").groupBy("id", "leader").count().groupBy("id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b"))
    links = confirm(partners.select(F.col("id").alias("a"), "b"))
    groups = connected_components(links)

    grouped = listed.drop("leader").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    by_group = grouped.groupBy("value", "component").count()
    largest = by_group.groupBy("value").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    inside = grouped.join(largest.select("value", "largest"), "value")
    if measures is not None:
        inside = inside.join(measures, "id").checkpoint()
    outside = inside.where("component <> largest").select("value", F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"))
    apart = (F.col("ca") != F.col("component")) & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("id")))
    pairs = outside.join(inside, "value").where(apart & fits(F.col("na"), F.col("n"))).select("a", F.col("id").alias("b")).distinct()
    return connected_components(links.union(confirm(pairs)))
