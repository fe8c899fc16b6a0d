"""What share of a listener's plays falls to each genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.text import trim_white_space


def genres(tags: str = "tags") -> Column:
    """The distinct genres of a comma-separated text, trimmed, empty ones left out."""
    named = F.transform(F.split(F.coalesce(F.col(tags), F.lit("")), ","), trim_white_space)
    return F.array_distinct(F.filter(named, lambda genre: genre != ""))


def listener_genre_profile(staged: DataFrame) -> DataFrame:
    """``user_name``, ``genre``, ``total_listens`` with the genre, and
    ``genre_share`` of the listener's listens that have any genre. A listen with
    several genres counts for each, so shares may sum to more than 1."""
    tagged = staged.select("user_name", genres().alias("genres")).where(F.size("genres") > 0)
    # A NULL genre counts the listens themselves, in the same pass.
    counted = tagged.select("user_name", F.explode(F.concat("genres", F.array(F.lit(None).cast("string")))).alias("genre"))
    totals = counted.groupBy("user_name", "genre").agg(F.count("*").alias("total_listens"))
    listens = F.max(F.when(F.col("genre").isNull(), F.col("total_listens"))).over(Window.partitionBy("user_name"))
    return totals.withColumn("genre_share", F.col("total_listens") / listens).where(F.col("genre").isNotNull())
