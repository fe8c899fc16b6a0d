"""Each fault injected into a built star changes exactly the check meant to
catch it, by the expected number of rows."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from spinlog.operators import quality as Q
from spinlog.operators.staging import stage_listens
from spinlog.operators.star import star_from_staged
from tests.rows import at, edge_rows, raw_frame

AS_OF = at(2026, 1, 1)


def _base(spark):
    rows = [r for r in edge_rows()[:8] if r["listened_at"] != at(2999, 1, 1, 20, 59)]
    staged = stage_listens(raw_frame(spark, rows))
    star = star_from_staged(staged)
    # Materialize so that edits below apply to fixed rows.
    tables = {n: spark.createDataFrame(df.collect(), df.schema) for n, df in star.tables().items()}
    return dataclasses.replace(star, **tables), staged


def _counts(star, as_of=AS_OF):
    return {r.check_name: r.invalid_rows for r in Q.star_quality_suite(star, as_of).collect()}


def _diff(before, after):
    return {k: after[k] - before[k] for k in before if after[k] != before[k]}


def test_null_dimension_key(spark):
    star, _ = _base(spark)
    before = _counts(star)
    bad = star.dim_user.unionByName(spark.createDataFrame([(None, "ghost")], star.dim_user.schema))
    after = _counts(dataclasses.replace(star, dim_user=bad))
    assert _diff(before, after) == {"dim_user.user_id is not null": 1}


def test_two_null_foreign_keys_in_one_row(spark):
    star, _ = _base(spark)
    before = _counts(star)
    first = star.fact.orderBy("listen_id").first().listen_id
    fact = star.fact.withColumns(
        {
            "user_id": F.when(F.col("listen_id") == first, F.lit(None)).otherwise(F.col("user_id")),
            "track_id": F.when(F.col("listen_id") == first, F.lit(None)).otherwise(F.col("track_id")),
        }
    )
    after = _counts(dataclasses.replace(star, fact_listening_events=fact))
    assert _diff(before, after) == {"fact foreign keys are not null": 1}


def test_key_three_times(spark):
    star, _ = _base(spark)
    before = _counts(star)
    one = star.dim_track.limit(1)
    tracks = star.dim_track.unionByName(one).unionByName(one)
    after = _counts(dataclasses.replace(star, dim_track=tracks))
    assert _diff(before, after) == {"dim_track.track_id is unique": 1}
    report = Q.duplicate_key_report(tracks, "track_id").collect()
    assert [r.duplicate_count for r in report] == [3]


def test_deleted_dimension_row(spark):
    star, _ = _base(spark)
    before = _counts(star)
    used = star.fact.groupBy("time_id").count().filter("count = 2").first().time_id
    after = _counts(dataclasses.replace(star, dim_time=star.dim_time.filter(F.col("time_id") != used)))
    assert _diff(before, after) == {"fact.time_id exists in dim_time": 2}


def test_listen_count_not_one(spark):
    star, _ = _base(spark)
    before = _counts(star)
    ids = [r.listen_id for r in star.fact.orderBy("listen_id").limit(2).collect()]
    fact = star.fact.withColumn(
        "listen_count",
        F.when(F.col("listen_id") == ids[0], F.lit(2)).when(F.col("listen_id") == ids[1], F.lit(None)).otherwise(F.col("listen_count")).cast("long"),
    )
    after = _counts(dataclasses.replace(star, fact_listening_events=fact))
    assert _diff(before, after) == {"listen_count equals 1": 2}


def test_future_time_boundary(spark):
    star, _ = _base(spark)
    before = _counts(star)
    ids = [r.listen_id for r in star.fact.orderBy("listen_id").limit(2).collect()]
    fact = star.fact.withColumn(
        "listened_at",
        F.when(F.col("listen_id") == ids[0], F.lit(AS_OF))
        .when(F.col("listen_id") == ids[1], F.lit(at(2026, 1, 1, 0, 0, 1)))
        .otherwise(F.col("listened_at")),
    )
    after = _counts(dataclasses.replace(star, fact_listening_events=fact))
    assert _diff(before, after) == {"listened_at is not in the future": 1}


def test_blank_and_null_names(spark):
    star, staged = _base(spark)
    before = _counts(star)
    ids = [r.track_id for r in star.dim_track.orderBy("track_id").limit(2).collect()]
    tracks = star.dim_track.withColumn(
        "track_name",
        F.when(F.col("track_id") == ids[0], F.lit("   ")).when(F.col("track_id") == ids[1], F.lit(None)).otherwise(F.col("track_name")),
    )
    after = _counts(dataclasses.replace(star, dim_track=tracks))
    assert _diff(before, after) == {"dim_track.track_name is not blank": 2}
    # The staging check lets NULL pass and counts only the blank name.
    rows = staged.collect()
    changed = spark.createDataFrame(rows, staged.schema).withColumn(
        "track_name",
        F.when(F.col("listen_id") == rows[0].listen_id, F.lit("   "))
        .when(F.col("listen_id") == rows[1].listen_id, F.lit(None))
        .otherwise(F.col("track_name")),
    )
    checks = {r.check_name: r.invalid_rows for r in Q.staging_quality_suite(changed, AS_OF).collect()}
    assert checks["track_name is not blank"] == 1
    assert checks["Required fields are not null"] == 1
