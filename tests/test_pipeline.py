"""End-to-end jobs: the build, the refresh, exports and the incremental merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spinlog.operators import reports as R
from spinlog.operators.staging import stage_listens
from spinlog.operators.star import STAR_TABLES, read_star, star_from_staged
from spinlog.plans import refresh
from spinlog.plans.inputs import new_raw_listens, raw_listens
from spinlog.plans.merge import ListenStore
from spinlog.sources.tables import export_csv
from tests.frames import spark_rows
from tests.rows import at, edge_rows, listen, raw_frame


def test_merge_equals_rebuild_and_reruns_are_noops(spark, scratch):
    old = edge_rows()[:8]
    new = [
        dict(old[0]),  # a re-sent copy renumbers stored copies
        listen(at(2024, 1, 6, 4, 59), "u1", "A", "m0", "R", "r1", "T1"),  # sorts first among copies
        listen(at(2024, 3, 1, 9, 0), "u3", "A", "", "New", "r9", "T9"),
        listen(at(2024, 1, 8, 13, 0), "u2", "B", "", "", "r3", "T1"),  # resolves the orphan album key
        {**old[1], "user_name": None},  # dropped by staging
    ]
    store = ListenStore(spark, scratch)
    store.rebuild(raw_frame(spark, old))
    merged = store.merge(raw_frame(spark, new))
    version = store.current_version()
    full = star_from_staged(stage_listens(raw_frame(spark, old + new)))
    for name in STAR_TABLES:
        assert spark_rows(getattr(merged, name)) == spark_rows(getattr(full, name)), name
    assert spark_rows(store.staged()) == spark_rows(stage_listens(raw_frame(spark, old + new)))
    again = store.merge(raw_frame(spark, new))
    assert store.current_version() == version
    assert spark_rows(again.fact) == spark_rows(full.fact)


def test_merge_of_the_real_batch(spark, small_dir, scratch):
    store = ListenStore(spark, scratch)
    store.rebuild(raw_listens(spark, small_dir))
    merged = store.merge(new_raw_listens(spark, small_dir))
    both = raw_listens(spark, small_dir).unionByName(new_raw_listens(spark, small_dir))
    full = star_from_staged(stage_listens(both))
    for name in STAR_TABLES:
        assert spark_rows(getattr(merged, name)) == spark_rows(getattr(full, name)), name


def test_csv_export_keeps_values_quote_safe(spark, scratch):
    # Made-up names with quotes, commas and outer whitespace.
    rows = [(' "Quoted", name ', 3), ("\ttabbed ", 2), ("", 1), (None, 0)]
    df = spark.createDataFrame(rows, "artist_name string, total_listens long")
    path = os.path.join(scratch, "report")
    export_csv(df.orderBy(F.col("total_listens").desc()), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert text == 'artist_name,total_listens\n" ""Quoted"", name ",3\n\ttabbed ,2\n"",1\n,0\n'
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    assert [r.artist_name for r in back.collect()][:2] == [' "Quoted", name ', "\ttabbed "]


def test_daily_refresh_manifest(spark, small_dir, scratch):
    manifest = {r.output_name: (r.row_count, r.column_count) for r in refresh.run_daily_refresh(raw_listens(spark, small_dir), scratch).collect()}
    assert manifest["quality_report"] == (24, 4)
    assert manifest["top_artists"][1] == 2 and manifest["monthly_trend"][1] == 3
    assert manifest["prediction_dataset"][1] == 14
    assert os.path.isdir(os.path.join(scratch, "exports", "top_songs"))


def test_approximate_kpis_within_five_percent(spark, small_dir):
    star = star_from_staged(stage_listens(raw_listens(spark, small_dir)))
    exact = R.summary_kpis(star).first()
    approx = R.approx_summary_kpis(star).first()
    assert approx.total_listens == exact.total_listens
    for c in ["total_users", "total_tracks", "total_artists", "total_known_releases"]:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    again = R.approx_summary_kpis(star_from_staged(stage_listens(raw_listens(spark, small_dir).repartition(5)))).first()
    assert tuple(again) == tuple(approx)
