"""The daily batch refresh: build the star, validate it, export reports.

``build_star`` is a full rebuild: it writes staged listens first and derives
the six dimensions and the fact from that written table, so the lineage is
cut after cleaning and every later table reads only the columns it needs.
Every table is overwritten in full, so a rerun after a stop or a failure
leaves the same tables.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.operators import features as FT
from spinlog.operators import quality as Q
from spinlog.operators import reports as R
from spinlog.operators.staging import stage_listens
from spinlog.operators.star import STAR_TABLES, Star, read_star, star_from_staged
from spinlog.sources.tables import export_csv, materialize_view, read_csv, write_table

log = logging.getLogger(__name__)

STAGED_TABLE = "staged_listens"
BUILD_TABLES = [STAGED_TABLE, *STAR_TABLES]
QUALITY_REPORT = "quality_report"
QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("invalid_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)


def _manifest(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_all(tables: dict[str, DataFrame], target: str, parallel: int = 4) -> None:
    """Write several tables under ``target`` as concurrent Spark jobs.

    The tables are independent, so their jobs share the cluster instead of
    queueing; a failure in any of them is raised here.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, os.path.join(target, name)) for name, df in tables.items()]
        for f in futures:
            f.result()


def write_star(staged_source: DataFrame, target: str) -> Star:
    """Write staged listens, then the seven star tables derived from the
    written staged table, under ``target``."""
    spark = staged_source.sparkSession
    write_table(staged_source, os.path.join(target, STAGED_TABLE))
    staged = materialize_view(spark.read.parquet(os.path.join(target, STAGED_TABLE)), STAGED_TABLE)
    write_all(star_from_staged(staged).tables(), target)
    return read_star(spark, target)


def written_row_counts(spark: SparkSession, target: str, tables: list[str]) -> list[tuple[str, int]]:
    """Row counts of written tables (footer-only scans, run concurrently)."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda t: spark.read.parquet(os.path.join(target, t)).count(), tables))
    return list(zip(tables, counts))


def build_star(raw: DataFrame, target: str) -> DataFrame:
    """Stage raw listens and write the staged view and the seven star tables.

    Returns one row per written table with its row count as written.
    """
    spark = raw.sparkSession
    write_star(stage_listens(raw), target)
    return _manifest(spark, written_row_counts(spark, target, BUILD_TABLES), "table_name string, total_rows long")


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, STAGED_TABLE))


def build_and_validate(
    raw: DataFrame, target: str, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Build the star, run the declared tests and the scheduled checks, write
    the quality report as CSV and return it.

    Failures are logged as warnings and do not stop the job; with ``strict``
    a failing declared test stops it before the report is written.
    """
    spark = raw.sparkSession
    build_star(raw, target)
    star = read_star(spark, target)
    staged = read_staged(spark, target)
    declared = Q.schema_test_suite(staged, star)
    declared_path = os.path.join(target, "schema_tests")
    declared.write.mode("overwrite").parquet(declared_path)
    declared = spark.read.parquet(declared_path)
    if strict:
        Q.assert_passing(declared, "declared schema tests")
    report_dir = os.path.join(target, QUALITY_REPORT)
    export_csv(Q.scheduled_quality_suite(star, as_of), report_dir)
    report = spark.read.schema(QUALITY_SCHEMA).option("header", True).csv(report_dir)
    for r in report.filter(F.col("status") == "FAIL").collect():
        log.warning("quality check failed: %s (%d rows)", r.check_name, r.invalid_rows)
    for r in declared.filter(F.col("status") == "FAIL").collect():
        log.warning("declared test failed: %s (%d rows)", r.check_name, r.invalid_rows)
    return report


EXPORTED_REPORTS = ["top_artists", "top_songs", "top_users", "top_known_releases", "listens_by_hour", "monthly_trend"]


def report_frames(star: Star, n: int = 20) -> dict[str, DataFrame]:
    return {
        "top_artists": R.top_artists(star, n),
        "top_songs": R.top_songs(star, n),
        "top_users": R.top_users(star, n),
        "top_known_releases": R.top_known_releases(star, n),
        "listens_by_hour": R.listens_by_hour(star),
        "monthly_trend": R.monthly_trend(star),
    }


def export_reports(star: Star, out_dir: str, n: int = 20) -> DataFrame:
    """Write the six business reports as CSV files; return what was written."""
    spark = star.fact.sparkSession
    rows = []
    for name, df in report_frames(star, n).items():
        path = os.path.join(out_dir, name)
        export_csv(df, path)
        rows.append((name, read_csv(spark, path).count()))
    return _manifest(spark, rows, "report_name string, row_count long")


NOTEBOOK_REPORTS = [
    "top_artists",
    "top_songs",
    "listens_by_time_period",
    "listens_by_hour",
    "monthly_trend",
    "top_users",
    "top_releases",
]


def notebook_report_frames(star: Star, n: int = 10) -> dict[str, DataFrame]:
    """The analysis notebook's seven reports: rankings of ``n``, listens per
    day part, and the release ranking that keeps blank names."""
    return {
        "top_artists": R.top_artists(star, n),
        "top_songs": R.top_songs(star, n),
        "listens_by_time_period": R.listens_by_time_period(star),
        "listens_by_hour": R.listens_by_hour(star),
        "monthly_trend": R.monthly_trend(star),
        "top_users": R.top_users(star, n),
        "top_releases": R.top_releases(star, n),
    }


def export_notebook_reports(star: Star, out_dir: str, n: int = 10) -> DataFrame:
    """Write the notebook's seven reports as CSV files; return what was written."""
    spark = star.fact.sparkSession
    rows = []
    for name, df in notebook_report_frames(star, n).items():
        path = os.path.join(out_dir, name)
        export_csv(df, path)
        rows.append((name, read_csv(spark, path).count()))
    return _manifest(spark, rows, "report_name string, row_count long")


def run_daily_refresh(raw: DataFrame, target: str, as_of: datetime | None = None) -> DataFrame:
    """Build and validate, then export the reports and the prediction dataset.

    Both exports depend only on the validation step and run even when checks
    fail.  Returns one row per output with its row and column counts.
    """
    spark = raw.sparkSession
    report = build_and_validate(raw, target, as_of)
    star = read_star(spark, target)
    exports = os.path.join(target, "exports")
    manifest = [("quality_report", report.count(), len(report.columns))]
    written = export_reports(star, exports, 20)
    counts = {r.report_name: r.row_count for r in written.collect()}
    frames = report_frames(star, 20)
    for name in EXPORTED_REPORTS:
        manifest.append((name, counts[name], len(frames[name].columns)))
    pred_path = os.path.join(exports, "prediction_dataset")
    prediction = FT.prediction_dataset(star)
    export_csv(prediction, pred_path)
    pred_written = read_csv(spark, pred_path)
    manifest.append(("prediction_dataset", pred_written.count(), len(pred_written.columns)))
    return _manifest(spark, manifest, "output_name string, row_count long, column_count long")
