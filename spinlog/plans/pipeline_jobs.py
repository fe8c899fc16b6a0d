"""End-to-end jobs over a folder's raw listens, writing under the shared folder.

Each call writes to a fresh run folder below ``spark.checkpoint.dir`` and
returns what the job returns (a manifest, the quality report or the merged
fact).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators.star import read_star
from spinlog.plans import refresh
from spinlog.plans.inputs import new_raw_listens, raw_listens
from spinlog.plans.merge import ListenStore
from spinlog.plans.dashboard import MONTHLY_TREND_SELECT, RANKING_PARTS, ranking_select
from spinlog.plans.model_jobs import PREDICTION_GROUP_SQL
from spinlog.plans.quality_jobs import SCHEDULED_QUALITY_SUITE_SQL
from spinlog.plans.star_sql import with_star
import datetime as dt

from spinlog.session import stable_job_dir


def _today() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.build_star(raw_listens(spark, data_dir), stable_job_dir(spark, "build_star", data_dir))


def build_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    target = stable_job_dir(spark, "build_and_validate", data_dir)
    return refresh.build_and_validate(raw_listens(spark, data_dir), target)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    work = stable_job_dir(spark, "export_reports", data_dir)
    refresh.write_star(refresh.stage_listens(raw_listens(spark, data_dir)), os.path.join(work, "star"))
    return refresh.export_reports(read_star(spark, os.path.join(work, "star")), os.path.join(work, "reports"))


def notebook_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis notebook's seven CSV reports (rankings of ten, day parts,
    blank release names kept)."""
    work = stable_job_dir(spark, "notebook_report_export", data_dir)
    refresh.write_star(refresh.stage_listens(raw_listens(spark, data_dir)), os.path.join(work, "star"))
    return refresh.export_notebook_reports(read_star(spark, os.path.join(work, "star")), os.path.join(work, "reports"))


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run; a rerun on the same day replaces that day's outputs."""
    target = stable_job_dir(spark, "run_daily_refresh", f"{data_dir}|{_today()}")
    return refresh.run_daily_refresh(raw_listens(spark, data_dir), target)


def merge_new_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from ``listens``, merge ``new_listens`` into it (a second
    run of the same batch changes nothing) and return the merged fact."""
    store = ListenStore(spark, stable_job_dir(spark, "merge_new_listens", data_dir))
    store.rebuild(raw_listens(spark, data_dir), later=new_raw_listens(spark, data_dir))
    store.merge(new_raw_listens(spark, data_dir))
    return store.merge(new_raw_listens(spark, data_dir)).fact


# ---- DuckDB statements of what the jobs return ----

_BOTH_BATCHES = "(SELECT * FROM listens UNION ALL SELECT * FROM new_listens) both_batches"

MERGE_NEW_LISTENS_SQL = with_star("SELECT * FROM fact_listening_events", source=_BOTH_BATCHES)

BUILD_STAR_SQL = with_star(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM {'staged' if t == 'staged_listens' else t}"
        for t in refresh.BUILD_TABLES
    )
)

BUILD_AND_VALIDATE_SQL = SCHEDULED_QUALITY_SUITE_SQL


def _report_counts(n: int) -> list[tuple[str, str, int]]:
    """(name, select, column count) of the six exported reports."""
    parts = [(name, ranking_select(*RANKING_PARTS[name], n=n), len(RANKING_PARTS[name][1].split(",")) + 1) for name in RANKING_PARTS]
    parts.append(
        (
            "listens_by_hour",
            "SELECT tm.hour, count(*) FROM fact_listening_events f JOIN dim_time tm ON f.time_id = tm.time_id GROUP BY tm.hour",
            2,
        )
    )
    parts.append(("monthly_trend", MONTHLY_TREND_SELECT, 3))
    return parts


def _notebook_counts(n: int) -> list[tuple[str, str]]:
    parts = {name: select for name, select, _ in _report_counts(n)}
    release = ("JOIN dim_album al ON f.album_id = al.album_id", "al.release_name, al.artist_name", "WHERE al.release_name IS NOT NULL")
    parts["top_releases"] = ranking_select(*release, n=n)
    parts["listens_by_time_period"] = (
        "SELECT tm.time_period, count(*) FROM fact_listening_events f JOIN dim_time tm ON f.time_id = tm.time_id GROUP BY tm.time_period"
    )
    return [(name, parts[name]) for name in refresh.NOTEBOOK_REPORTS]


NOTEBOOK_REPORT_EXPORT_SQL = with_star(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({select}) r"
        for name, select in _notebook_counts(10)
    )
)

EXPORT_REPORTS_SQL = with_star(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({select}) r"
        for name, select, _ in _report_counts(20)
    )
)

RUN_DAILY_REFRESH_SQL = with_star(
    "SELECT 'quality_report' AS output_name, CAST(24 AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}', CAST(count(*) AS BIGINT), CAST({cols} AS BIGINT) FROM ({select}) r"
        for name, select, cols in _report_counts(20)
    )
    + "\nUNION ALL\n"
    + f"SELECT 'prediction_dataset', CAST(least(count(*), 100000) AS BIGINT), CAST(14 AS BIGINT) FROM ({PREDICTION_GROUP_SQL}) p"
)
