"""Data-quality checks on staged listens and on the star.

A check yields one ``invalid_rows`` count; a suite yields one row per check
with ``status`` 'PASS' when the count is 0 and 'FAIL' otherwise.  Row-level
checks of one table are fused into a single aggregate, uniqueness checks count
repeated key values with one grouping, and relationship checks count the fact
by key first and anti-join that against the dimension, so a suite reads each
table a handful of times whatever the number of checks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import is_blank, is_missing_or_blank
from spinlog.operators.star import Star

RESULT_COLUMNS = ["check_name", "invalid_rows", "status"]


def as_of_column(as_of: datetime | str | Column | None) -> Column:
    """The clock of the future-time checks: a given instant, or the run's start."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


# ---- single checks, as aggregate expressions over one table ----

def not_null(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def any_null(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return F.count_if(cond)


def equals(col: str, value) -> Column:
    """Values that differ from ``value`` or are NULL."""
    return F.count_if(~F.col(col).eqNullSafe(F.lit(value)))


def not_future(col: str, as_of: Column) -> Column:
    return F.count_if(F.col(col) > as_of)


def not_blank(col: str) -> Column:
    """NULL or blank text."""
    return F.count_if(is_missing_or_blank(col))


def not_blank_if_present(col: str) -> Column:
    """Blank text; NULL passes."""
    return F.count_if(F.coalesce(is_blank(col), F.lit(False)))


# ---- checks that need their own grouping or join ----

def repeated_values(df: DataFrame, key: str, ignore_nulls: bool = False) -> DataFrame:
    """One row, one column ``invalid_rows``: key values occurring more than once.

    Repeated NULLs count as one value unless ``ignore_nulls``.
    """
    src = df.select(key)
    if ignore_nulls:
        src = src.filter(F.col(key).isNotNull())
    per_value = src.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.count_if(F.col("_n") > 1).cast("long").alias("invalid_rows"))


def orphan_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: fact rows whose non-NULL ``key`` has no row in ``dim``."""
    per_key = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(dim.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("invalid_rows"))


def _stack(order: list[int], agg_row: DataFrame, names: list[str]) -> DataFrame:
    entries = [
        F.struct(F.lit(o).alias("_order"), F.lit(n).alias("check_name"), F.col(f"_c{i}").cast("long").alias("invalid_rows"))
        for i, (o, n) in enumerate(zip(order, names))
    ]
    return agg_row.select(F.inline(F.array(*entries)))


class Suite:
    """An ordered list of checks, evaluated as few scans as possible."""

    def __init__(self) -> None:
        self._row: list[tuple[int, str, int, Column]] = []  # (order, name, table slot, expr)
        self._tables: list[DataFrame] = []
        self._frames: list[tuple[int, str, DataFrame]] = []
        self._n = 0

    def _slot(self, table: DataFrame) -> int:
        for i, t in enumerate(self._tables):
            if t is table:
                return i
        self._tables.append(table)
        return len(self._tables) - 1

    def row_check(self, name: str, table: DataFrame, expr: Column) -> "Suite":
        self._row.append((self._n, name, self._slot(table), expr))
        self._n += 1
        return self

    def frame_check(self, name: str, frame: DataFrame) -> "Suite":
        """A check given as a one-row frame with column ``invalid_rows``."""
        self._frames.append((self._n, name, frame))
        self._n += 1
        return self

    def results(self) -> DataFrame:
        parts: list[DataFrame] = []
        for slot, table in enumerate(self._tables):
            mine = [(o, n, e) for (o, n, s, e) in self._row if s == slot]
            agg_row = table.agg(*[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(mine)])
            parts.append(_stack([o for o, _, _ in mine], agg_row, [n for _, n, _ in mine]))
        for o, n, frame in self._frames:
            parts.append(frame.select(F.lit(o).alias("_order"), F.lit(n).alias("check_name"), F.col("invalid_rows").cast("long")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        status = F.when(F.col("invalid_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
        return out.withColumn("status", status).orderBy("_order").select(*RESULT_COLUMNS)


STAGING_REQUIRED = ["listen_id", "listened_at", "user_name", "artist_name", "track_name", "recording_msid"]
FACT_REQUIRED_KEYS = ["user_id", "track_id", "artist_id", "date_id", "time_id"]
DIMENSION_KEYS = [
    ("dim_user", "user_id"),
    ("dim_track", "track_id"),
    ("dim_artist", "artist_id"),
    ("dim_album", "album_id"),
    ("dim_date", "date_id"),
    ("dim_time", "time_id"),
]


def staging_quality_suite(staged: DataFrame, as_of=None) -> DataFrame:
    """Five checks on staged listens."""
    now = as_of_column(as_of)
    s = Suite()
    s.row_check("Required fields are not null", staged, any_null(STAGING_REQUIRED))
    s.frame_check("listen_id is unique", repeated_values(staged, "listen_id"))
    s.row_check("track_name is not blank", staged, not_blank_if_present("track_name"))
    s.row_check("artist_name is not blank", staged, not_blank_if_present("artist_name"))
    s.row_check("listened_at is not in the future", staged, not_future("listened_at", now))
    return s.results()


def _relationship_targets(star: Star) -> list[tuple[str, str, DataFrame]]:
    return [
        ("user_id", "dim_user", star.dim_user),
        ("track_id", "dim_track", star.dim_track),
        ("artist_id", "dim_artist", star.dim_artist),
        ("album_id", "dim_album", star.dim_album),
        ("date_id", "dim_date", star.dim_date),
        ("time_id", "dim_time", star.dim_time),
    ]


def star_quality_suite(star: Star, as_of=None) -> DataFrame:
    """Twenty-five checks on the star: keys, foreign keys, measure, times, names."""
    now = as_of_column(as_of)
    tables = star.tables()
    tables["fact_listening_events"] = star.fact
    s = Suite()
    for t, k in [*DIMENSION_KEYS, ("fact_listening_events", "listen_id")]:
        s.row_check(f"{t}.{k} is not null", tables[t], not_null(k))
        s.frame_check(f"{t}.{k} is unique", repeated_values(tables[t], k))
    s.row_check("fact foreign keys are not null", star.fact, any_null(FACT_REQUIRED_KEYS))
    for k, dim_name, dim in _relationship_targets(star):
        suffix = " when not null" if k == "album_id" else ""
        s.frame_check(f"fact.{k} exists in {dim_name}{suffix}", orphan_count(star.fact, dim, k))
    s.row_check("listen_count equals 1", star.fact, equals("listen_count", 1))
    s.row_check("listened_at is not in the future", star.fact, not_future("listened_at", now))
    s.row_check("dim_track.track_name is not blank", star.dim_track, not_blank("track_name"))
    s.row_check("dim_artist.artist_name is not blank", star.dim_artist, not_blank("artist_name"))
    return s.results()


def scheduled_quality_suite(star: Star, as_of=None) -> DataFrame:
    """The scheduled run's report: 23 error-level checks and one INFO row.

    Failing checks are reported, never raised, so downstream exports run.
    """
    now = as_of_column(as_of)
    s = Suite()
    tables = star.tables()
    for t, k in DIMENSION_KEYS[:4]:
        s.row_check(f"{t}.{k} not null", tables[t], not_null(k))
        s.frame_check(f"{t}.{k} unique", repeated_values(tables[t], k))
    s.frame_check("dim_date.date_id unique", repeated_values(star.dim_date, "date_id"))
    s.frame_check("dim_time.time_id unique", repeated_values(star.dim_time, "time_id"))
    s.row_check("fact.listen_id not null", star.fact, not_null("listen_id"))
    s.frame_check("fact.listen_id unique", repeated_values(star.fact, "listen_id"))
    s.row_check("fact foreign keys not null", star.fact, any_null(FACT_REQUIRED_KEYS))
    for k, dim_name, dim in _relationship_targets(star):
        name = f"fact.{k} maps to {dim_name}" + (" when populated" if k == "album_id" else "")
        s.frame_check(name, orphan_count(star.fact, dim, k))
    s.row_check("listen_count equals 1", star.fact, equals("listen_count", 1))
    s.row_check("listened_at not in future", star.fact, not_future("listened_at", now))
    s.row_check("dim_track.track_name not blank", star.dim_track, not_blank("track_name"))
    s.row_check("dim_artist.artist_name not blank", star.dim_artist, not_blank("artist_name"))
    errors = s.results().withColumn("severity", F.lit("ERROR")).withColumn("_order", F.lit(0))
    missing = F.count_if(is_missing_or_blank("release_name")).cast("long")
    info = star.dim_album.agg(missing.alias("invalid_rows")).select(
        F.lit("dim_album.release_name metadata completeness").alias("check_name"),
        "invalid_rows",
        F.lit("INFO").alias("status"),
        F.lit("INFO").alias("severity"),
        F.lit(1).alias("_order"),
    )
    return errors.unionByName(info).orderBy("_order").drop("_order")


def schema_test_suite(staged: DataFrame, star: Star) -> DataFrame:
    """The 36 declared schema tests: 22 not-null, 8 unique, 6 relationships.

    Unique tests ignore NULLs; relationship tests count fact rows whose
    non-NULL key has no dimension row.
    """
    tables = {"staged_listens": staged, **star.tables()}
    not_null_cols = [
        ("staged_listens", c)
        for c in ["listen_id", "listened_at", "user_name", "track_name", "artist_name", "recording_msid"]
    ]
    not_null_cols += list(DIMENSION_KEYS)
    not_null_cols += [
        ("dim_user", "user_name"),
        ("dim_artist", "artist_name"),
        ("dim_track", "track_name"),
        ("dim_date", "full_date"),
        ("dim_time", "hour"),
    ]
    not_null_cols += [
        ("fact_listening_events", c) for c in ["listen_id", "user_id", "track_id", "date_id", "listen_count"]
    ]
    s = Suite()
    for t, c in not_null_cols:
        s.row_check(f"not_null:{t}.{c}", tables[t], not_null(c))
    for t, c in [("staged_listens", "listen_id"), *DIMENSION_KEYS, ("fact_listening_events", "listen_id")]:
        s.frame_check(f"unique:{t}.{c}", repeated_values(tables[t], c, ignore_nulls=True))
    for k, _, dim in _relationship_targets(star):
        s.frame_check(f"relationships:fact_listening_events.{k}", orphan_count(star.fact, dim, k))
    return s.results()


def failed_checks(results: DataFrame) -> DataFrame:
    """Only the failing rows, unchanged."""
    return results.filter(F.col("status") == "FAIL")


def check_status_summary(results: DataFrame) -> DataFrame:
    """Checks per status."""
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("number_of_checks")).orderBy("status")


def quality_run_summary(scheduled: DataFrame, completeness: DataFrame) -> DataFrame:
    """One row: passed and failed checks (INFO is neither) and release figures."""
    counts = scheduled.agg(
        F.count_if(F.col("status") == "PASS").cast("long").alias("passed_checks"),
        F.count_if(F.col("status") == "FAIL").cast("long").alias("failed_checks"),
        F.coalesce(F.sum(F.when(F.col("status") == "INFO", F.col("invalid_rows"))), F.lit(0))
        .cast("long")
        .alias("missing_release_rows_info"),
    )
    # Both sides are single rows; a keyed join on a constant keeps the plan an
    # equi-join of two one-row inputs.
    left = counts.withColumn("_one", F.lit(1))
    right = completeness.select("known_release_rows", "missing_release_percentage").withColumn("_one", F.lit(1))
    return left.join(right, "_one").select(
        "passed_checks",
        "failed_checks",
        "missing_release_rows_info",
        "known_release_rows",
        "missing_release_percentage",
    )


def duplicate_key_report(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """Key values occurring more than once with their row counts, largest first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count")).filter(F.col("duplicate_count") > 1)
    return counts.orderBy(F.col("duplicate_count").desc(), F.col(key).asc_nulls_last()).limit(n)


def assert_passing(results: DataFrame, what: str = "quality checks") -> None:
    """Raise when any result row failed (used only in strict mode)."""
    failed = results.filter(F.col("status") == "FAIL").select("check_name").collect()
    if failed:
        names = ", ".join(r.check_name for r in failed)
        raise RuntimeError(f"{what} failed: {names}")
