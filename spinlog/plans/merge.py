"""Merging a later delivery of raw listens into a stored star.

The store keeps each state of the star in its own version folder and a small
log of committed versions with the batch each one applied.  A merge reads the
current version, writes the next one in full and only then appends its log
row, so readers never see a half-written star; a rerun of an applied batch
returns at once, and a rerun after a stop overwrites the unfinished folder.

The merge is incremental where the data allows.  Only listens that share a
natural key with a row of the new batch can change their copy number, so
only those staged rows are renumbered; every other staged and fact row is
carried over unchanged.  Dimensions keep the first row per key in a fixed
order, and the first row over old and new rows is the first of the stored
row and the new rows, so a dimension is merged from itself and the batch
without rereading the staged listens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators import star as S
from spinlog.operators.key_marks import part_by_marks
from spinlog.operators.staging import (
    LISTEN_KEY_COLUMNS,
    STAGED_COLUMNS,
    assign_listen_id,
    derive_time_parts,
    number_copies,
    stage_listen_rows,
    stage_listens,
)
from spinlog.plans.refresh import STAGED_TABLE, write_all, write_star
from spinlog.schemas import RAW_LISTEN_COLUMNS
from spinlog.sources.tables import write_table

LOG = "_log"


def batch_fingerprint(raw: DataFrame) -> str:
    """An order-independent content id of a raw batch: row count and the sum
    of 64-bit row hashes, computed on the executors."""
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in RAW_LISTEN_COLUMNS], F.lit("|"))
    row = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("s"),
    ).first()
    return f"{row.n}-{row.s}"


def _part_by_key(staged: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged listens that may share a natural key with the batch, and the others."""
    key = F.xxhash64(*LISTEN_KEY_COLUMNS)
    near, far = part_by_marks(staged.withColumn("_key", key), batch.select(key.alias("_key")), "_key")
    return near.drop("_key"), far.drop("_key")


class ListenStore:
    """A star kept as committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(os.path.join(self.root, LOG))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def version_dir(self, version: int) -> str:
        return os.path.join(self.root, f"v{version:06d}")

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        top = log.agg(F.max("version").alias("v")).first().v
        return None if top is None else int(top)

    def _last_build(self) -> tuple[int, str] | None:
        """Version and batch of the latest full build."""
        log = self._log()
        row = None if log is None else log.filter("kind = 'build'").orderBy(F.desc("version")).first()
        return None if row is None else (row.version, row.batch_id)

    def applied(self, batch_id: str) -> bool:
        """Whether the batch was merged since the latest full build. What went
        into an earlier build says nothing about the current star."""
        build = self._last_build()
        if build is None:
            return False
        return batch_id in self._merged(build[0])

    def _merged(self, build: int) -> set[str]:
        """Batches merged into the build of this version; one log row for each."""
        merges = self._log().filter((F.col("kind") == "merge") & (F.col("version") > build))
        return {row.batch_id for row in merges.select("batch_id").collect()}

    def _commit(self, version: int, kind: str, batch_id: str) -> None:
        row = self.spark.createDataFrame([(version, kind, batch_id)], "version int, kind string, batch_id string")
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, LOG))

    def star(self) -> S.Star:
        return S.read_star(self.spark, self.version_dir(self._require()))

    def staged(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.version_dir(self._require()), STAGED_TABLE))

    def _require(self) -> int:
        v = self.current_version()
        if v is None:
            raise RuntimeError(f"no committed star under {self.root}")
        return v

    def rebuild(self, raw: DataFrame, later: DataFrame | None = None) -> S.Star:
        """Commit a full build of ``raw`` as the next version. If the latest build
        was of the same rows, it stays, with what was merged into it since.
        With ``later``, the delivery to be merged next, it only stays if nothing
        else was merged, so a replaced delivery leaves no rows behind."""
        batch_id = batch_fingerprint(raw)
        build = self._last_build()
        if build is not None and build[1] == batch_id:
            if later is None or self._merged(build[0]) <= {batch_fingerprint(later)}:
                return self.star()
        current = self.current_version()
        version = 0 if current is None else current + 1
        write_star(stage_listens(raw), self.version_dir(version))
        self._commit(version, "build", batch_id)
        return self.star()

    def merge(self, new_raw: DataFrame, batch_id: str | None = None) -> S.Star:
        """Merge a later raw batch; the result equals a full build over both.

        Copies are numbered across both batches, dimension survivors are chosen
        over both, and re-sent rows count as further copies. A batch is known by
        its ``batch_id``, or by its content if it has none.
        """
        batch_id = batch_id or batch_fingerprint(new_raw)
        if self.applied(batch_id):
            return self.star()
        version = self._require()
        old_dir = self.version_dir(version)
        old = S.read_star(self.spark, old_dir)
        old_staged = self.spark.read.parquet(os.path.join(old_dir, STAGED_TABLE))

        target = self.version_dir(version + 1)
        new_rows = stage_listen_rows(new_raw)
        near, _ = _part_by_key(old_staged, new_rows)
        old_touched = near.join(new_rows.select(*LISTEN_KEY_COLUMNS).distinct(), LISTEN_KEY_COLUMNS, "left_semi")
        # The renumbered rows (new listens and the stored copies they share a
        # key with) are written once; every table below reads them back.
        delta_path = os.path.join(target, "_renumbered")
        both = old_touched.select(*RAW_LISTEN_COLUMNS).unionByName(new_rows)
        write_table(derive_time_parts(assign_listen_id(number_copies(both))).select(*STAGED_COLUMNS), delta_path)
        renumbered = self.spark.read.parquet(delta_path)
        near, far = _part_by_key(old_staged, renumbered)
        kept = near.join(renumbered.select(*LISTEN_KEY_COLUMNS).distinct(), LISTEN_KEY_COLUMNS, "left_anti")
        staged_path = os.path.join(target, STAGED_TABLE)
        write_table(far.unionByName(kept).unionByName(renumbered).select(*STAGED_COLUMNS), staged_path)

        delta = S.star_from_staged(renumbered)
        tables = {
            "dim_user": old.dim_user.unionByName(delta.dim_user).distinct(),
            "dim_artist": S.first_by(old.dim_artist.unionByName(delta.dim_artist), "artist_id", ["artist_name", "artist_mbids"]),
            "dim_track": S.first_by(
                old.dim_track.unionByName(delta.dim_track),
                "track_id",
                ["track_name", "recording_msid", "recording_mbid", "artist_name", "release_name"],
            ),
            "dim_album": S.first_by(old.dim_album.unionByName(delta.dim_album), "album_id", ["release_name", "artist_name"]),
            "dim_date": old.dim_date.unionByName(delta.dim_date).distinct(),
            "dim_time": old.dim_time.unionByName(delta.dim_time).distinct(),
            "fact_listening_events": S.fact_listening_events(self.spark.read.parquet(staged_path)),
        }
        write_all(tables, target)
        self._commit(version + 1, "merge", batch_id)
        return self.star()
