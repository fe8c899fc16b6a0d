"""Merges and reruns that must not lose rows, and input that must not stop a job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from spinlog.plans.merge import ListenStore
from spinlog.session import shared_dir, stable_job_dir
from spinlog.sources.tables import export_csv, read_csv
from spinlog.streaming.parse import parse_listens
from tests.rows import at, listen, raw_frame

A = listen(at(2024, 1, 1), "u1", "A", None, None, "r1", "T1")
B = listen(at(2024, 1, 2), "u2", "B", None, None, "r2", "T2")
C = listen(at(2024, 1, 3), "u3", "C", None, None, "r3", "T3")


def test_a_batch_equal_to_the_base_is_merged_as_copies(spark, scratch):
    store = ListenStore(spark, scratch)
    store.rebuild(raw_frame(spark, [A, B]))
    assert store.merge(raw_frame(spark, [A, B])).fact.count() == 4
    assert store.merge(raw_frame(spark, [A, B])).fact.count() == 4  # the same batch again


def test_a_batch_is_merged_again_into_a_new_build(spark, scratch):
    store = ListenStore(spark, scratch)
    store.rebuild(raw_frame(spark, [A]))
    store.merge(raw_frame(spark, [C]))
    store.rebuild(raw_frame(spark, [A, B]))
    assert store.merge(raw_frame(spark, [C])).fact.count() == 3
    assert store.rebuild(raw_frame(spark, [A])).fact.count() == 1  # back to the first base


def test_job_folders_do_not_depend_on_the_application(spark):
    own = spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) in own and os.path.basename(own) not in shared_dir(spark)
    assert stable_job_dir(spark, "job", "input") == stable_job_dir(spark, "job", "input")


@pytest.mark.parametrize(
    ("body", "error", "time"),
    [
        ('{"user_name":"a","listened_at":1719800000}', False, dt.datetime(2024, 7, 1, 2, 13, 20)),
        ('{"user_name":"a"} junk', True, None),
        ('{"user_name":"a"}{"user_name":"b"}', True, None),
        ('{"user_name":"a"},{"user_name":"b"}', True, None),
        ("{'user_name':'a'}", True, None),
        ("null", True, None),
        ("", True, None),
        (None, True, None),
        ('{"user_name":"a","listened_at":1719800000000000}', False, None),
        ('{"user_name":"a","listened_at":1e30}', False, None),
        ('{"user_name":"a","listened_at":"soon"}', True, None),
    ],
)
def test_every_message_body_gives_one_row(spark, body, error, time):
    rows = parse_listens(spark.createDataFrame([(0, 1, body)], "kafka_partition int, msg_offset long, value string")).collect()
    assert [(r.parse_error, r.listened_at) for r in rows] == [(error, time)]


def test_a_line_break_in_a_name_stays_in_its_csv_row(spark, scratch):
    rows = [("two\nlines", 1), ('a "quoted" name', 2)]
    export_csv(spark.createDataFrame(rows, "name string, n int"), scratch + "/report")
    assert sorted((r.name, int(r.n)) for r in read_csv(spark, scratch + "/report").collect()) == sorted(rows)
