import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import types as T

import builders as B
from workflux.plans import tickets
from workflux.plans.tickets import ticket_work_items
from workflux.schemas import REFRESH_RUNS
from workflux.sources.tables import read_table
from workflux.streaming.feeds import ticket_snapshot_stream
from workflux.streaming.snapshots import newest_per_key

SMALL = T.StructType([T.StructField("guid", T.StringType()), T.StructField("title", T.StringType()),
                      T.StructField("run_id", T.LongType())])
SNAPSHOT = "run_id long, guid string, title string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_newest_per_key_takes_latest_run_and_keeps_null(spark):
    rows = [(1, "a", "a1"), (1, "b", "b1"), (3, "b", None), (3, "c", "c3"), (2, "a", "a2")]
    out = newest_per_key(spark.createDataFrame(rows, "run_id long, guid string, title string"))
    assert _rows(out.select("guid", "title")) == [("a", "a2"), ("b", None), ("c", "c3")]


BATCHES = {1: [("a", "a1"), ("b", "b1")], 2: [("a", "a2"), ("d", "d2")], 3: [("b", "b3"), ("a", None)]}
APPLIED = {"a": None, "b": "b3", "d": "d2", "z": "old"}


def test_runs_added_to_a_rewritten_log_are_applied(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="rewritten-", dir="/tmp")
    log = pq.read_table(os.path.join(folder, "refresh_runs.parquet"))
    path = os.path.join(work, "runs.parquet")
    pq.write_table(log.filter(pc.field("run_id") <= 3), path)
    ticket_snapshot_stream(spark, folder, run_log=work + "/run[s].parquet", work=work + "/s")
    pq.write_table(log, path)
    got = ticket_snapshot_stream(spark, folder, run_log=work + "/run[s].parquet", work=work + "/s")
    _same(got, ticket_snapshot_stream(spark, folder, work=work + "/whole"))
