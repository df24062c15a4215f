import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import builders as B
from workflux.functions.dates import month_start, parse_utc_timestamp
from workflux.sources.tables import read_table
from workflux.streaming.feeds import ticket_snapshot_stream
from workflux.streaming.landings import applicant_sketches, distinct_applicants_per_month, stored_by_run


def test_a_run_reads_only_its_own_files(spark, tmp_path):
    landed, work = str(tmp_path / "landed"), str(tmp_path / "work")
    B.items(spark, [B.ticket("a"), B.ticket("b")], 1).write.parquet(landed)
    stored_by_run(spark, landed, work)
    B.items(spark, [B.ticket("a")], 2).write.mode("append").parquet(landed)
    items = stored_by_run(spark, landed, work)
    assert sorted((r.run_id, r.GUID) for r in items.collect()) == [(1, "a"), (1, "b"), (2, "a")]
    run = items.where("run_id = 2")
    assert len({r.file for r in run.select(F.input_file_name().alias("file")).collect()}) == 1
    plan = run._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan and "DataFilters: []" in plan


def test_a_run_whose_record_comes_late_is_applied(spark, data_dir, tmp_path):
    folder, log = os.path.join(data_dir, "sf0.001"), str(tmp_path / "run1.parquet")
    runs = pq.read_table(os.path.join(folder, "refresh_runs.parquet"))
    pq.write_table(runs.filter(pc.field("run_id") < 7), log)
    stream = lambda work: ticket_snapshot_stream(spark, folder, run_log=str(tmp_path / "run[0-9].parquet"), work=str(tmp_path / work))
    before = stream("s").count()
    pq.write_table(runs.filter(pc.field("run_id") >= 7), str(tmp_path / "run2.parquet"))
    got, whole = stream("s"), stream("whole")
    assert before <= got.count() == whole.count()
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_applicant_estimates_are_close(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, folder, "ticket_items").select(month_start(parse_utc_timestamp("Created")).alias("month"), "applicantId").dropna()
    exact = {r.month: r.n for r in rows.groupBy("month").agg(F.countDistinct("applicantId").alias("n")).collect()}
    got = {r.month: r.applicants for r in distinct_applicants_per_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_old_landings_are_not_sketched_again(spark, tmp_path):
    landed, work = str(tmp_path / "landed"), str(tmp_path / "work")
    B.items(spark, [B.ticket("a", applicantId=1), B.ticket("b", applicantId=2), B.ticket("c", applicantId=None), B.ticket("d", Created="?")], 1).coalesce(1).write.parquet(landed)
    assert [tuple(r)[1] for r in distinct_applicants_per_month(spark, "", landed, work).collect()] == [2]
    B.items(spark, [B.ticket("a", applicantId=1), B.ticket("e", applicantId=3)], 2).coalesce(1).write.mode("append").parquet(landed)
    assert [tuple(r)[1] for r in distinct_applicants_per_month(spark, "", landed, work).collect()] == [3]
    own = [r[0] for r in applicant_sketches(spark, landed, work).select(F.hll_sketch_estimate("applicants")).collect()]
    assert own == [2, 2]
