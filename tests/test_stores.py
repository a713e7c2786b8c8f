"""Stores, record commits, the streaming summary and the whole batch."""

import datetime
import glob
import os
import tempfile

import pyarrow.parquet as pq
from compare import assert_same

from helixbatch import schemas
from helixbatch.operators.alignment_stats import REGION_ALIGNMENTS_SQL
from helixbatch.plans import batch, jobs
from helixbatch.plans.tables import Inputs
from helixbatch.sinks import stores
from helixbatch.sources import records
from helixbatch.streaming import summary_stream


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_alignment_store_order_and_run_replacement(spark):
    contigs = spark.createDataFrame([("chr1", 1), ("chr2", 2)], "contig string, ordinal int")
    rows = [
        ("A", "r1", "chr2", 5), ("A", "r2", "chr1", 9), ("A", "r3", None, None), ("A", "r4", "chrX", 1),
        ("A", "r5", "chr1", 2), ("B", "s1", "chr1", 1), ("B", "s2", "chr2", None),
    ]
    df = spark.createDataFrame(rows, "run_id string, read_id string, contig string, pos bigint")
    path = os.path.join(_fresh("store"), "alignments")
    stores.write_sorted_by_run(df, contigs, path, partitions=3)
    files = sorted(glob.glob(os.path.join(path, "run_id=A", "*.parquet")))
    order = [r for f in files for r in pq.read_table(f).column("read_id").to_pylist()]
    assert order == ["r5", "r2", "r1", "r4", "r3"]
    stores.write_sorted_by_run(df.where("run_id = 'B' and read_id = 's1'"), contigs, path)
    back = spark.read.schema("read_id string, contig string, pos bigint, run_id string").parquet(path)
    assert back.where("run_id = 'A'").count() == 5 and back.where("run_id = 'B'").count() == 1


def test_commit_is_idempotent(spark, sf001):
    inp = Inputs(spark, sf001)
    folder = os.path.join(_fresh("records"), "samples")
    fresh = jobs.metrics_from_alignments(spark, sf001)
    stores.commit_records(fresh, inp.metric_records, folder)
    once = records.summary_rows(stores.record_files(spark, inp.metric_records, folder)).count()
    stores.commit_records(fresh, inp.metric_records, folder)
    twice = records.summary_rows(stores.record_files(spark, inp.metric_records, folder)).count()
    existing = records.summary_rows(inp.metric_records).count()
    assert once == twice == existing + fresh.count()
    back = records.summary_rows(stores.record_files(spark, inp.metric_records, folder)).join(fresh.select("sample_id"), "sample_id", "left_semi")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in fresh.collect())


def test_stream_keeps_latest_and_restarts_without_duplicates(spark):
    src = _fresh("stream-src")
    t0 = datetime.datetime(2026, 3, 1)

    def rec(run, ts):
        return f'{{"sample_id": "{run}", "total_reads": {int(ts)}, "timestamp": {ts}}}'

    def drop(name, rows):
        df = spark.createDataFrame(rows, schemas.TEXT_FILES.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, name))

    drop("b1", [("metrics/samples/A.json", t0, rec("A", 10.0)), ("metrics/samples/B.json", t0, rec("B", 5.0))])
    target = os.path.join(_fresh("stream-out"), "latest")
    ckpt = target + "-checkpoint"
    stream = summary_stream.record_table_stream(spark, src + "/*")
    summary_stream.run_latest_summary(stream, target, ckpt)
    # A late record with an older timestamp, and a newer one for B.
    drop("b2", [("metrics/samples/A (copy).json", t0, rec("A", 3.0)), ("metrics/samples/B (copy).json", t0, rec("B", 9.0))])
    summary_stream.run_latest_summary(summary_stream.record_table_stream(spark, src + "/*"), target, ckpt)
    summary_stream.run_latest_summary(summary_stream.record_table_stream(spark, src + "/*"), target, ckpt)
    got = {r.sample_id: r.total_reads for r in summary_stream.read_latest_summary(spark, target).collect()}
    assert got == {"A": 10, "B": 9}


def test_batch_restart_completes_nothing_new(spark, sf0001):
    out = batch.BatchFolders(_fresh("batch"))
    inp = Inputs(spark, sf0001)
    first = {r.run_id: r.outcome for r in batch.run_batch(spark, inp, out, now=1.0).collect()}
    second = {r.run_id: r.outcome for r in batch.run_batch(spark, inp, out, now=2.0).collect()}
    assert set(first) == set(second)
    for run, o in first.items():
        assert second[run] == ("failed" if o == "failed" else "skipped")
    summary = stores.read_summary(spark, out.summary_parquet)
    done = {r.sample_id for r in summary.collect()}
    assert {r for r, o in first.items() if o == "completed"} <= done
    csv = glob.glob(os.path.join(out.summary_csv, "*.csv"))
    assert len(csv) == 1
    with open(csv[0]) as fh:
        assert fh.readline().strip().split(",") == schemas.METRIC_NAMES


def test_region_read_from_store_prunes_and_matches(spark, sf001):
    region = jobs.region_alignments(spark, sf001)
    assert_same(region, sf001, REGION_ALIGNMENTS_SQL)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(region._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all(x in pushed[0] for x in ("EqualTo(contig,chr2)", "LessThanOrEqual(pos,15000)", "GreaterThanOrEqual(ref_end,1001)"))


def test_alignments_are_stored_once(spark, sf0001):
    first, again = (set(jobs.alignment_store(spark, sf0001).inputFiles()) for _ in range(2))
    assert first and first == again
