"""Streaming ingest: files landing one by one, a redelivered file and a restart give the batch results."""

import os
import time

from oracle import assert_same, duckdb_frame
from pyspark.sql import functions as F

from tillroll import queries as q
from tillroll.operators import cleaning as cl
from tillroll.plans import ingest as ing
from tillroll.sources.tables import read_raw_lines
from tillroll.streaming.landing import LandingProcessor, run_until_caught_up


def _land(spark, raw, day_rows, folder, name):
    path = os.path.join(folder, name)
    raw.where(F.col("source_file").isin(day_rows)).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    time.sleep(1.1)  # distinct modification times keep landing order


def test_stream_matches_batch(spark, sf001, tmp_path):
    raw = read_raw_lines(spark, sf001)
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    state = str(tmp_path / "state")
    thirds = [files[: len(files) // 3], files[len(files) // 3: 2 * len(files) // 3], files[2 * len(files) // 3:]]
    _land(spark, raw, thirds[0], landing, "a")
    _land(spark, raw, thirds[1], landing, "b")
    run_until_caught_up(spark, landing, state)
    # A restart later: one earlier file lands again, plus the rest.
    _land(spark, raw, thirds[0][:1], landing, "c_redelivered")
    _land(spark, raw, thirds[2], landing, "d")
    proc = run_until_caught_up(spark, landing, state)
    batch_clean = cl.clean_lines(raw, keep_order_cols=False)
    assert_same(proc.clean_lines(spark).select(*batch_clean.columns).toPandas(), batch_clean.toPandas())
    assert_same(proc.daily_totals(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_DAILY_REVENUE_SQL))
    assert_same(proc.customer_purchases(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_LAST_PURCHASE_SQL))
    bad = proc.quarantine(spark)
    assert bad.count() == cl.quarantine(raw).count()


def test_batches_read_only_their_own_days_and_retries_count_once(spark, sf001, tmp_path):
    raw = read_raw_lines(spark, sf001)
    first, second = (raw.where(F.col("source_file") == name) for name in
                     [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").limit(2).collect()])
    proc = LandingProcessor(str(tmp_path))
    proc.process(first, 0)
    once = sorted(map(tuple, proc.daily_totals(spark).collect()))
    proc.process(first, 0)  # stopped before the stream noted its progress
    assert sorted(map(tuple, proc.daily_totals(spark).collect())) == once
    written = {os.path.join(at, name) for at, _, names in os.walk(tmp_path) for name in names}
    proc.process(second, 1)
    assert written <= {os.path.join(at, name) for at, _, names in os.walk(tmp_path) for name in names}
    known = proc._history(spark, "day_orders", spark.createDataFrame([(once[0][0],)], "invoice_day date"), "invoice_day", 1)
    scan = known._jdf.queryExecution().executedPlan().toString()
    assert "invoice_day" in scan.split("PartitionFilters: [")[1].split("]")[0]
    expected = cl.clean_lines(first.unionByName(second)).where(F.col("invoice_no").isNotNull())
    assert sum(r.lines for r in proc.daily_totals(spark).collect()) == expected.count()


def test_stream_queries_match_reference(spark, sf001):
    assert_same(q.streaming_ingest(spark, sf001).toPandas(), duckdb_frame(sf001, ing.CLEAN_RAW_LINES_SQL))
    assert_same(q.streaming_daily_revenue(spark, sf001).toPandas(), duckdb_frame(sf001, ing.STREAMING_DAILY_REVENUE_SQL))
    assert_same(q.streaming_last_purchase(spark, sf001).toPandas(), duckdb_frame(sf001, ing.STREAMING_LAST_PURCHASE_SQL))


def test_waiting_files_share_a_batch(spark, sf001, tmp_path):
    lines = read_raw_lines(spark, sf001)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    lines.repartition(12).write.parquet(landing)
    proc = run_until_caught_up(spark, landing, state)
    assert spark.read.parquet(f"{state}/_batches").count() == 1
    changes = proc._read(spark, "day_changes")  # each landed file has its own change of a day's totals
    assert changes.count() == changes.select("source_file", "invoice_day").distinct().count() > changes.select("invoice_day").distinct().count()
    assert_same(proc.daily_totals(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_DAILY_REVENUE_SQL))
    assert_same(proc.customer_purchases(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_LAST_PURCHASE_SQL))
    for table in ("clean", "day_orders", "customer_orders"):  # no task wrote a file into every folder
        assert all(sum(name.endswith(".parquet") for name in names) <= 1 for _, _, names in os.walk(f"{state}/{table}"))


def test_batch_sums_up_orders_once_and_checkpoints_no_lines(spark, sf001, tmp_path, monkeypatch):
    lines, saved = read_raw_lines(spark, sf001), []
    checkpoint = type(lines).checkpoint
    monkeypatch.setattr(type(lines), "checkpoint", lambda df, eager=True: saved.append(df.columns) or checkpoint(df, eager))
    proc = LandingProcessor(str(tmp_path))
    proc.process(lines, 0)
    assert saved and not any({"line_no", "description"} & set(columns) for columns in saved)
    assert_same(proc.daily_totals(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_DAILY_REVENUE_SQL))
    assert_same(proc.customer_purchases(spark).toPandas(), duckdb_frame(sf001, ing.STREAMING_LAST_PURCHASE_SQL))
