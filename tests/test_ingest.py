"""Cleaning, star building and merges: reference SQL on sf0.01 and the odd tables, plus the load laws."""

import os

import pytest
from pyspark.sql import functions as F
from tillroll import queries as q
from tillroll.operators import cleaning as cl
from tillroll.plans import ingest as ing
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_raw_lines


RAW_COLS = ["source_file", "line_no", "landed_at", "invoice", "stockcode", "description", "quantity",
            "invoicedate", "price", "customer_id", "country"]


def _raw(spark, rows):
    import datetime as dt
    t = dt.datetime(2024, 1, 2, 2, 0)
    return spark.createDataFrame([(f, n, t, *rest) for f, n, *rest in rows],
                                 "source_file string, line_no bigint, landed_at timestamp, invoice string, "
                                 "stockcode string, description string, quantity string, invoicedate string, "
                                 "price string, customer_id string, country string")


def test_edge_lines(spark):
    # Export lines made up for the test, one or more per cleaning rule.
    rows = [
        ("f", 1, "100", "A1", ' x "y", z ', "3", "2024-01-01 10:00:00", "0.001", "13085.0", "\tUnited Kingdom "),
        ("f", 2, "C100", "A1", "d", "1", "2024-01-01 10:00:00", "1.00", "13085.0", "UK"),
        ("f", 3, "c100", "A1", "NA", "1", "2024-01-01 10:00:00", "1.00", " 13085", "UK"),
        ("f", 4, None, "A1", "d", "1", "2024-01-01 10:00:00", "1.00", "13085", "UK"),
        ("f", 5, "101", "A1", "d", "0", "2024-01-01 10:00:00", "1.00", "13085", "UK"),
        ("f", 6, "101", "A1", "d", "abc", "2024-01-01 10:00:00", "1.00", "13085", "UK"),
        ("f", 7, "101", "A1", "d", "NaN", "2024-01-01 10:00:00", "1.00", "13085", "UK"),
        ("f", 8, "101", "A1", "d", "1,5", "2024-01-01 10:00:00", "1.00", "13085", "UK"),
        ("f", 9, "101", "A1", "d", "1", "2024-02-30 10:00:00", "1.00", "13085", "UK"),
        ("f", 10, "101", "A1", "d", "1", "31/01/2024 10:15", "1.00", "13085", "UK"),
        ("f", 11, "C102", "A1", "d", "1", "2024-01-01 10:00:00", "1.00", None, "UK"),
        ("f", 12, "101", "A1", "d", "1", "2024-01-01 10:00:00", "1.00", "#REF!", "UK"),
        ("f", 13, "101", "A1", "d", "2", "2024-01-01 10:00:00", "2.675", "abc", "UK"),
        ("f", 1, "100", "A1", ' x "y", z ', "3", "2024-01-01 10:00:00", "0.001", "13085.0", "\tUnited Kingdom "),
    ]
    raw = _raw(spark, rows)
    clean = {r.line_no: r for r in cl.clean_lines(raw, keep_order_cols=False).collect()}
    assert sorted(clean) == [1, 3, 4]
    assert clean[1].description == 'x "y", z' and str(clean[1].unit_price) == "0.00" and clean[1].customer_id == 13085
    assert clean[1].country == "United Kingdom"
    assert clean[3].description == "Unknown" and clean[3].invoice_no == "c100"
    assert clean[4].invoice_no is None
    reasons = {r.line_no: r.reason for r in cl.quarantine(raw).collect()}
    assert reasons == {2: "cancelled", 5: "bad_quantity_or_price", 6: "bad_quantity_or_price",
                       7: "bad_quantity_or_price", 8: "bad_quantity_or_price", 9: "bad_date", 10: "bad_date",
                       11: "missing_customer", 12: "missing_customer", 13: "missing_customer"}
    steps = {r.step: r.rows for r in cl.audit(raw).collect()}
    assert steps["read"] == 14 and steps["redelivered"] == 1 and steps["kept"] == 3
    assert steps["read"] == sum(v for k, v in steps.items() if k != "read")


def test_quarantine_and_clean_partition_the_lines(spark, sf001):
    raw = read_raw_lines(spark, sf001)
    distinct = raw.select("source_file", "line_no").distinct()
    clean = cl.clean_lines(raw).select("source_file", "line_no")
    bad = cl.quarantine(raw).select("source_file", "line_no")
    assert clean.count() + bad.count() == distinct.count()
    assert clean.join(bad, ["source_file", "line_no"]).count() == 0


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder)
            for name in names if name.endswith(".parquet")}


def test_merges_are_idempotent_and_write_only_new_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "star")
    first = {r.table_name: r for r in q.incremental_load(spark, sf001, out).collect()}
    assert all(r.rows_after == r.rows_before + r.rows_added for r in first.values())
    store = TableStore(spark, out)
    written = sum(spark.read.parquet(*[path for path in _files(out) if "/invoice_items/" in path]).groupBy().count().first())
    assert written == first["invoice_items"].rows_added > 0
    before = _files(out)
    second = {r.table_name: r.rows_added for r in q.incremental_load(spark, sf001, out).collect()}
    assert second == {"customers": 0, "products": 0, "invoices": 0, "invoice_items": 0}
    assert before.items() <= _files(out).items()
    ids = store.read("invoice_items")
    assert ids.select("id").distinct().count() == ids.count() == first["invoice_items"].rows_after
    assert ids.where(F.col("invoice_no").isNull()).count() == 0


@pytest.mark.parametrize("upsert", [q.upsert_customers, q.upsert_products, q.append_invoice_items, q.upsert_invoices],
                         ids=lambda f: f.__name__)
def test_reports_open_a_star_after_each_upsert(spark, sf001, tmp_path, upsert):
    out = str(tmp_path / "star")
    q.load_star_from_raw(spark, sf001, out)
    revenue = q.monthly_revenue(spark, out).orderBy("month").collect()
    n = upsert(spark, sf001, out).count()
    assert upsert(spark, sf001, out).count() == n > 0
    assert q.monthly_revenue(spark, out).orderBy("month").collect() == revenue
    assert TableStore(spark, out).read("quarantine").count() > 0


def test_load_rerun_gives_same_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "star")
    a = {r.table_name: r.rows for r in q.load_star_from_raw(spark, sf001, out).collect()}
    b = {r.table_name: r.rows for r in q.load_star_from_raw(spark, sf001, out).collect()}
    assert a == b
    assert TableStore(spark, out).latest_version() == 2


def test_many_landed_lines_are_grouped_in_many_tasks(spark, sf001, monkeypatch):
    raw = read_raw_lines(spark, sf001)
    monkeypatch.setattr(cl, "LINES_PER_TASK", 1000)
    lines = cl.distinct_lines(raw)
    assert lines.rdd.getNumPartitions() >= raw.count() / 1000
    assert lines.count() == raw.select("source_file", "line_no").distinct().count()


def test_load_sorts_and_checkpoints_only_columns_of_the_items(spark, sf001, tmp_path, monkeypatch):
    raw, saved = read_raw_lines(spark, sf001), []
    checkpoint = type(raw).checkpoint
    monkeypatch.setattr(type(raw), "checkpoint", lambda df, eager=True: saved.append(df.columns) or checkpoint(df, eager))
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    ing.load_star(raw, TableStore(spark, str(tmp_path)))
    assert saved and not any({"description", "country", "invoicedate"} & set(columns) for columns in saved)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held  # the classified lines are let go


def test_missing_values_are_looked_up_in_a_set(spark, sf001):
    plan = cl.classify(read_raw_lines(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert " INSET " in plan and " IN (" not in plan


def test_kept_clean_lines_have_no_landed_text(spark, sf001):
    kept = ing.classified_lines(read_raw_lines(spark, sf001))
    assert kept.where("reason is null and coalesce(invoice, description, price) is not null").isEmpty()
    assert not kept.where("reason is not null and price is not null").isEmpty()
    kept.unpersist()
