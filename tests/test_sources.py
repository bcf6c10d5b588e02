"""Landed CSV exports: encoding, quoting, header names, line numbers; CSV hand-off round trip."""

import os

from pyspark.sql import functions as F

from tillroll.operators import cleaning as cl
from tillroll.sources import schemas
from tillroll.sources.tables import read_csv, read_raw_csv, write_csv


def test_dirty_csv_reads_and_cleans(spark, tmp_path):
    # Invented export lines for the test (names, ids and prices are made up).
    text = ('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n'
            '500001,85123A,"x ""y"", z",6,2024-01-02 10:00:00,2.55,13085.0,United Kingdom\n'
            '500001,71053,caf\xe9 mug,6,2024-01-02 10:00:00,3.39,13085.0,\tFrance \n'
            '500002,84406B,NA,8,2024-01-02 11:00:00,2.75,,United Kingdom\n'
            'C500003,84029G,knitted,1,2024-01-02 12:00:00,3.39,13085.0,United Kingdom\n')
    folder = tmp_path / "landing"
    folder.mkdir()
    with open(folder / "pos_20240102_000.csv", "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    raw = read_raw_csv(spark, str(folder))
    rows = {r.line_no: r for r in raw.collect()}
    assert sorted(rows) == [1, 2, 3, 4] and rows[1].source_file == "pos_20240102_000.csv"
    assert rows[1].description == 'x "y", z' and rows[2].description == "café mug"
    assert rows[3].customer_id is None
    clean = {r.line_no: r for r in cl.clean_lines(raw).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[2].country == "France" and clean[1].customer_id == 13085


def test_line_numbers_exact_across_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = ["Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"]
    lines += [f"{600000 + i},A{i % 7},item {i},1,2024-01-03 10:00:00,1.00,{100 + i % 5}.0,UK" for i in range(20000)]
    (folder / "f.csv").write_text("\n".join(lines) + "\n", encoding="iso-8859-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = read_raw_csv(spark, str(folder))
        got = {r.line_no: r.invoice for r in raw.select("line_no", "invoice").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000 and all(got[i + 1] == str(600000 + i) for i in range(20000))


def test_csv_hand_off_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "customer_id bigint, segment string, monetary double")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_sql_over_registered_star_with_bound_snapshot(spark, sf001):
    import datetime as dt

    from tillroll import queries as q
    from tillroll.sources.tables import register_star, run_sql

    register_star(spark, sf001)
    snap = dt.date(2024, 1, 1)
    got = run_sql(spark, """
        SELECT i.customer_id, datediff(:snapshot, to_date(max(i.invoice_date))) AS recency_days
        FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
        WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id""", snapshot=snap)
    base = q.rfm_base(spark, sf001)
    shift = (snap - q._star(spark, sf001).invoices.agg(F.to_date(F.max("invoice_date"))).first()[0]).days - 1
    expected = {r.customer_id: r.recency_days + shift for r in base.collect()}
    assert {r.customer_id: r.recency_days for r in got.collect()} == expected
