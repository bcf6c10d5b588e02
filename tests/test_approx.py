"""Approximate reports against exact answers, within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from tillroll import queries as q


def test_monthly_distinct_estimates(spark, sf001):
    est = {r.month: r for r in q.approx_monthly_customers(spark, sf001).collect()}
    inv = q._star(spark, sf001).invoices.where(F.col("customer_id").isNotNull())
    exact = {r.month: r for r in inv.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("customer_id").alias("c"), F.countDistinct("invoice_no").alias("o")).collect()}
    assert set(est) == set(exact)
    for m, r in exact.items():
        assert abs(est[m].customers_estimate - r.c) <= 0.02 * r.c
        assert abs(est[m].orders_estimate - r.o) <= 0.02 * r.o


def test_quintiles_within_rank_error(spark, sf001):
    base = q.customer_base(spark, sf001).toPandas()
    n = len(base)
    for r in q.approx_rfm_quintiles(spark, sf001).collect():
        vals = np.sort(base[r.metric].astype(float).to_numpy())
        lo = np.searchsorted(vals, r.value, "left") + 1
        hi = np.searchsorted(vals, r.value, "right")
        target = r.q * n
        assert lo <= hi and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_bounds(spark, sf001):
    items = q._star(spark, sf001).invoice_items
    total = items.agg(F.sum("quantity")).first()[0]
    exact = {r.stock_code: r.s for r in items.groupBy("stock_code").agg(F.sum("quantity").alias("s")).collect()}
    got = {r.stock_code: r.units_estimate for r in q.approx_top_products(spark, sf001).collect()}
    for c, v in exact.items():
        if v >= 0.01 * total:
            assert c in got
    for c, e in got.items():
        assert exact[c] >= 0.009 * total and exact[c] - 0.001 * total <= e <= exact[c]
