"""Product recommendations: reference SQL, and what they never do."""

import pytest

from oracle import assert_same, duckdb_frame
from tillroll import queries as q
from tillroll.plans import recommend as rec
from tillroll.sources.tables import Star


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    assert_same(q.recommend_products(spark, base).toPandas(), duckdb_frame(base, rec.RECOMMEND_PRODUCTS_SQL), abs_tol=2e-6)


def test_small_baskets(spark):
    bought = [(1, "cup"), (1, "jug"), (2, "cup"), (2, "jug"), (2, "pan"), (3, "cup"), (4, "rug"), (5, "POST"), (None, "tin"), (None, "cup")]
    invoices = spark.createDataFrame([(f"i{i}", customer) for i, (customer, _) in enumerate(bought)], "invoice_no string, customer_id long")
    items = spark.createDataFrame([(f"i{i}", code) for i, (_, code) in enumerate(bought)], "invoice_no string, stock_code string")
    expected = [(1, 1, "pan", round(1 / 3 ** 0.5 + 1 / 2 ** 0.5, 6)), (3, 1, "jug", round(2 / 6 ** 0.5, 6)), (3, 2, "pan", round(1 / 3 ** 0.5, 6))]
    for lines in (items, items.union(items)):  # a further copy of a line changes nothing
        assert sorted(map(tuple, rec.recommend_products(lines, invoices).collect())) == expected
    assert [row.stock_code for row in rec.recommend_products(items, invoices, n=1).orderBy("customer_id").collect()] == ["pan", "jug"]


def test_nobody_is_offered_what_they_have(spark, sf001):
    star = Star.load(spark, sf001)
    bought = star.invoice_items.join(star.invoices, "invoice_no")
    assert q.recommend_products(spark, sf001).join(bought, ["customer_id", "stock_code"]).count() == 0


def test_without_sales_nothing_is_offered(spark, sf001):
    star = Star.load(spark, sf001)
    assert rec.recommend_products(star.invoice_items.limit(0), star.invoices).count() == 0


def test_scores_are_ranked_before_they_are_shuffled(spark, sf001, monkeypatch):
    expected = sorted(map(tuple, q.recommend_products(spark, sf001).collect()))
    monkeypatch.setattr(rec, "MOST_PER_TASK", 1 << 12)  # many groups of customers and parts of the catalogue
    found = q.recommend_products(spark, sf001)
    assert sorted(map(tuple, found.collect())) == expected
    # The last stages join tables of one row for each customer, product or result, never purchases with likenesses.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "sum(likeness" not in plan
