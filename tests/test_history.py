"""Customers at many dates: reference SQL, recomputation at single dates, and the laws between snapshots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_frame, rows_of
from tillroll import queries as q
from tillroll.plans import features as feat
from tillroll.plans import history as hist
from tillroll.sources.tables import Star


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(q.churn_history, hist.CHURN_HISTORY_SQL), (q.segment_migration, hist.SEGMENT_MIGRATION_SQL)],
                         ids=["churn_history", "segment_migration"])
def test_matches_reference_sql(spark, data_root, table_set, query, sql):
    base = f"{data_root}/{table_set}"
    assert_same(query(spark, base).toPandas(), duckdb_frame(base, sql))


def test_first_days():
    day = dt.date
    assert hist.first_days(day(2021, 11, 30), day(2022, 2, 1)) == [day(2021, 12, 1), day(2022, 1, 1), day(2022, 2, 1)]
    assert hist.first_days(day(2021, 1, 1), day(2021, 9, 30), 3) == [day(2021, 4, 1), day(2021, 7, 1)]
    assert hist.first_days(day(2021, 5, 2), day(2021, 5, 31)) == []


def test_later_sales_change_no_earlier_features(spark, sf001):
    star = Star.load(spark, sf001)
    history = hist.churn_history(star.invoice_items, star.invoices).drop("churned_next").checkpoint()
    snapshots = [row[0] for row in history.select("snapshot").distinct().orderBy("snapshot").collect()]
    for snapshot in (snapshots[0], snapshots[len(snapshots) // 2], snapshots[-1]):
        known = star.invoices.where(F.col("invoice_date") < F.lit(snapshot))
        base = feat.customer_base(star.invoice_items, known, snapshot)
        expected = base.join(feat.behaviour_features(base), "customer_id").drop("first_purchase", "last_purchase")
        at = history.where(F.col("snapshot") == snapshot).select(expected.columns)
        assert sorted(rows_of(at.toPandas())) == sorted(rows_of(expected.toPandas()))


def test_segments_add_up(spark, sf001):
    moves = q.segment_migration(spark, sf001).toPandas()
    snapshots = sorted(moves.snapshot.unique())
    totals = {s: moves[moves.snapshot == s].groupby("to_segment").customers.sum().to_dict() for s in snapshots}
    for before, after in zip(snapshots, snapshots[1:]):
        left = moves[(moves.snapshot == after) & (moves.from_segment != hist.NEWCOMER)].groupby("from_segment").customers.sum()
        assert left.to_dict() == totals[before]
    assert set(moves[moves.snapshot == snapshots[0]].from_segment) == {hist.NEWCOMER}
    assert totals[snapshots[-1]] == {row.segment: row.customers for row in q.segment_distribution(spark, sf001).collect()}


def test_without_invoices_there_is_no_history(spark, sf001):
    star = Star.load(spark, sf001)
    for plan in (hist.churn_history, hist.segment_migration):
        assert plan(star.invoice_items, star.invoices.limit(0)).count() == 0
