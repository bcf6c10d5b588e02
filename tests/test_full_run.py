"""The whole run: its customers against the merged star, its outputs, and a second run over the same landed data."""

import os

from tillroll import full_run as run
from tillroll import queries as q
from tillroll.sources.store import RunLog, TableStore
from tillroll.sources.tables import Star

FEATURES = ["customer_id", "recency", "frequency", "monetary", "segment", "churned"]


def test_full_run_and_rerun(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = run.full_run(spark, sf001, out, maxIter=3)
    lines = Star.load(spark, out).invoice_items.count()
    rows = first.toPandas()
    expected = q.customer_feature_table(spark, out)
    assert first.select(FEATURES).exceptAll(expected.select(FEATURES)).count() == 0 and len(rows) == expected.count()
    assert rows.churn_probability.between(0, 1).all() and not rows.isna().any().any()
    actions = {"Champions": "reward_loyalty", "Loyal Customers": "grow_basket", "At Risk": "win_back", "Lost": "low_cost_reactivation"}
    assert (rows.cluster_name.map(actions) == rows.action).all()
    assert lines > Star.load(spark, sf001).invoice_items.count()
    folder = RunLog(spark, out).latest()
    assert {report.__name__ for report in run.REPORTS} < set(os.listdir(f"{folder}/reports"))
    store = TableStore(spark, out)
    assert all(store.has(name) for name in ("quarantine", "cleaning_audit", "customer_features", "weekly_features"))
    again = run.full_run(spark, sf001, out, maxIter=3)
    assert Star.load(spark, out).invoice_items.count() == lines
    assert again.select(FEATURES).exceptAll(first.select(FEATURES)).count() == 0
