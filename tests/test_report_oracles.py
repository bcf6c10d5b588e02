"""Reports and feature tables against their reference SQL in DuckDB, on the sf0.01 and odd tables."""

import pytest

from oracle import assert_same, duckdb_frame
from tillroll import queries as q
from tillroll.plans import features as fe
from tillroll.plans import reports as rep

PAIRS = [
    (q.monthly_revenue, rep.MONTHLY_REVENUE_SQL),
    (q.top_customers, rep.TOP_CUSTOMERS_SQL),
    (q.revenue_by_country, rep.REVENUE_BY_COUNTRY_SQL),
    (q.top_export_countries, rep.TOP_EXPORT_COUNTRIES_SQL),
    (q.top_products, rep.TOP_PRODUCTS_SQL),
    (q.top_descriptions, rep.TOP_DESCRIPTIONS_SQL),
    (q.monthly_aov, rep.MONTHLY_AOV_SQL),
    (q.purchase_frequency, rep.PURCHASE_FREQUENCY_SQL),
    (q.revenue_by_weekday, rep.REVENUE_BY_WEEKDAY_SQL),
    (q.orders_by_weekday, rep.ORDERS_BY_WEEKDAY_SQL),
    (q.revenue_by_hour, rep.REVENUE_BY_HOUR_SQL),
    (q.new_vs_returning, rep.NEW_VS_RETURNING_SQL),
    (q.cohort_retention, rep.COHORT_RETENTION_SQL),
    (q.order_count_distribution, rep.ORDER_COUNT_DISTRIBUTION_SQL),
    (q.rfm_base, rep.RFM_BASE_SQL),
    (q.rfm_histograms, rep.RFM_HISTOGRAMS_SQL),
    (q.year_over_year, rep.YEAR_OVER_YEAR_SQL),
    (q.load_summary, rep.LOAD_SUMMARY_SQL),
    (q.transactions_view, rep.TRANSACTIONS_VIEW_SQL),
    (q.reconcile_revenue_totals, rep.RECONCILE_REVENUE_TOTALS_SQL),
    (q.customer_base, fe.CUSTOMER_BASE_SQL),
    (q.behaviour_features, fe.BEHAVIOUR_FEATURES_SQL),
    (q.churn_labels, fe.CHURN_LABELS_SQL),
    (q.churn_summary, fe.CHURN_SUMMARY_SQL),
    (q.rfm_scores, fe.RFM_SCORES_SQL),
    (q.rule_segments, fe.RULE_SEGMENTS_SQL),
    (q.segment_distribution, fe.SEGMENT_DISTRIBUTION_SQL),
    (q.customer_feature_table, fe.CUSTOMER_FEATURES_SQL),
    (q.overview_kpis, fe.OVERVIEW_KPIS_SQL),
    (q.weekly_series, fe.WEEKLY_SERIES_SQL),
    (q.weekly_feature_table, fe.WEEKLY_FEATURES_SQL),
    (q.weekly_features_by_country, fe.WEEKLY_FEATURES_BY_COUNTRY_SQL),
    (q.series_span, fe.SERIES_SPAN_SQL),
    (q.recent_weeks, fe.RECENT_WEEKS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, data_root, table_set, query, sql):
    base = f"{data_root}/{table_set}"
    assert_same(query(spark, base).toPandas(), duckdb_frame(base, sql))


def test_revenue_totals_agree(spark, sf001):
    rows = q.reconcile_revenue_totals(spark, sf001).collect()
    assert len({r.total_revenue for r in rows}) == 1
    assert {r.grouping for r in rows} == {"all", "month", "week", "weekday", "hour", "customer", "product"}


def test_new_plus_returning_equals_monthly_customers(spark, sf001):
    nvr = {r.month: r.new_customers + r.returning_customers for r in q.new_vs_returning(spark, sf001).collect()}
    inv = q._star(spark, sf001).invoices
    from pyspark.sql import functions as F
    per = {r.month: r.n for r in inv.where(F.col("customer_id").isNotNull())
           .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
           .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert nvr == per


def test_cohort_m0_equals_new_customers(spark, sf001):
    m0 = {r.cohort_month: r.m0 for r in q.cohort_retention(spark, sf001).collect()}
    new = {r.month: r.new_customers for r in q.new_vs_returning(spark, sf001).collect() if r.new_customers}
    assert m0 == new


@pytest.mark.parametrize("query,sql", [(q.behaviour_features, fe.BEHAVIOUR_FEATURES_SQL),
                                       (q.customer_feature_table, fe.CUSTOMER_FEATURES_SQL),
                                       (q.late_line_report, None)],
                         ids=["behaviour_features", "customer_features", "late_line_report"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, query, sql):
    from tillroll.plans import ingest as ing
    sql = sql or ing.LATE_LINE_REPORT_SQL
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = query(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, duckdb_frame(sf001, sql))
