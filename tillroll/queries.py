"""The query catalogue: each function takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and returns the lazy result DataFrame of one job.

Jobs that write outputs (tables, models, CSV hand-offs) write them under
``output_dir`` when given, else under a fresh folder of the shared checkpoint
root (see :func:`tillroll.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning as cl
from tillroll.operators import evaluation as ev
from tillroll.plans import approx as ap
from tillroll.plans import backtest as bt
from tillroll.plans import coherent as coh
from tillroll.plans import features as feat
from tillroll.plans import history as hist
from tillroll.plans import ingest as ing
from tillroll.plans import outlook as look
from tillroll.plans import quality as qa
from tillroll.plans import recommend as rec
from tillroll.plans import reports as rep
from tillroll.plans import returns as ret
from tillroll.session import model_dir, work_dir
from tillroll.sources.schemas import STAR
from tillroll.sources.store import RunLog, TableStore
from tillroll.sources.tables import Star, read_raw_lines, table_path, write_csv

log = logging.getLogger("tillroll")


def _star(spark: SparkSession, base_dir: str) -> Star:
    return Star.load(spark, base_dir)


def _run_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """A new folder for one run's outputs: under ``output_dir`` when given, else a fresh work folder."""
    return RunLog(spark, output_dir).new_folder() if output_dir else work_dir(spark, name)


def _finish(spark: SparkSession, output_dir: str | None, folder: str) -> None:
    if output_dir:
        RunLog(spark, output_dir).finish(folder)


def _model_runs(spark: SparkSession, base_dir: str, name: str, output_dir: str | None = None) -> RunLog:
    """Saved runs of one model for the tables under ``base_dir`` (or under ``output_dir``)."""
    return RunLog(spark, output_dir or model_dir(spark, base_dir, name))


# --- reports ---------------------------------------------------------------

def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.monthly_revenue(s.invoice_items, s.invoices)


def top_customers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.top_customers(s.invoice_items, s.invoices, s.customers, n)


def revenue_by_country(spark: SparkSession, base_dir: str, n: int = 15) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.revenue_by_country(s.invoice_items, s.invoices, s.customers, n)


def top_export_countries(spark: SparkSession, base_dir: str, home: str = "United Kingdom", n: int = 10) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.top_export_countries(s.invoice_items, s.invoices, s.customers, home, n)


def top_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.top_products(s.invoice_items, s.products, n)


def top_descriptions(spark: SparkSession, base_dir: str, n: int = 10, width: int = 35) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.top_descriptions(s.invoice_items, s.products, n, width)


def monthly_aov(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.monthly_aov(s.invoice_items, s.invoices)


def purchase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.purchase_frequency(_star(spark, base_dir).invoices)


def revenue_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.revenue_by_weekday(s.invoice_items, s.invoices)


def orders_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.orders_by_weekday(_star(spark, base_dir).invoices)


def revenue_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.revenue_by_hour(s.invoice_items, s.invoices)


def new_vs_returning(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.new_vs_returning(_star(spark, base_dir).invoices)


def cohort_retention(spark: SparkSession, base_dir: str, max_offset: int = 3) -> DataFrame:
    return rep.cohort_retention(_star(spark, base_dir).invoices, max_offset)


def order_count_distribution(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    return rep.order_count_distribution(_star(spark, base_dir).invoices, bins)


def rfm_base(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.rfm_base(s.invoice_items, s.invoices, snapshot)


def rfm_histograms(spark: SparkSession, base_dir: str, bins: int = 50, cap: float = 5000.0) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.rfm_histograms(s.invoice_items, s.invoices, bins, cap)


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.year_over_year(s.invoice_items, s.invoices)


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.load_summary(s.customers, s.invoices, s.invoice_items)


def transactions_view(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.transactions_view(s.invoice_items, s.invoices, s.customers, s.products)


def reconcile_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return rep.reconcile_revenue_totals(s.invoice_items, s.invoices)


# --- customer features -----------------------------------------------------

def customer_base(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None) -> DataFrame:
    s = _star(spark, base_dir)
    return feat.customer_base(s.invoice_items, s.invoices, snapshot)


def behaviour_features(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return feat.behaviour_features(feat.customer_base(s.invoice_items, s.invoices))


def churn_labels(spark: SparkSession, base_dir: str, days: int = feat.CHURN_DAYS) -> DataFrame:
    s = _star(spark, base_dir)
    return feat.churn_labels(feat.customer_base(s.invoice_items, s.invoices), days)


def churn_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.churn_summary(churn_labels(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return feat.rfm_scores(feat.customer_base(s.invoice_items, s.invoices))


def rule_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rule_segments(rfm_scores(spark, base_dir))


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.segment_distribution(rule_segments(spark, base_dir))


def _saved_features(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """A feature table saved with the star under ``base_dir``, unless the star has new lines since."""
    store = TableStore(spark, base_dir)
    if not store.has(name):
        return None
    saved = store.read(name)
    made_from = saved.select("star_version").first()
    return saved.drop("star_version") if made_from and store.unchanged(ing.STAR_TABLES, made_from[0]) else None


def customer_feature_table(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None) -> DataFrame:
    """The sixteen-column customer feature table: the saved one where the star has it, else computed from the lines."""
    saved = None if snapshot else _saved_features(spark, base_dir, "customer_features")
    if saved is not None:
        return saved
    s = _star(spark, base_dir)
    return feat.customer_features(s.invoice_items, s.invoices, snapshot)


def customer_features(spark: SparkSession, base_dir: str, output_dir: str | None = None, snapshot: dt.date | None = None) -> DataFrame:
    """The feature job: build the customer table, write it as header CSV for the models, log class and segment shares."""
    table = customer_feature_table(spark, base_dir, snapshot).checkpoint(eager=True)
    target = _run_folder(spark, output_dir, "customer_features")
    write_csv(table, target)
    _finish(spark, output_dir, target)
    for row in feat.churn_summary(table).collect():
        log.info("churned %s (%.1f%%), active %s (%.1f%%)", row.churned, row.churned_pct, row.active, row.active_pct)
    for row in feat.segment_distribution(table.select("customer_id", "segment")).collect():
        log.info("segment %s: %s customers (%.1f%%)", row.segment, row.customers, row.pct)
    return table


def churn_history(spark: SparkSession, base_dir: str, days: int = feat.CHURN_DAYS) -> DataFrame:
    s = _star(spark, base_dir)
    return hist.churn_history(s.invoice_items, s.invoices, days)


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return hist.segment_migration(s.invoice_items, s.invoices)


def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.overview_kpis(customer_feature_table(spark, base_dir))


# --- weekly series ---------------------------------------------------------

def weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return feat.weekly_series(s.invoice_items, s.invoices)


def weekly_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly feature table: the saved one where the star has it, else computed from the lines."""
    saved = _saved_features(spark, base_dir, "weekly_features")
    return saved if saved is not None else feat.weekly_features(weekly_series(spark, base_dir))


def weekly_features(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The weekly job: build the weekly feature table and write it as header CSV for the forecasters."""
    table = weekly_feature_table(spark, base_dir).checkpoint(eager=True)
    target = _run_folder(spark, output_dir, "weekly_features")
    write_csv(table, target)
    _finish(spark, output_dir, target)
    return table


def weekly_features_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    series = feat.weekly_series(s.invoice_items, s.invoices, keys=("country",), customers=s.customers)
    return feat.weekly_features(series, keys=("country",))


def series_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.series_span(weekly_series(spark, base_dir))


def recent_weeks(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    return feat.recent_weeks(weekly_series(spark, base_dir), n)


# --- ingest ----------------------------------------------------------------

def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.clean_lines(read_raw_lines(spark, base_dir))


def clean_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.clean_lines(read_raw_lines(spark, base_dir), keep_order_cols=False)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.audit(read_raw_lines(spark, base_dir))


def quarantine_raw_lines(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the rejected lines as their own table and return it."""
    store = TableStore(spark, output_dir or work_dir(spark, "quarantine"))
    version = store.commit({"quarantine": cl.quarantine(read_raw_lines(spark, base_dir))})
    return store.read("quarantine", version)


def load_star_from_raw(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ingest job: landed lines to a committed star (plus quarantine and audit) under ``output_dir``."""
    store = TableStore(spark, output_dir or work_dir(spark, "star"))
    return ing.load_star(read_raw_lines(spark, base_dir), store)


def _star_store(spark: SparkSession, base_dir: str, output_dir: str | None) -> TableStore:
    """A store that holds a star: as earlier loads left it, or else the one under ``base_dir``, whose files it shares."""
    store = TableStore(spark, output_dir or work_dir(spark, "star"))
    if store.latest_version() is None:
        store.adopt({name: (schema, table_path(base_dir, name)) for name, schema in STAR.items()})
    return store


def _upsert(spark: SparkSession, base_dir: str, output_dir: str | None, name: str) -> DataFrame:
    store = _star_store(spark, base_dir, output_dir)
    version = store.commit({}, added=ing.new_rows(store, _clean(spark, base_dir), [name]))
    return store.read(name, version).select(STAR[name].fieldNames())


def upsert_customers(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    return _upsert(spark, base_dir, output_dir, "customers")


def upsert_products(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    return _upsert(spark, base_dir, output_dir, "products")


def upsert_invoices(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    return _upsert(spark, base_dir, output_dir, "invoices")


def append_invoice_items(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    return _upsert(spark, base_dir, output_dir, "invoice_items")


def incremental_load(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the landed lines into the stored star; the merged star is committed under ``output_dir``.

    A star that earlier loads committed there is merged into, so landings add up and a rerun adds nothing.
    """
    return ing.incremental_load(read_raw_lines(spark, base_dir), _star_store(spark, base_dir, output_dir))


def match_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return ret.match_returns(read_raw_lines(spark, base_dir), s.invoice_items, s.invoices)


def revenue_after_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return ret.revenue_after_returns(read_raw_lines(spark, base_dir), s.invoice_items, s.invoices)


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.bought_together(_star(spark, base_dir).invoice_items)


def recommend_products(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    s = _star(spark, base_dir)
    return rec.recommend_products(s.invoice_items, s.invoices, n)


def customer_outlook(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    s = _star(spark, base_dir)
    return look.customer_outlook(s.invoice_items, s.invoices, days)


# --- data quality ------------------------------------------------------------

def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return qa.check_constraints(s.customers, s.products, s.invoices, s.invoice_items)


def conflicting_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.conflicting_attributes(_clean(spark, base_dir))


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.late_line_report(_clean(spark, base_dir))


# --- churn models ------------------------------------------------------------

def _stand_in_scores(spark: SparkSession, base_dir: str, column: str = "frequency") -> DataFrame:
    """Every customer's churn label with the fixed stand-in score 1 / (1 + column)."""
    s = _star(spark, base_dir)
    base = feat.customer_base(s.invoice_items, s.invoices)
    return base.select("customer_id", (F.col("recency") >= feat.CHURN_DAYS).cast("int").alias("churned"),
                       (F.lit(1.0) / (F.lit(1.0) + F.col(column))).alias("score"))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(_stand_in_scores(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(_stand_in_scores(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(_stand_in_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_report(ev.confusion_matrix(_stand_in_scores(spark, base_dir)))


def score_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    return ev.score_histogram(_stand_in_scores(spark, base_dir), bins=bins)


def compare_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in baseline 1/(1+frequency) against challenger 1/(1+unique_products): AUCs and lift in points."""
    base = ev.roc_auc(_stand_in_scores(spark, base_dir, "frequency")).select(F.col("auc").alias("baseline_auc"))
    chal = ev.roc_auc(_stand_in_scores(spark, base_dir, "unique_products")).select(F.col("auc").alias("challenger_auc"))
    both = base.withColumn("_k", F.lit(0)).join(chal.withColumn("_k", F.lit(0)), "_k")
    return both.select("baseline_auc", "challenger_auc",
                       ((F.col("challenger_auc") - F.col("baseline_auc")) * 100).alias("lift_points"))


def backtest_churn(spark: SparkSession, base_dir: str, output_dir: str | None = None, **boosting) -> DataFrame:
    """Write the churn history as a table, train both models on its past months and test them on its last one."""
    folder = _run_folder(spark, output_dir, "churn_backtest")
    churn_history(spark, base_dir).write.parquet(f"{folder}/churn_history")
    result = bt.backtest(spark.read.parquet(f"{folder}/churn_history"), folder, **boosting)
    _finish(spark, output_dir, folder)
    return result


# --- segmentation -------------------------------------------------------------


# --- forecasting ----------------------------------------------------------------


# --- approximate reports ----------------------------------------------------------

def approx_monthly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ap.approx_monthly_customers(_star(spark, base_dir).invoices)


def approx_rfm_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ap.approx_rfm_quintiles(customer_base(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return ap.approx_top_products(_star(spark, base_dir).invoice_items)


# --- streaming ------------------------------------------------------------------

def _run_landing(spark: SparkSession, base_dir: str, output_dir: str | None):
    from tillroll.streaming.landing import run_until_caught_up

    root = output_dir or work_dir(spark, "landing")
    # As a pattern, the name stands for a single file as well as for a folder of them.
    return run_until_caught_up(spark, f"{base_dir.rstrip('/')}/raw_line[s].parquet", root)


def streaming_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the landed lines into the clean line table (and quarantine); returns the clean lines."""
    return _run_landing(spark, base_dir, output_dir).clean_lines(spark)


def streaming_daily_revenue(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the landed lines and keep daily revenue, orders and lines; returns the totals after all files."""
    return _run_landing(spark, base_dir, output_dir).daily_totals(spark)


def streaming_last_purchase(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the landed lines and keep each customer's first and last purchase and order count."""
    return _run_landing(spark, base_dir, output_dir).customer_purchases(spark)
