"""The whole run: load what has landed, rebuild the feature tables, train all models from them, and give every customer a
segment, a churn risk and an action."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries as q
from tillroll.plans import churn as ch
from tillroll.plans import ingest as ing
from tillroll.plans import refresh as ref
from tillroll.plans import segments as seg
from tillroll.session import work_dir
from tillroll.sources.csv_files import lines_of_files
from tillroll.sources.store import RunLog
from tillroll.sources.tables import read_raw_lines, table_path

# Business queries and chart data that each run writes.
REPORTS = [q.monthly_revenue, q.top_customers, q.revenue_by_country, q.top_products, q.monthly_aov, q.purchase_frequency,
           q.revenue_by_weekday, q.new_vs_returning, q.rfm_base, q.cohort_retention, q.top_export_countries, q.top_descriptions,
           q.orders_by_weekday, q.order_count_distribution, q.revenue_by_hour, q.rfm_histograms, q.year_over_year,
           q.overview_kpis, q.recent_weeks]


def _write_reports(spark: SparkSession, star_dir: str, folder: str) -> None:
    for report in REPORTS:
        report(spark, star_dir).write.parquet(f"{folder}/{report.__name__}")


def _segments(spark: SparkSession, star_dir: str, folder: str) -> DataFrame:
    """Cluster and name the customers, save the model, and write the data of the segment charts."""
    features, named = q._fitted_segments(spark, star_dir)
    charts = {"segment_sizes": seg.segment_sizes(named), "segment_profile": seg.segment_profile(features, named),
              "segment_rfm_means": seg.segment_rfm_means(features, named), "segment_churn": seg.segment_churn(features, named),
              "scatter_sample": seg.scatter_sample(features, named)}
    for name, chart in charts.items():
        chart.write.parquet(f"{folder}/{name}")
    return named


def full_run(spark: SparkSession, base_dir: str, output_dir: str | None = None, **boosting) -> DataFrame:
    """One row per customer of the merged star: its features, rule segment, churn risk, cluster and action.

    Landed lines, then landed CSV files, are merged into the star under ``output_dir``, or into the one under ``base_dir`` in
    the first run; each load's quarantine and audit stay with the version that it made.  Everything else reads the merged
    star and the feature tables saved with it: models, forecasts of the held-out weeks, reports and chart data.  A further run
    over the same landed data adds no lines.  ``boosting`` overrides settings of the churn model.
    """
    star_dir = output_dir or work_dir(spark, "full_run")
    store = q._star_store(spark, base_dir, star_dir)
    for landed in (read_raw_lines(spark, base_dir), lines_of_files(spark.read.parquet(table_path(base_dir, "csv_exports")))):
        ing.incremental_load(landed, store)
    ref.save_features(store, store.latest_version())
    runs = RunLog(spark, star_dir)
    folder = runs.new_folder()
    # Boosting runs many small jobs one after the other, so the independent parts share the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        others = [pool.submit(q.fit_churn_logistic, spark, star_dir), pool.submit(q.train_forecast_models, spark, star_dir, f"{folder}/forecast"),
                  pool.submit(_write_reports, spark, star_dir, f"{folder}/reports")]
        segments = pool.submit(_segments, spark, star_dir, f"{folder}/reports")
        model, features, _ = q._fit_and_save_boosted(spark, star_dir, **boosting)
        named = segments.result()
        for part in others:
            part.result()
    risk = ch.score(model, features).select("customer_id", "probability").withColumnRenamed("probability", "churn_probability")
    customers = (features.select("customer_id", "recency", "frequency", "monetary", "segment", "churned").join(risk, "customer_id")
                 .join(named.select("customer_id", "cluster_name", "action"), "customer_id"))
    customers.write.parquet(f"{folder}/customers")
    runs.finish(folder)
    return spark.read.parquet(f"{folder}/customers")
