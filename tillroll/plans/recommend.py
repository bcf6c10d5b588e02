"""Products to offer each customer next, from what customers with similar purchases bought."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_positions
from tillroll.session import ship_package

# Stock codes of postage, manual entries, carriage and charges: not goods that anyone could be offered.
SERVICE_CODES = ["POST", "M", "DOT", "C2", "B"]

# A task holds about so many purchases, likenesses and scores at once.
MOST_PER_TASK = 1 << 22


def product_likeness(bought: DataFrame) -> DataFrame:
    """Likeness of every two products with a common buyer: common buyers / square root of the product of their buyers.

    ``bought`` holds each (customer_id, product) once.  Every pair comes in one direction, ``product`` before ``other``.
    """
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    common = (bought.join(bought.withColumnRenamed("product", "other"), "customer_id").where(F.col("product") < F.col("other"))
              .groupBy("product", "other").agg(F.count("*").alias("common")))
    for side in ("product", "other"):
        common = common.join(buyers.select(F.col("product").alias(side), F.col("buyers").alias(f"{side}_buyers")), side)
    return common.select("product", "other", (F.col("common") / F.sqrt(F.col("product_buyers") * F.col("other_buyers"))).alias("likeness"))


def best_products(near: pd.DataFrame, baskets: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` products with the highest scores for each basket, among the ``other`` ones of ``near`` that are not in it.

    ``near`` has for each product those like it (``other``) and their ``likeness``; ``baskets`` has the ``products`` of each
    customer.  Scores of at most ``MOST_PER_TASK`` pairs of customer and product are in memory, but those of one customer at least.
    """
    found = [pd.DataFrame({"customer_id": np.empty(0, "int64"), "product": np.empty(0, "int64"), "score": np.empty(0)})]
    if near.empty or baskets.empty:
        return found[0]
    near = near.sort_values("product")
    known, likeness = near["product"].to_numpy(), np.concatenate(near["likeness"].to_numpy())
    others, place = np.unique(np.concatenate(near["other"].to_numpy()), return_inverse=True)
    lengths = near["other"].map(len).to_numpy()
    starts = np.cumsum(lengths) - lengths
    step = max(1, MOST_PER_TASK // len(others))
    for at in range(0, len(baskets), step):
        some = baskets.iloc[at:at + step]
        row, product = np.repeat(np.arange(len(some)), some["products"].map(len)), np.concatenate(some["products"].to_numpy())
        scores = np.zeros(len(some) * len(others))
        line = np.minimum(np.searchsorted(known, product), len(known) - 1)
        hit = known[line] == product
        for rows, lines in _pieces(row[hit], line[hit], lengths):
            count = lengths[lines]
            flat = np.arange(count.sum()) + np.repeat(starts[lines] - np.cumsum(count) + count, count)
            scores += np.bincount(np.repeat(rows * len(others), count) + place[flat], likeness[flat], len(scores))
        own = np.minimum(np.searchsorted(others, product), len(others) - 1)
        hit = others[own] == product
        scores[row[hit] * len(others) + own[hit]] = 0
        cell = np.flatnonzero(scores)
        score = np.floor(scores[cell] * 1e6 + 0.5) / 1e6
        cell, score = cell[score > 0], score[score > 0]
        best = np.lexsort((cell, -score, cell // len(others)))
        row = cell[best] // len(others)
        best = best[np.arange(len(row)) - np.searchsorted(row, row) < n]
        found.append(pd.DataFrame({"customer_id": some["customer_id"].to_numpy()[cell[best] // len(others)],
                                   "product": others[cell[best] % len(others)], "score": score[best]}))
    return pd.concat(found)


def _pieces(rows: np.ndarray, lines: np.ndarray, lengths: np.ndarray):
    """``rows`` and ``lines`` in pieces whose ``lengths`` add up to about ``MOST_PER_TASK``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[lines]) // MOST_PER_TASK)) + 1
    return zip(np.split(rows, cuts), np.split(lines, cuts))


def recommend_products(items: DataFrame, invoices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest scores for each customer, among those it has not bought.

    A product's score is the sum of its likeness to every product that the customer has bought, rounded to 6 places;
    equal scores go by stock code.  Customers whose purchases resemble nobody else's get fewer rows, or none.

    Scores are summed where they are ranked: a task takes the baskets of one group of customers and the likeness of all
    products to those of one part of the catalogue, and returns the best ``n`` of that part for each customer.  So neither
    the likenesses of every purchase nor the scores are shuffled.
    """
    spark = items.sparkSession
    ship_package(spark)
    heads = invoices.where(F.col("customer_id").isNotNull()).select("invoice_no", "customer_id")
    goods = items.where(~F.col("stock_code").isin(SERVICE_CODES)).select("invoice_no", "stock_code").distinct()
    sold = goods.join(heads, "invoice_no").select("customer_id", "stock_code").distinct().checkpoint()
    catalogue = global_positions(sold.select("stock_code").distinct(), ["stock_code"], "product")  # numbers in the order of codes
    bought = sold.join(catalogue, "stock_code").select("customer_id", "product")
    likeness = product_likeness(bought).checkpoint()

    tasks = spark.sparkContext.defaultParallelism
    groups = max(1, math.ceil(sold.count() / MOST_PER_TASK))
    parts = max(math.ceil(2 * likeness.count() / MOST_PER_TASK), math.ceil(tasks / groups))
    both = F.array(F.struct("product", "other", "likeness"),
                   F.struct(F.col("other").alias("product"), F.col("product").alias("other"), "likeness"))
    near = (likeness.select(F.inline(both)).groupBy(F.pmod("other", F.lit(parts)).cast("int").alias("part"), "product")
            .agg(F.collect_list(F.struct("other", "likeness")).alias("_near"))
            .select("part", "product", "_near.other", "_near.likeness", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    baskets = (bought.groupBy("customer_id").agg(F.collect_list("product").alias("products"))
               .select("customer_id", "products", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("group"),
                       F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))

    def best(some_near: pd.DataFrame, some_baskets: pd.DataFrame) -> pd.DataFrame:
        return best_products(some_near, some_baskets, n)

    scores = (near.groupBy("group", "part").cogroup(baskets.groupBy("group", "part"))
              .applyInPandas(best, "customer_id bigint, product bigint, score double"))
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return (scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n).join(catalogue, "product")
            .select("customer_id", "rank", "stock_code", "score"))


RECOMMEND_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, stock_code FROM invoice_items JOIN invoices USING (invoice_no)
           WHERE customer_id IS NOT NULL AND stock_code NOT IN ('POST', 'M', 'DOT', 'C2', 'B')),
     n AS (SELECT stock_code, COUNT(*) AS n FROM b GROUP BY 1),
     l AS (SELECT x.stock_code AS product, y.stock_code AS other, COUNT(*) / sqrt(nx.n * ny.n) AS likeness
           FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.stock_code <> y.stock_code
           JOIN n nx ON nx.stock_code = x.stock_code JOIN n ny ON ny.stock_code = y.stock_code GROUP BY 1, 2, nx.n, ny.n),
     s AS (SELECT customer_id, other AS stock_code, ROUND(SUM(likeness), 6) AS score FROM b JOIN l ON product = stock_code
           GROUP BY 1, 2)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score
FROM s ANTI JOIN b USING (customer_id, stock_code) WHERE score > 0
QUALIFY rank <= 5
"""
