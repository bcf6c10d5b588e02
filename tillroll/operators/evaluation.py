"""Binary classifier evaluation over (label, score) tables: ROC curve, exact AUC, confusion counts,
per-class report and score histograms.  Every metric is an aggregate over the
scored table; only fixed-size summaries are built outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.histogram import equal_width_histogram
from tillroll.operators.ranking import running_totals

CLASS_NAMES = {0: "Active", 1: "Churned"}


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.groupBy(F.col(score).cast("double").alias("t"))
            .agg(F.sum(F.col(label).cast("long")).alias("pos"), F.sum((1 - F.col(label)).cast("long")).alias("neg")))


def roc_curve(scored: DataFrame, label: str = "churned", score: str = "score") -> DataFrame:
    """FPR and TPR at every distinct score threshold t (flag score >= t), plus a null-threshold (0, 0) start.

    The rate of a class without rows is null past the start.
    """
    counts = _score_counts(scored, label, score)
    cum = running_totals(counts, [F.desc("t")], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).withColumn("_k", F.lit(0))
    pts = (cum.withColumn("_k", F.lit(0)).join(F.broadcast(totals), "_k")
           .select(F.col("t").alias("threshold"),
                   F.try_divide("cum_neg", "N").alias("fpr"), F.try_divide("cum_pos", "P").alias("tpr")))
    start = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: P(score of a random positive > a random negative), ties counting half.

    Null when a class is empty.
    """
    counts = _score_counts(scored, label, score)
    cum = running_totals(counts, [F.desc("t")], ["pos"])
    # For each threshold: negatives there times (positives strictly above + half the positives tied there).
    part = cum.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)).alias("u"),
                   F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return part.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("auc"),
                       F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
                       F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"))


def auc_value(scored: DataFrame, label: str = "churned", score: str = "score") -> float | None:
    return roc_auc(scored, label, score).first()["auc"]


def _class_name(c):
    return F.when(c == 1, F.lit(CLASS_NAMES[1])).otherwise(F.lit(CLASS_NAMES[0]))


def confusion_matrix(scored: DataFrame, label: str = "churned", score: str = "score",
                     threshold: float = 0.5) -> DataFrame:
    """Counts per (actual, predicted) class at a threshold (score >= threshold is Churned); all four cells."""
    counts = (scored.select(_class_name(F.col(label)).alias("actual"),
                            F.when(F.col(score) >= threshold, F.lit(CLASS_NAMES[1]))
                            .otherwise(F.lit(CLASS_NAMES[0])).alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count")))
    spark = scored.sparkSession
    names = [CLASS_NAMES[0], CLASS_NAMES[1]]
    grid = spark.createDataFrame([(a, p) for a in names for p in names], "actual string, predicted string")
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = confusion
    cell = lambda a, p: F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
    a, ch = CLASS_NAMES[0], CLASS_NAMES[1]
    wide = c.agg(cell(a, a).alias("aa"), cell(a, ch).alias("ac"), cell(ch, a).alias("ca"), cell(ch, ch).alias("cc"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    w = (wide.withColumn("n", F.col("aa") + F.col("ac") + F.col("ca") + F.col("cc"))
         .withColumn("sa", F.col("aa") + F.col("ac")).withColumn("sc", F.col("ca") + F.col("cc"))
         .withColumn("pa", ratio(F.col("aa").cast("double"), F.col("aa") + F.col("ca")))
         .withColumn("ra", ratio(F.col("aa").cast("double"), F.col("sa")))
         .withColumn("pc", ratio(F.col("cc").cast("double"), F.col("ac") + F.col("cc")))
         .withColumn("rc", ratio(F.col("cc").cast("double"), F.col("sc")))
         .withColumn("fa", f1(F.col("pa"), F.col("ra"))).withColumn("fc", f1(F.col("pc"), F.col("rc")))
         .withColumn("acc", ratio((F.col("aa") + F.col("cc")).cast("double"), F.col("n"))))
    wavg = lambda x, y: ratio(F.col(x) * F.col("sa") + F.col(y) * F.col("sc"), F.col("n"))
    rows = [
        (F.lit(a), F.col("pa"), F.col("ra"), F.col("fa"), F.col("sa")),
        (F.lit(ch), F.col("pc"), F.col("rc"), F.col("fc"), F.col("sc")),
        (F.lit("accuracy"), F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        (F.lit("macro avg"), (F.col("pa") + F.col("pc")) / 2, (F.col("ra") + F.col("rc")) / 2,
         (F.col("fa") + F.col("fc")) / 2, F.col("n")),
        (F.lit("weighted avg"), wavg("pa", "pc"), wavg("ra", "rc"), wavg("fa", "fc"), F.col("n")),
    ]
    structs = [F.struct(l.alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support")) for l, p, r, f, s in rows]
    return w.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def score_histogram(scored: DataFrame, label: str = "churned", score: str = "score", bins: int = 40) -> DataFrame:
    """Histogram of scores per true class, each class binned over its own [min, max]."""
    named = scored.select(_class_name(F.col(label)).alias("actual"), F.col(score).alias("s"))
    return equal_width_histogram(named, "s", bins, group_cols=["actual"])
