"""Allowing or blocking pages by their addresses: hand-kept rules first, a model for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))

# Names written for training: what sites for gambling, pills, adult content, link spam, advert tracking, quick money,
# phishing, malware, piracy and fakes call themselves, and names of ordinary sites.
BLOCKED_NAMES = """
online-casino casino-royal casino-bonus live-casino poker-room poker-stars-win slots-jackpot big-win-slots sports-betting bets-online best-bets
lucky-spins free-spins roulette-live lottery-winner diet-pills pills-store buy-viagra cheap-meds cialis-online online-pharmacy steroids-shop
miracle-cure weightloss-pills adult-cams adult-chat adult-video xxx-video xxx-tube porn-tube sex-dating nude-pics escort-girls hot-singles
link-farm content-farm seo-spam spam-links spam-blast bulk-mail cheap-backlinks buy-followers pop-ads banner-ads ads-server ads-click click-track
track-pixel tracking-cookie adserver-media payday-loans fast-loans quick-cash easy-money free-money bitcoin-doubler crypto-giveaway forex-profits
get-rich-quick bank-verify verify-account secure-login-update account-alert-login phishing-kit password-stealer malware-host trojan-download
free-keygen cracked-software crack-serials warez-download torrent-movies hack-tools game-hacks virus-alert replica-watches fake-handbags fake-id
counterfeit-notes cheap-replica free-iphone win-a-prize survey-rewards clickbait-daily prize-claim free-gift-cards
""".split()
ALLOWED_NAMES = """
library weather recipes museum garden history university news thermal mountains teacher stations theatre nations hospital mathematics
weather-report city-council open-data tonight earth brother sister thinking strength health athens northern southern reading writing translation
education the-times whether another nothing something mother station attention other question table bread-baking river-walks school-lunch
village-hall bird-watching train-times bus-routes physics-notes chemistry-lab poetry music-lessons violin-makers orchestra choir football-club
chess-club tennis-news cycling-tours hiking-trails camp-sites lake-district sea-charts boat-building carpentry pottery knitting quilts sewing-patterns
dog-training cat-rescue horse-riding farm-museum farmers-market fresh-fruit bakery coffee-roasters tea-house family-doctor dentist nursing-care
public-records court-reports parliament elections statistics research-papers science-journal space-agency star-maps geology volcanoes rain-gauge
software-manual python-lessons open-source bank-holidays savings-advice credit-union money-museum post-office adult-education
""".split()


def training_examples(spark: SparkSession) -> DataFrame:
    """``url`` and ``label`` (1: block) for each name, under hosts and paths that say nothing about it."""

    def url(i: int, name: str) -> str:
        return f"http://{('', 'www.', 'm.', 'blog.')[i % 4]}{name}.example.{('com', 'net', 'org')[i % 3]}/{('en', 'de', 'fr', 'es')[i % 5 % 4]}/{i * 37 % 400}"

    rows = [(url(i, name), label) for label, names in ((1, BLOCKED_NAMES), (0, ALLOWED_NAMES)) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "url string, label int").coalesce(1)


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _SMALL), path


def fitting_rule(host: str, path: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the last one set wins
        fits = ((F.col(host) == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(column: str, mark: str) -> Column:
    """The groups of three neighbouring characters, ends marked, each with a mark of the part it comes from."""
    letters = F.split(F.concat(F.lit("^"), F.col(column), F.lit("$")), "")
    rest = F.size(letters)
    threes = F.arrays_zip(letters.alias("a"), F.slice(letters, F.lit(2), rest).alias("b"), F.slice(letters, F.lit(3), rest).alias("c"))
    return F.transform(threes, lambda t: F.concat(F.lit(mark), t["a"], F.coalesce(t["b"], F.lit("")), F.coalesce(t["c"], F.lit(""))))


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("_grams", F.concat(grams("host", "h"), grams("path", "p")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character groups, from a small table of ``url`` and ``label`` (1: block)."""
    host, path = host_and_path("url")
    examples = _with_grams(labelled.select(host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("_label")))
    hashing = HashingTF(numFeatures=1 << 16, binary=True, inputCol="_grams", outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_block", rawPredictionCol="_raw",
                               probabilityCol="_probability", regParam=0.01, maxIter=50)
    return PipelineModel([hashing, model.fit(hashing.transform(examples))])


def judge_urls(df: DataFrame, keep: list[str], model: PipelineModel, url: str = "url",
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``keep`` columns of every row with ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    Every url gets a verdict, null and malformed ones too.  Other columns are not read.
    """
    host, path = host_and_path(url)
    parts = _with_grams(df.select(*keep, host.alias("host"), path.alias("path")))
    judged = model.transform(parts).withColumn("_rule", fitting_rule("host", "path", rules))
    by_model = F.when(F.col("_block") == 1, "block").otherwise("allow")
    return judged.select(*keep, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", by_model).alias("verdict"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for the address of every crawled page."""
    model = train_url_model(training_examples(spark))
    return judge_urls(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"), ["page_id"], model)
