"""Reading the stored tables with declared schemas, and CSV hand-off files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import schemas
from tillroll.sources.store import TableStore


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored star table under its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(schemas.STAR[name]).parquet(table_path(base_dir, name))


def read_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed export lines, read with the declared all-text schema."""
    return spark.read.schema(schemas.RAW_LINES).parquet(table_path(base_dir, "raw_lines"))


# Export header spellings that differ from the landed-line field names after normalising.
HEADER_ALIASES = {"invoice_no": "invoice", "stock_code": "stockcode", "invoice_date": "invoicedate",
                  "unit_price": "price"}


def normalize_header(name: str) -> str:
    """Strip, lower-case and turn spaces into underscores: ``"Customer ID"`` becomes ``customer_id``."""
    key = name.strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(key, key)


def read_raw_csv(spark: SparkSession, path) -> DataFrame:
    """Landed export CSV files (ISO-8859-1, header row) as landed lines with every field as text.

    Quoted fields may hold doubled quotes and line breaks, and large files are still read in many tasks; header
    names are normalised.  Each line gets its file name, its 1-based data line number within the file (exact even
    when the file is split across tasks) and the file's modification time as ``landed_at``.
    """
    from pyspark.sql import functions as F

    from tillroll.operators.ranking import positions_within
    from tillroll.sources.csv_records import records

    header = spark.read.options(header=True, encoding="ISO-8859-1", escape='"', multiLine=True).csv(path).columns
    names = [normalize_header(c) for c in header]
    fields = F.from_csv("record", ", ".join(f"_c{i} string" for i in range(len(names))), {"escape": '"', "maxCharsPerColumn": "-1"})
    rows = records(spark, path).withColumn("_fields", fields)
    placed = rows.select(*[(F.col(f"_fields._c{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c)
                           for c in schemas.RAW_TEXT_FIELDS], "_path", "_block", F.col("_at").alias("_seq"), "landed_at")
    numbered = positions_within(placed, "_path", ["_block", "_seq"], "line_no")
    return numbered.select(F.element_at(F.split("_path", "/"), -1).alias("source_file"),
                           (F.col("line_no") - 1).cast("bigint").alias("line_no"), "landed_at", *schemas.RAW_TEXT_FIELDS).where("line_no > 0")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a header CSV hand-off file set (no index column) into a new folder."""
    df.write.mode(mode).option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a header CSV hand-off file set under a declared schema; empty fields are missing."""
    return spark.read.schema(schema).option("header", True).csv(path)


@dataclass
class Star:
    """The four star tables, read lazily."""

    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    invoice_items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Star":
        """The tables under ``base_dir``, or the last version that a load committed there."""
        store = TableStore(spark, base_dir)
        version = store.latest_version()
        if version is None:
            return cls(**{name: read_table(spark, base_dir, name) for name in schemas.STAR})
        return cls(**{name: store.read(name, version).select(*schemas.STAR[name].fieldNames()) for name in schemas.STAR})

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "invoices": self.invoices, "invoice_items": self.invoice_items}


def register_star(spark: SparkSession, base_dir: str) -> Star:
    """Declare the four star tables as session views (``customers``, ``products``, ``invoices``,
    ``invoice_items``) so they can be queried with SQL."""
    star = Star.load(spark, base_dir)
    for name, df in star.as_dict().items():
        df.createOrReplaceTempView(name)
    return star


def run_sql(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL over the registered tables with named parameters bound (``:snapshot`` and so on),
    never formatted into the text."""
    return spark.sql(sql, args=params or None)
