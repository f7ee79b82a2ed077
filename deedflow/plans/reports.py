"""Downloadable sales reports: CSV files, one report per contract year and postcode.

A run writes all reports into a folder of its own and then adds them to the
index, which makes them the current ones at once; a run that stops half-way
leaves the earlier reports in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import normalize
from deedflow.sources.store import new_version_id

INDEX_SCHEMA = "contract_year int, post_code string, sales_count bigint, price_sum decimal(28,2), path string, run string"
INDEX_COLUMNS = ("contract_year", "post_code", "sales_count", "price_sum", "path")

# The most rows of one file, so that it opens in a spreadsheet.
ROWS_PER_FILE = 1_000_000

# Every value is quoted and none trimmed, so each comes back as it was.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def folder_name(post_code: Column) -> Column:
    """A folder name for each postcode: itself, or its bytes in hexadecimal if it has other signs than letters and digits."""
    plain = post_code.rlike("^[0-9A-Za-z]+$")
    return F.when(post_code.isNull(), "no-postcode").when(plain, post_code).otherwise(F.concat(F.lit("hex-"), F.hex(post_code)))


def report_folders() -> dict[str, Column]:
    """The folders that hold the report of a sale."""
    year = F.coalesce(F.col("contract_year").cast("string"), F.lit("no-year"))
    return {"report_year": year, "report": folder_name(F.col("post_code"))}


def report_content(sales: DataFrame) -> DataFrame:
    """All columns of the sales with the folders of their reports, sorted within the tasks that read them."""
    content = sales.select(*[F.col(c) for c in normalize.SALES_COLUMNS]).withColumns(report_folders())
    return content.sortWithinPartitions("report_year", "report", "settlement_date")


def write_sales_reports(sales: DataFrame, root: str) -> DataFrame:
    """Write all sales as reports under ``root`` and return the index of these reports.

    Each file starts with a header and holds all columns of the sales. A
    large report is spread over several files and tasks. Every task writes the
    reports of the sales it reads, without a shuffle; stored sales lie by year
    and postcode, so that most reports come from one task.
    """
    spark, run = sales.sparkSession, new_version_id()
    folders = report_folders()
    writer = report_content(sales).write.options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("report_year", "report").csv(f"{root}/files/{run}")
    path = F.concat(F.lit(f"{root}/files/{run}/report_year="), folders["report_year"], F.lit("/report="), folders["report"])
    index = sales.groupBy("contract_year", "post_code").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("purchase_price").cast("decimal(28,2)").alias("price_sum")
    )
    index.withColumns({"path": path, "run": F.lit(run)}).write.mode("append").parquet(f"{root}/index")
    return current_reports(spark, root)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of the latest finished run: year, postcode, number of sales, sum of prices and folder."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")
    return index.where(F.col("run") == index.agg(F.max("run")).first()[0]).select(*INDEX_COLUMNS)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The sales of one report as text columns; missing and empty values are both NULL."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true", emptyValue="").csv(path)
