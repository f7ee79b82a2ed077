"""CSV reports read back. The sales are made up for the test."""

import csv
import datetime as dt
import decimal
from pathlib import Path

from test_analysis import _sales

from deedflow.operators import normalize
from deedflow.plans import reports

NAMES = ['He said "no", twice', "two\nlines", "two\r\nlines", " outer spaces ", "Café   漢字", "back\\slash", "#first", "", None, ",", '"']


def report_rows(path):
    """The rows of a report's files, as Python's own reader sees them."""
    for file in Path(path).glob("*.csv"):
        with open(file, encoding="utf-8", newline="") as lines:
            yield from csv.DictReader(lines)


def make_sales(spark):
    post_codes = ["2000", " 2000", "2000", None, "no-postcode", "20/00"]
    rows = [
        dict(property_name=name, post_code=code, contract_year=2020 + i % 2, row_number=i, source_file="f", suburb=f" {i}", purchase_price=None if code is None else 10.5 + i,
             contract_date=dt.date(2020 + i % 2, 1, 2))
        for i, (name, code) in enumerate((name, code) for name in NAMES for code in post_codes)
    ]
    return _sales(spark, *rows), rows


def test_reports_hold_every_sale_once_and_unchanged(spark, scratch):
    sales, rows = make_sales(spark)
    index = reports.write_sales_reports(sales, scratch).collect()
    assert len({(r.contract_year, r.post_code) for r in index}) == len({r.path for r in index}) == len(index)
    found = []
    for report in index:
        content = list(report_rows(report.path))
        own = [r for r in rows if (r["contract_year"], r["post_code"]) == (report.contract_year, report.post_code)]
        assert list(content[0]) == list(normalize.SALES_COLUMNS)
        assert len(content) == len(own) == report.sales_count
        prices = [decimal.Decimal(str(r["purchase_price"])) for r in own if r["purchase_price"] is not None]
        assert report.price_sum == (sum(prices) if prices else None)
        found += [(int(r["row_number"]), r["property_name"], r["post_code"], r["suburb"], r["contract_date"]) for r in content]
    assert sorted(found) == [(r["row_number"], r["property_name"] or "", r["post_code"] or "", r["suburb"], str(r["contract_date"])) for r in rows]


def test_a_rerun_replaces_all_reports(spark, scratch):
    sales, _ = make_sales(spark)
    before = {r.path for r in reports.write_sales_reports(sales, scratch).collect()}
    after = reports.write_sales_reports(sales.where("post_code = '2000'"), scratch).collect()
    assert {r.post_code for r in after} == {"2000"} and not before & {r.path for r in after}
    assert reports.current_reports(spark, scratch).collect() == after


def test_reports_can_be_read_with_spark(spark, scratch):
    sales, rows = make_sales(spark)
    (report,) = reports.write_sales_reports(sales, scratch).where("post_code = ' 2000' and contract_year = 2021").collect()
    back = {int(r.row_number): r.property_name for r in reports.read_report(spark, report.path).collect()}
    assert back == {r["row_number"]: r["property_name"] or None for r in rows if (r["post_code"], r["contract_year"]) == (" 2000", 2021)}


def test_no_sales_give_no_reports(spark, scratch):
    sales, _ = make_sales(spark)
    assert reports.write_sales_reports(sales.limit(0), scratch).collect() == []


def test_reports_are_written_where_their_sales_are_read(spark, scratch):
    make_sales(spark)[0].write.parquet(f"{scratch}/sales")
    plan = reports.report_content(spark.read.parquet(f"{scratch}/sales"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Exchange" not in plan
