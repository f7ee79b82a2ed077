"""Edge rules of normalisation on lines built here (all values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedflow.operators import normalize, rollups

AS_OF = dt.date(2024, 6, 30)


def current_line(price="100", area="10", percent="", contract="20230115", settlement="20230301", suburb="TOWN",
                 unit="", strata="", post="2000", extra=0):
    fields = ["B", "001", "P1", "1", "x", "", unit, "5", "MAIN ST", suburb, post, area, "M", contract, settlement,
              price, "R2", "R", "RESIDENCE", strata, "x", "", percent, "D1"]
    return ";".join(fields + [""] * (1 + extra))


def raw_frame(spark, lines, file="f.DAT"):
    rows = [(i + 1, line, file, dt.datetime(2024, 1, 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "row_number int, raw_line string, source_file string, ingested_at timestamp_ntz")


def test_separator_counts_choose_layout(spark):
    lines = [";" * 23, ";" * 24, ";" * 25, "B"]
    rows = {r.raw_line: r for r in normalize.detect_layout(normalize.dedupe_raw(raw_frame(spark, lines))).collect()}
    assert rows[";" * 23].file_format == "archived_1990_to_2001" and rows[";" * 23].fields == 24
    assert rows[";" * 24].file_format == "current_2001_to_present"
    assert rows[";" * 25].file_format == "current_2001_to_present"
    assert rows["B"].separators == 0


def test_bad_numbers_and_dates_are_quarantined_not_sold(spark):
    lines = {
        "comma price": current_line(price="1,000"),
        "dollar price": current_line(price="$450000"),
        "half percent": current_line(percent="50.5"),
        "bad date": current_line(contract="20230230"),
        "short date": current_line(contract="2023011"),
        "bad settlement": current_line(settlement="2023-03-01"),
        "fine": current_line(price="650000.50", area=".5", percent="0"),
        "future": current_line(contract="20990101"),
        "no date": current_line(contract=""),
        "lonely": "B",
    }
    raw = raw_frame(spark, list(lines.values()))
    classified = {r.raw_line: r for r in normalize.classify_lines(raw, AS_OF).collect()}
    status = {name: classified[line].status for name, line in lines.items()}
    assert status == {
        "comma price": "quarantine", "dollar price": "quarantine", "half percent": "quarantine",
        "bad date": "quarantine", "short date": "quarantine", "bad settlement": "quarantine",
        "fine": "sale", "future": "held_back", "no date": "held_back", "lonely": "held_back",
    }
    assert "price" in classified[lines["comma price"]].error
    assert "percent" in classified[lines["half percent"]].error
    assert "contract date" in classified[lines["bad date"]].error
    assert "settlement date" in classified[lines["bad settlement"]].error
    fine = classified[lines["fine"]]
    assert str(fine.purchase_price) == "650000.50" and str(fine.area) == "0.5000" and fine.percent_interest_of_sale == 0
    quarantined = normalize.quarantine_bad_lines(raw, AS_OF).collect()
    assert len(quarantined) == 6 and {r.stage for r in quarantined} == {"normalize"}


def test_rounding_and_overflow(spark):
    lines = [current_line(price="12.555"), current_line(price="99999999999999999999")]
    rows = {r.raw_line: r for r in normalize.classify_lines(raw_frame(spark, lines), AS_OF).collect()}
    assert str(rows[lines[0]].purchase_price) == "12.56"
    assert rows[lines[1]].status == "quarantine"


def test_duplicates_within_a_file_count_once_across_files_twice(spark):
    line = current_line()
    rows = [(1, line, "a.DAT", dt.datetime(2024, 1, 1)), (1, line, "a.DAT", dt.datetime(2024, 2, 1)),
            (1, line, "b.DAT", dt.datetime(2024, 1, 1)), (2, line, "a.DAT", dt.datetime(2024, 1, 1)),
            (1, line + " ", "a.DAT", dt.datetime(2024, 1, 1))]
    raw = spark.createDataFrame(rows, "row_number int, raw_line string, source_file string, ingested_at timestamp_ntz")
    assert normalize.dedupe_raw(raw).count() == 4


def test_address_and_type_rules(spark):
    lines = [current_line(suburb="TOWN ", unit="3"), current_line(suburb="", post="2000"),
             current_line(strata="12")]
    rows = {r.row_number: r for r in normalize.normalize_sales(raw_frame(spark, lines), AS_OF).collect()}
    assert rows[1].full_address == "Unit 3, 5 MAIN ST, TOWN  NSW 2000"
    assert rows[1].property_type == "Unit"
    assert rows[2].full_address == "5 MAIN ST"
    assert rows[3].property_type == "Unit"


def test_median_of_even_count_and_null_prices(spark):
    lines = [current_line(price=p) for p in ("1", "2", "", "4")] + [current_line(price="", post="2001")]
    stats = {r.post_code: r for r in rollups.stats_agg(normalize.normalize_sales(raw_frame(spark, lines), AS_OF)).collect()}
    assert stats["2000"].sales_count == 4 and stats["2000"].median_price == pytest.approx(2.0)
    assert str(stats["2000"].price_sum) == "7.00"
    assert stats["2001"].median_price is None and stats["2001"].price_sum is None


def test_exact_median_against_brute_force(spark):
    import random
    import statistics

    rng = random.Random(7)
    rows = []
    for cell in range(30):
        n = rng.choice([1, 2, 3, 10, 51, 200])
        for _ in range(n):
            rows.append((cell % 5, rng.choice([None, rng.randint(1, 40), rng.randint(1, 10**6)])))
    frame = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.median_price for r in rollups.exact_cell_measures(frame, ["k"], "v").collect()}
    for k in got:
        values = [v for kk, v in rows if kk == k and v is not None]
        assert got[k] == (pytest.approx(statistics.median(values)) if values else None)
    weighted = frame.groupBy("k", "v").agg(F.count(F.lit(1)).alias("w"))
    again = {r.k: r.median_price for r in rollups.exact_cell_measures(weighted, ["k"], "v", weight="w").collect()}
    assert again == got
