"""The price index against a direct least-squares solution with one column per constant."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from deedflow.operators import price_index


def sales_frame(spark, rows):
    """Sales of (suburb, type, year, quarter, price), made up for the test."""
    frame = spark.createDataFrame(rows, "suburb string, property_type string, contract_year int, contract_quarter int, price double")
    day = F.make_date("contract_year", 3 * F.col("contract_quarter") - 1, F.lit(28))
    return frame.select("suburb", "property_type", "contract_year", day.alias("contract_date"), F.col("price").cast("decimal(18,2)").alias("purchase_price"))


def direct_index(rows):
    """Solve for all constants at once, among the quarters linked with the base."""
    rows = [r for r in rows if r[0] is not None and r[4] is not None and r[4] > 0]
    counts = {}
    for row in rows:
        counts[row[2:4]] = counts.get(row[2:4], 0) + 1
    base = min(counts, key=lambda q: (-counts[q], q))
    linked, markets = {base}, set()
    while True:
        markets = {r[:2] for r in rows if r[2:4] in linked}
        further = {r[2:4] for r in rows if r[:2] in markets}
        if further == linked:
            break
        linked = further
    used, quarters, markets = [r for r in rows if r[2:4] in linked], sorted(linked), sorted(markets)
    matrix = np.zeros((len(used), len(quarters) + len(markets)))
    for i, row in enumerate(used):
        matrix[i, quarters.index(row[2:4])] = matrix[i, len(quarters) + markets.index(row[:2])] = 1
    found = np.linalg.lstsq(matrix, np.log([r[4] for r in used]), rcond=None)[0]
    level = dict(zip(quarters, found))
    return {q: (n, 100 * math.exp(level[q] - level[base]) if q in level else None) for q, n in counts.items()}


def check(spark, rows):
    found = {(r.contract_year, r.contract_quarter): (r.sales_count, r.price_index) for r in price_index.mix_adjusted_price_index(sales_frame(spark, rows)).collect()}
    expected = direct_index(rows)
    assert found.keys() == expected.keys()
    for quarter, (count, value) in expected.items():
        assert found[quarter][0] == count
        assert found[quarter][1] is None if value is None else math.isclose(found[quarter][1], value, rel_tol=1e-6)
    return found


def test_index_equals_a_direct_solution(spark):
    chance = random.Random(5)
    quarters = [(y, q) for y in range(2000, 2006) for q in range(1, 5)]
    rows = []
    for suburb in range(40):
        level = chance.uniform(11, 15)
        for year, quarter in chance.sample(quarters, chance.randrange(1, 9)):
            rows += [(f"S{suburb}", chance.choice(["House", "Unit"]), year, quarter, round(math.exp(level + chance.gauss((year - 2000) / 10, 0.2)), 2)) for _ in range(chance.randrange(1, 4))]
    rows += [(None, "House", 2000, 1, 5.0), ("S1", "House", 1990, 1, 0.0), ("S1", "House", 1990, 1, None)]
    check(spark, rows)


def test_quarters_without_a_link_have_no_index(spark):
    rows = [("A", "Unit", 2020, 1, 100.0), ("A", "Unit", 2020, 2, 200.0), ("A", "House", 2020, 2, 50.0), ("A", "House", 2020, 3, 25.0),
            ("B", "Unit", 2020, 4, 9.0), ("a", "Unit", 2021, 1, 9.0), ("B", "Unit", 2021, 2, 10.0)]
    found = check(spark, rows)
    assert found[2020, 4][1] is None and found[2021, 1][1] is None and found[2020, 2] == (2, 100.0)
    assert math.isclose(found[2020, 1][1], 50) and math.isclose(found[2020, 3][1], 50)


def test_dearer_suburbs_selling_more_is_no_price_change(spark):
    rows = [("cheap", "Unit", 2020, 1, 100.0)] * 9 + [("dear", "Unit", 2020, 1, 900.0)] + [("cheap", "Unit", 2020, 2, 110.0)] + [("dear", "Unit", 2020, 2, 990.0)] * 8
    assert math.isclose(check(spark, rows)[2020, 2][1], 110)
    assert price_index.mix_adjusted_price_index(sales_frame(spark, rows).limit(0)).collect() == []
