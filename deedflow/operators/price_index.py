"""Quarterly price index that compares like with like.

Plain medians move when dearer suburbs happen to sell more. Here each sale's
log price is explained by a constant for its suburb and property type and one
for its quarter, fitted to all sales by least squares; the index is the
quarters' constants. Sums per suburb, type and quarter are all that the fit
needs of the sales, and what is solved at the end has one unknown per quarter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.sources.store import stored

INDEX_SCHEMA = "contract_year int, contract_quarter int, sales_count bigint, price_index double"
MARKET = ("suburb", "property_type")
QUARTER = ("contract_year", "contract_quarter")


def market_cells(sales: DataFrame) -> DataFrame:
    """Sales and sum of log prices per suburb, type and quarter, with the market's own totals over all quarters."""
    priced = sales.where(F.col("suburb").isNotNull() & (F.col("purchase_price") > 0))
    cells = priced.withColumn("contract_quarter", F.quarter("contract_date")).groupBy(*MARKET, *QUARTER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.ln(F.col("purchase_price").cast("double"))).alias("logs")
    )
    market = Window.partitionBy(*MARKET)
    return cells.withColumns({"market_n": F.sum("n").over(market), "market_logs": F.sum("logs").over(market)})


def quarter_ties(cells: DataFrame, quarters: list[tuple[int, int]]) -> np.ndarray:
    """How strongly markets tie each two quarters together: the sum of n * n' / market_n.

    Each task adds up the markets it has, so what is shuffled is one number
    per task and tied pair of quarters, however many markets there are.
    """
    place = {quarter: i for i, quarter in enumerate(quarters)}

    def tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ties = np.zeros((len(place), len(place)))
        for batch in batches:
            counts = np.zeros((len(batch), len(place)))
            for row, market in enumerate(batch["quarters"]):
                for year, quarter, n in market:
                    counts[row, place[year, quarter]] = n
            ties += counts.T @ (counts / counts.sum(axis=1, keepdims=True))
        first, second = np.nonzero(ties)
        yield pd.DataFrame({"first": first, "second": second, "tie": ties[first, second]})

    market = F.collect_list(F.array(*[F.col(c).cast("bigint") for c in (*QUARTER, "n")])).alias("quarters")
    summed = cells.groupBy(*MARKET).agg(market).select("quarters").mapInPandas(tie, "first int, second int, tie double")
    ties = np.zeros((len(quarters), len(quarters)))
    for row in summed.groupBy("first", "second").agg(F.sum("tie").alias("tie")).collect():
        ties[row["first"], row["second"]] = row["tie"]
    np.fill_diagonal(ties, 0)
    return ties


def linked_with(ties: np.ndarray, base: int) -> np.ndarray:
    """The quarters that a chain of ties leads to from ``base``, itself included."""
    linked = np.arange(len(ties)) == base
    while (further := linked | (ties[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = further
    return np.flatnonzero(linked)


def mix_adjusted_price_index(sales: DataFrame) -> DataFrame:
    """The price level of each quarter against that with the most sales (100), for an unchanged mix of sales.

    Counts sales with a suburb and a price above 0. A quarter that no suburb
    and type links with the base quarter, over others if need be, has no index.
    """
    cells = stored(market_cells(sales), "market-cells")
    pull = F.sum(F.col("logs") - F.col("n") * F.col("market_logs") / F.col("market_n"))
    # One row per quarter of the calendar.
    rows = cells.groupBy(*QUARTER).agg(F.sum("n").alias("n"), pull.alias("pull")).orderBy(*QUARTER).collect()
    if not rows:
        return sales.sparkSession.createDataFrame([], INDEX_SCHEMA)
    ties = quarter_ties(cells, [(row["contract_year"], row["contract_quarter"]) for row in rows])
    base = int(np.argmax([row["n"] for row in rows]))
    linked = linked_with(ties, base)
    fitted = linked[linked != base]
    balance = np.diag(ties.sum(axis=1)) - ties
    level = np.full(len(rows), np.nan)
    level[base] = 0
    level[fitted] = np.linalg.solve(balance[np.ix_(fitted, fitted)], np.array([rows[i]["pull"] for i in fitted]))
    found = [
        (row["contract_year"], row["contract_quarter"], row["n"], None if np.isnan(q) else float(100 * np.exp(q)))
        for row, q in zip(rows, level)
    ]
    return sales.sparkSession.createDataFrame(found, INDEX_SCHEMA)
