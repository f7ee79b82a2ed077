"""The command line runs jobs, loads archives and refreshes the marts."""

import io
import zipfile

from deedflow.__main__ import main
from support import tables_dir


def test_query_prints_a_table(spark, capsys):
    assert main(["query", "sales_stats", "--tables", tables_dir("sf0.001"), "--as-of", "2026-06-01"]) == 0
    out = capsys.readouterr().out
    assert "total_sales" in out and "median_price" in out
