"""Console sink for job results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_to_console(df: DataFrame, n: int = 100) -> None:
    """Show the first ``n`` rows of a table or a micro-batch."""
    df.show(n, truncate=40)


def print_report(report_df: DataFrame, line_expr: Column) -> None:
    """Print ``line_expr`` for each row of an aggregated report, fetching one partition at a time."""
    for (line,) in report_df.select(line_expr).toLocalIterator():
        print(line)
