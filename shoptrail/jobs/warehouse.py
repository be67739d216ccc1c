"""Load the action log and its dimension tables into the warehouse database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.quality import profile_columns
from shoptrail.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from shoptrail.sinks.console import write_to_console
from shoptrail.sinks.tables import create_database, overwrite_catalog_table
from shoptrail.sources.tables import read_table, read_catalog_table

WAREHOUSE_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)


def load_warehouse(
    spark: SparkSession, input_dir: str, database: str, preview_rows: int = 100
) -> DataFrame:
    """Overwrite the warehouse tables from ``input_dir``, preview them, and return their column profiles.

    All input schemas are validated before any table is dropped. Actions are clustered by ``date``, so date
    filters can skip whole files and a high-volume date is spread across several files. Partitioning by ``date``
    would lose data: a partitioned table cannot distinguish an empty string from null.
    """
    input_dfs = {
        table: read_table(spark, input_dir, table) for table in WAREHOUSE_TABLES
    }
    input_dfs[ACTIONS] = input_dfs[ACTIONS].orderBy("date", "action_time", "session_id")
    create_database(spark, database)
    profiles = []
    for table, df in input_dfs.items():
        overwrite_catalog_table(df, database, table)
        loaded_df = read_catalog_table(spark, database, table)
        if preview_rows:
            write_to_console(loaded_df, preview_rows)
        profiles.append(
            profile_columns(loaded_df).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, profiles)
