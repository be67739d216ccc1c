"""Batch sinks for tables that each run overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import quote_identifier


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist, by default in the catalog's warehouse directory."""
    location_clause = " LOCATION :location" if location else ""
    sql_args = {"location": location} if location else None
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}",
        sql_args,
    )


def overwrite_catalog_table(df: DataFrame, database: str, table: str) -> None:
    """Drop a catalog table if it exists and recreate it from ``df``."""
    df.write.saveAsTable(
        quote_identifier(database, table), format="parquet", mode="overwrite"
    )


def overwrite_parquet_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    There is no shuffle, so each task writes one file per partition value in its input. This suits logs, where each
    file spans only a few days. Rebalance by the partition column first if the rows are not clustered by it.
    """
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return read_written_table(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only those partitions of a Parquet table for which ``df`` has data."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_by
    )


def read_written_table(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the column order and types of the ``df`` written to it."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
