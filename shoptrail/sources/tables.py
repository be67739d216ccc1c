"""Batch sources, read from a directory of Parquet tables or from a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail import storage
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    SCHEMAS,
    enforce_table_schema,
    create_empty_df,
)


def table_path(input_dir: str, table: str) -> str:
    """Return a table's path in an input directory. It may be a single Parquet file or a directory of them."""
    return f"{str(input_dir).rstrip('/')}/{table}.parquet"


def quote_identifier(*name_parts: str) -> str:
    """Quote and escape a multipart catalog identifier for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table from an input directory and enforce its declared schema."""
    return enforce_table_schema(spark.read.parquet(table_path(input_dir, table)), table)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table and enforce its declared schema, if it has one."""
    df = spark.table(quote_identifier(database, table))
    return enforce_table_schema(df, table) if table in SCHEMAS else df


def register_table_view(
    spark: SparkSession, input_dir: str, database: str, table: str
) -> None:
    """Register a table from an input directory as a catalog view, without copying data."""
    parquet_source = quote_identifier("parquet", table_path(input_dir, table))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(database, table)} AS SELECT * FROM {parquet_source}"
    )


def read_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the visitor action log from an input directory."""
    return read_table(spark, input_dir, ACTIONS)


def read_ad_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the retained ad log from an input directory and return its well-formed clicks."""
    return parse_ad_clicks(read_table(spark, input_dir, AD_LOG))


def read_blacklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the banned users from an input directory, or return an empty DataFrame if it has no blacklist."""
    if not storage.exists(spark, table_path(input_dir, BLACKLIST)):
        return create_empty_df(spark, SCHEMAS[BLACKLIST])
    return read_table(spark, input_dir, BLACKLIST)
