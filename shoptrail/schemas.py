"""Input table schemas and helpers for enforcing them on DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
TASKS = "task_conditions"
AD_LOG = "ads_log"
BLACKLIST = "ad_blacklist"
AD_COUNTER_CARRYOVER = "ad_counter_carryover"

SCHEMAS: Mapping[str, Schema] = {
    ACTIONS: {
        "date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    USERS: {
        "user_id": "bigint",
        "username": "string",
        "name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
    PRODUCTS: {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    CITIES: {"city_id": "bigint", "city_name": "string", "area": "string"},
    TASKS: {"task_no": "bigint", "params": "string"},
    AD_LOG: {"record_id": "bigint", "arrived_at": "timestamp", "line": "string"},
    BLACKLIST: {"user_id": "string"},
    AD_COUNTER_CARRYOVER: {
        "counter_key": "string",
        "store_name": "string",
        "balance": "bigint",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in schema.items()
        )
    )


def enforce_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the schema of ``table``, dropping extra columns and raising if any are missing."""
    input_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in SCHEMAS[table] if name not in input_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_cols)}"
        )
    return cast_to_schema(df, SCHEMAS[table])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)
