"""Erase users' data from every table that records user activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import storage
from shoptrail.plans.counters import USER_STORE
from shoptrail.schemas import ACTIONS, AD_LOG, BLACKLIST, AD_COUNTER_CARRYOVER
from shoptrail.sources.tables import table_path

_AD_LOG_USER_ID_PATTERN = (
    r"\A[\x00-\x20]*+(?:[^\x00-\x20]++[\x00-\x20]++){3}([^\x00-\x20]+)"
)
_COUNTER_KEY_USER_ID_PATTERN = r"(?s)\A[^_]*+_[^_]*+_(.+)"


class ErasureError(RuntimeError):
    """Raised when an output table still contains an erased user's rows or is missing another user's rows."""


def find_closed_accounts(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values that have actions but no matching account."""
    return (
        actions.select("user_id")
        .dropna()
        .distinct()
        .join(accounts, "user_id", "left_anti")
    )


def erase_users(
    spark: SparkSession, input_dir: str, users: DataFrame, output_dir: str
) -> DataFrame:
    """Copy the action log, ad log, blacklist and counters to ``output_dir``, excluding the rows of ``users``.

    The user id is the fourth token of an ad-log line, even if the line is not a valid click, and the last part of
    a user counter's key. Ids are compared as exact strings. All other rows are preserved, including duplicates,
    with the same schema. ``input_dir`` is never modified: the erasure only takes effect once its owner replaces
    the original tables with the new ones.

    Erased rows are never written to any table. Each table is written atomically and skipped if it already exists,
    so rerunning resumes an interrupted run. The output is read back and its row counts are reconciled per user;
    an ``output_dir`` left over from a different request raises :class:`ErasureError`.

    Returns ``rows_before``, ``erased_rows``, ``erased_users`` and ``rows_after`` for each ``table_name``.
    """
    erased_ids = storage.materialize(
        users.selectExpr("string(user_id) as _erased").dropna().distinct(),
        "erased-users",
    )
    try:
        audits = []
        for table, user_id_expr in _user_id_exprs_by_table().items():
            source_df, target_path = spark.read.parquet(
                table_path(input_dir, table)
            ), table_path(output_dir, table)
            storage.write_if_absent(
                source_df.join(
                    erased_ids, user_id_expr == F.col("_erased"), "left_anti"
                ),
                target_path,
            )
            audit = _reconcile_row_counts(
                source_df, spark.read.parquet(target_path), user_id_expr, erased_ids
            )
            audits.append(audit.select(F.lit(table).alias("table_name"), "*"))
        report = storage.materialize(reduce(DataFrame.union, audits), "erasure-report")
    finally:
        storage.release(erased_ids)
    if mismatched_tables := sorted(
        row.table_name for row in report.filter("mismatches > 0").collect()
    ):
        raise ErasureError(
            f"{', '.join(mismatched_tables)} in {output_dir} must come from another request; name a new folder"
        )
    return report.drop("mismatches")


def _user_id_exprs_by_table() -> dict[str, Column]:
    """Map each table to an expression for a row's user id as a string, or null if the row has no user."""

    def extract_or_null(column: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))

    return {
        ACTIONS: F.col("user_id").cast("string"),
        AD_LOG: extract_or_null("line", _AD_LOG_USER_ID_PATTERN),
        BLACKLIST: F.col("user_id").cast("string"),
        AD_COUNTER_CARRYOVER: F.when(
            F.col("store_name") == USER_STORE.name,
            extract_or_null("counter_key", _COUNTER_KEY_USER_ID_PATTERN),
        ),
    }


def _reconcile_row_counts(
    source_df: DataFrame,
    target_df: DataFrame,
    user_id_expr: Column,
    erased_ids: DataFrame,
) -> DataFrame:
    """Return one row of audit counts for a table; ``mismatches`` counts the users with an unexpected row count."""
    combined_df = source_df.select(
        user_id_expr.alias("owner"), F.lit(True).alias("is_old")
    ).union(target_df.select(user_id_expr, F.lit(False)))
    user_counts = combined_df.groupBy("owner").agg(
        F.expr("count_if(is_old) as had"), F.expr("count_if(not is_old) as has")
    )
    return user_counts.join(erased_ids, F.expr("owner = _erased"), "left").selectExpr(
        "zeroifnull(sum(had)) as rows_before",
        "zeroifnull(sum(had) filter (where _erased is not null)) as erased_rows",
        "count(_erased) as erased_users",
        "zeroifnull(sum(has)) as rows_after",
        "count_if(has != if(_erased is null, had, 0)) as mismatches",
    )
