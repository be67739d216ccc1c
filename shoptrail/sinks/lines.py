"""Publishing clicks in the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.clicks import format_click_line
from shoptrail.sources.streams import KAFKA, Endpoint


def publish_click_lines(clicks_df: DataFrame, destination: Endpoint) -> None:
    """Append each click as one keyless message to a Kafka topic or a directory of text files.

    Clicks with a line break in any field are dropped, since they would be read back as two records.
    """
    messages_df = clicks_df.select(format_click_line().alias("value"))
    writer = messages_df.filter(~messages_df["value"].rlike(r"[\r\n]")).write
    writer.format(destination.format).options(**destination.options).mode(
        "append"
    ).save()


def read_published_lines(spark: SparkSession, destination: Endpoint) -> DataFrame:
    """Read all messages from a destination into a ``line`` column."""
    options = dict(destination.options)
    if destination.format == KAFKA:
        options["startingOffsets"] = "earliest"
    return (
        spark.read.format(destination.format)
        .options(**options)
        .load()
        .selectExpr("string(value) as line")
    )
