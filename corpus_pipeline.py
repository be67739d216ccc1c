"""Pipeline that turns raw documents into training data shards.

Each stage takes the Spark session, the previous stage's output and the input directory. All but the last return
the columns of ``documents``; any extra input columns are dropped. An empty corpus produces an empty result.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.frames import store
from shoptrail.llm.language import identify_language, train_language_model
from shoptrail.llm.mixing import mix_sources, explode_mix_segments
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.queries import (
    NUM_SHARDS,
    DEFAULT_MIX_CONFIG,
    read_benchmark,
    read_documents,
)
from shoptrail.llm.sharding import shard_documents, write_shards
from shoptrail.session import build_session
from shoptrail.storage import exists, release, tables_made, write_if_absent

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep those scoring at least ``MIN_LANGUAGE_SCORE``.

    Documents whose text is null, empty or has no letters are dropped. A null label only excludes a document from
    training, but if no document is labelled, no language is known and all documents are dropped.
    """
    docs = docs.select(COLUMNS)
    scored_docs = identify_language(docs, train_language_model(docs))
    return scored_docs.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the smallest id in each cluster."""
    return find_near_duplicates(docs.select(COLUMNS)).filter("is_kept").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the text around a question may leak its answer.

    Documents with null or empty text never match and are kept.
    """
    flagged_docs = find_contamination(
        docs.select(COLUMNS), read_benchmark(spark, sf_dir)
    )
    return flagged_docs.filter("not contaminated").select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; null is treated as a separate source.

    A document sampled twice produces two rows. Documents at either end of a source's blocks are truncated to the
    sampled words. Documents with no words contribute nothing to the mix and are dropped.
    """
    mixed_docs = explode_mix_segments(
        mix_sources(docs.select(COLUMNS), **DEFAULT_MIX_CONFIG)
    )
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Identical texts share a shard; null is treated as empty."""
    return shard_documents(docs.select(COLUMNS), NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with tables_made() as intermediates:
            stage_output = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = store(stage_output, name)
        release(previous_docs, *intermediates)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output under its name in the shared directory ``work``.

    A rerun resumes after the last completed stage, so use a separate directory for each input.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not exists(spark, f"{work}/{name}"):
            with tables_made() as intermediates:
                write_if_absent(stage(spark, docs, sf_dir), f"{work}/{name}")
            release(*intermediates)
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


def main() -> None:
    """Build training data shards from the documents in an input directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    arguments = parser.parse_args()
    spark = build_session("corpus-pipeline")
    sharded_docs = (
        run_with_checkpoints(spark, arguments.input, arguments.work)
        if arguments.work
        else run(spark, arguments.input)
    )
    write_shards(sharded_docs, arguments.output, NUM_SHARDS)


if __name__ == "__main__":
    main()
