"""Queries that run each operator with standard settings on the ``documents`` table, returning one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import fingerprints
from shoptrail.llm.credentials import HIGH_CONFIDENCE_KINDS, scan_secrets
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.frames import store, text_digest, sanitize_text, with_cyclic_lead
from shoptrail.llm.language import identify_language, train_language_model
from shoptrail.llm.licenses import scan_licenses, train_license_model
from shoptrail.llm.line_dedup import dedup_lines
from shoptrail.llm.mixing import mix_sources, round_robin_weights, word_count
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.ngram_model import score_documents
from shoptrail.llm.sharding import assign_shards, document_size_bytes
from shoptrail.operators.aggregates import salted_join
from shoptrail.sources.tables import table_path

NUM_SHARDS = 40
DEFAULT_MIX_CONFIG = {
    "weighting": round_robin_weights([5, 2, 1]),
    "budget": 1.5,
    "max_epochs": 2,
}


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(input_dir, "documents"))


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of evaluation items: ``item_id, text``."""
    return spark.read.parquet(table_path(input_dir, "benchmark"))


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_documents(spark, input_dir).select("doc_id", "text")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the corpus."""
    docs = read_documents(spark, input_dir).select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    model = train_language_model(docs.filter("not held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence family, all families it mentions, and the matching paragraphs."""
    docs = _read_texts(spark, input_dir)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        "license_family",
        F.array_join("license_families", ",").alias("license_families"),
        F.size("findings").cast("long").alias("n_findings"),
        F.to_json("findings").alias("findings"),
    )


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by bytes, co-locating identical texts."""
    sizes = read_documents(spark, input_dir).select(
        "doc_id",
        document_size_bytes().alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(
        sizes, F.col("size"), F.col("digest"), F.col("doc_id"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, input_dir), read_benchmark(spark, input_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_struct_array(F.col("spans"), "start", "end").alias("spans"),
    )


def near_duplicate_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept after deduplication."""
    return find_near_duplicates(_read_texts(spark, input_dir)).drop("text")


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash, its neighbour count within Hamming distance 3, and its robustness to an edit.

    The edit replaces the last quarter of the text with the start of the next document. A useful fingerprint is
    more similar to that of the edited text than to that of the next document.
    """
    docs = _read_texts(spark, input_dir).withColumns(
        {"text": sanitize_text(), "fingerprint": fingerprints.simhash("text")}
    )
    with_next = with_cyclic_lead(docs, "doc_id", F.struct("text", "fingerprint"))
    with_next = with_next.withColumn("n_chars", F.length("text").cast("long"))
    edited_text = F.expr(
        "concat(left(text, n_chars - n_chars div 4), left(next.text, n_chars div 4))"
    )
    fingerprints_df = with_next.withColumn("edited", edited_text).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprints.simhash("edited").alias("edited"),
        F.col("next.fingerprint").alias("next"),
    )
    fingerprints_df = store(
        fingerprints_df.withColumn("row", F.monotonically_increasing_id()),
        "edit-fingerprints",
    )
    neighbour_counts = fingerprints.find_hamming_neighbours(fingerprints_df).selectExpr(
        "fingerprint", "bigint(size(neighbours)) as n_near"
    )
    fingerprint = F.col("fingerprint")
    return salted_join(
        fingerprints_df, neighbour_counts, ["fingerprint"], "row"
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.to_hex(fingerprint).alias("fingerprint"),
        fingerprints.to_hex(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.hamming_similarity(fingerprint, F.col("edited")).alias(
            "near_edited"
        ),
        fingerprints.hamming_similarity(fingerprint, F.col("next")).alias("near_next"),
        "n_near",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split of the corpus."""
    docs = read_documents(spark, input_dir).select("doc_id", _is_held_out(5, 1), "text")
    scored, _ = score_documents(docs, ~F.col("held_out"))
    return scored.drop("text")


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence secrets, along with all detected spans."""
    scanned = scan_secrets(_read_texts(spark, input_dir))
    high_confidence_spans = F.filter(
        "spans", lambda span: span.kind.isin(*HIGH_CONFIDENCE_KINDS)
    )
    return scanned.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) as n_{kind}"
            )
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(
            _format_struct_array(high_confidence_spans, "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_struct_array(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurs earlier in the corpus."""
    return dedup_lines(_read_texts(spark, input_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        _format_struct_array(F.col("removed_spans"), "first_line", "end_line").alias(
            "removed_spans"
        ),
        "clean_text",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contribution to a mix 1.5 times the corpus size, with round-robin source weights 5, 2, 1."""
    sizes = read_documents(spark, input_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    return mix_sources(
        sizes, **DEFAULT_MIX_CONFIG, shards=NUM_SHARDS, size=F.col("size")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        _format_struct_array(F.col("pieces"), "shard", "first_word", "end_word").alias(
            "pieces"
        ),
    )


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with fields separated by colons and structs by commas."""
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )
