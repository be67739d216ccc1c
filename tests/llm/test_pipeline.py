"""Corpus pipeline stages, from raw documents to shards."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edited,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
)

QUESTION = generate_text(15, "question")
# Expected (remaining doc IDs, row count) for the edge-case rows, for the stages where the result is fixed.
ALL_IDS = {None, -6, 1, 2, 3, 4, 5, 7, 8, 2**63 - 1}
EDGE_CASE_OUTCOMES = {
    "language_id": (ALL_IDS - {2, 3, 4, 5}, 8),
    "near_dedup": (ALL_IDS - {3}, 10),
    "decontamination": (ALL_IDS - {7}, 12),
    "sharding": (ALL_IDS, 13),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {
        doc_id: generate_text(200, doc_id, ("north", "south")[doc_id % 2])
        for doc_id in range(90)
    }
    texts |= {
        100: texts[0],
        102: edited(texts[2], 1, 0),
        104: f"{generate_text(80, 'leak')} {QUESTION}",
    }
    texts |= {106: "1 2 3", 108: None}
    rows = [
        (
            doc_id,
            text,
            ("north", "south")[doc_id % 2],
            f"s{doc_id % 3}",
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    rows.append((110, "未知的文字 没有标签", None, "s0", 10))
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    benchmark_items = [(1, QUESTION), (2, generate_text(40, "long 3999"))]
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} <= set(range(90))
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text) and 0 <= row.shard < 40
    assert words_by_source == pytest.approx(
        {"s0": 12_000, "s1": 10_000, "s2": 5_000}, abs=32
    )
    assert Counter(row.doc_id for row in rows if row.source == "s0").keys() == set(
        range(0, 90, 3)
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_failed_run_resumes_from_last_checkpoint(spark, folder, tmp_path, monkeypatch):
    def run_filter_stages(**conditions: str):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))

    failing_condition = "assert_true(doc_id < 0, 'stop made up for the test') is null"
    with pytest.raises(Exception, match="made up for the test"):
        run_filter_stages(first="doc_id < 6", second=failing_condition)
    assert [path.name for path in tmp_path.iterdir()] == ["first"]
    assert sorted(
        row.doc_id
        for row in run_filter_stages(
            first=failing_condition, second="doc_id > 2"
        ).collect()
    ) == [3, 4, 5]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_corpus(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        make_edge_case_df(spark, "score", "is_kept", "contaminated", "pieces", "shard"),
        folder,
    )
    assert result_df.columns == corpus_pipeline.COLUMNS + ["size", "shard", "slot"] * (
        name == "sharding"
    )
    rows = result_df.collect()
    if name in EDGE_CASE_OUTCOMES:
        assert ({row.doc_id for row in rows}, len(rows)) == EDGE_CASE_OUTCOMES[name]
    else:
        assert rows and all(row.text.split() for row in rows)
    assert stage(spark, make_empty_corpus(spark), folder).collect() == []
