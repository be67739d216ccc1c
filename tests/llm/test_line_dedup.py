"""Line deduplication over sliding windows."""

from __future__ import annotations

import random

from shoptrail.llm import queries
from shoptrail.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    make_documents_df,
)


def dedup_lines_sequentially(texts: list[str]) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining = (line for index, line in enumerate(lines) if index not in removed)
        results.append((len(lines), len(removed), "\n".join(remaining)))
    return results


def outcomes(result_df) -> list[tuple]:
    return [
        (row.n_lines, row.n_removed, row.clean_text)
        for row in collect_sorted_by_id(result_df)
    ]


def test_merges_overlapping_duplicates_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\n b\r\n\nc\nd\ny\na\nb\nc", "a\nb\nz\nc\nd"]
    rows = collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))
    assert [row.clean_text for row in rows] == [texts[0], "x\ny", texts[2]]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [
        [],
        [(1, 6), (7, 10)],
        [],
    ]


def test_matches_sequential_reference(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(rng.choices([*"abcdefg", " a", "ab", "", "\t"], k=rng.randint(0, 14)))
        for _ in range(200)
    ]
    texts += ["one\ntwo\nthree"] * 100 + [
        "\n".join(str(i % 40_000) for i in range(100_000))
    ]
    assert outcomes(
        dedup_lines(make_documents_df(spark, texts).repartition(5))
    ) == dedup_lines_sequentially(texts)


def test_sample_corpus_matches_sequential_reference(spark, sample_folder):
    texts = [
        row.text
        for row in collect_sorted_by_id(queries.read_documents(spark, sample_folder))
    ]
    assert outcomes(
        queries.deduplicated_lines(spark, sample_folder)
    ) == dedup_lines_sequentially(texts)


def test_edge_case_rows(spark):
    rows = collect_and_check_edge_cases(
        dedup_lines(make_edge_case_df(spark, "N_Lines", "clean_text", "windows"))
    )
    assert [
        (row.doc_id, row.n_removed, row.clean_text)
        for row in rows
        if row.clean_text != row.text
    ] == [(1, 5, "")]
    assert {row.n_lines for row in rows if row.text is None} == {0}


def test_empty_corpus(spark):
    assert dedup_lines(make_empty_corpus(spark)).collect() == []
