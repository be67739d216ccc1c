"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": ["sk", "ja", "ø", "ven", "tor", "ig", "hol", "um", "å", "ret"],
    "south": ["ci", "ón", "la", "mi", "ue", "ño", "do", "ra", "que", "es"],
    "east": ["на", "ко", "ст", "ви", "ль", "ра", "ше", "мо", "ть", "ен"],
}
# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "input",
    "result",
    "key",
    "part",
    "others",
    "digest",
    "node",
    "offset",
    "_salt",
    "_range",
    "a.b c",
]


def words(num_words: int, seed: int | str, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int | str, lang: str = "north") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(num_words, seed, lang))


def edited(text: str, num_edits: int, seed: int | str) -> str:
    """Replace ``num_edits`` random words with tokens that are unique to the seed and position."""
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{seed}x{position}"
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def edge_case_rows() -> list[tuple]:
    """Return documents with nulls in every column, empty and very long texts, and duplicate ids and rows."""
    multiline_text = "\n".join(generate_text(12, line_no) + "." for line_no in range(5))
    rows = [
        (1, multiline_text, "north", "web"),
        (1, multiline_text, "north", "web"),
        (1, generate_text(40, "same id", "south"), "south", "books"),
        (None, generate_text(30, "no id"), "north", None),
        (None, None, None, None),
        (2, None, "north", "web"),
        (3, "", "south", ""),
        (4, " \n\t\n", None, "web"),
        (5, "123 ... 456 😀 —", "north", "web"),
        (-6, "ja", "north", "books"),
        (2**63 - 1, generate_text(20, "largest id", "south"), None, "books"),
        (
            7,
            "\n".join(generate_text(40, f"long {line_no}") for line_no in range(4000)),
            "north",
            "web",
        ),
        (8, "ø" * 300_000, "north", None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_edge_case_df(spark: SparkSession, *output_cols: str) -> DataFrame:
    """Build a DataFrame of :func:`edge_case_rows` plus ``CONFLICTING_COLUMNS`` and an operator's ``output_cols``."""
    extra_cols = (
        F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)
    )
    return (
        spark.createDataFrame(edge_case_rows(), DOCUMENT_SCHEMA)
        .coalesce(2)
        .select("*", *extra_cols)
    )


def collect_and_check_edge_cases(df: DataFrame) -> list:
    """Collect an operator's output for :func:`make_edge_case_df`, asserting each input row appears once, unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    passthrough_rows = [
        (row.doc_id, row.text, row.lang, row.source, row.n_chars) for row in rows
    ]
    assert sorted(map(repr, passthrough_rows)) == sorted(map(repr, edge_case_rows()))
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
    return rows


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    """Build an empty DataFrame with the document schema."""
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
