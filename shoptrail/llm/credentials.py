"""Detect secrets in text, including multi-part credentials.

High-confidence matches are always reported. Low-confidence matches, such as a user name, a short password or a
host, are reported only if a complementary match occurs nearby in the same scope, so that together they grant access.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import map_text_chunks
from shoptrail.llm.frames import unwrap_rows, store, sanitize_text
from shoptrail.llm.spans import replace_spans


class _DetectionRule(NamedTuple):
    """A regex rule whose ``value`` capture group, if present, must be at least ``shortest`` characters long.

    The reported span is the ``part`` capture group if present, otherwise the whole match.
    """

    kind: str
    pattern: str
    shortest: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\x00-\x20"',;<>&]"""
_URL_SCHEME_PATTERN = r"\b[a-z][a-z0-9+]{1,20}://"
_URL_USER = r"[^\x00-\x20/:@]"
_URL_PASSWORD = r"[^\x00-\x20/@]"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_IDENTIFIER_KEY_PATTERN = r"(?i:user(?:_?name|[_\x20]?id)?|uid|login|(?:client|app|account|tenant|key)[_-]?(?:s?id|name))"
_SECRET_KEY_PATTERN = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret|private)[_-]?key)"

_DETECTION_RULES = (
    _DetectionRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    _DetectionRule("access", r"AKIA[A-Z0-9]{16,}"),
    _DetectionRule("hex", r"[0-9a-f]{24,}"),
    _DetectionRule(
        "identifier",
        rf"(?:\b|_)(?P<part>{_IDENTIFIER_KEY_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{2,}})",
    ),
    _DetectionRule("identifier", r"\bASIA[A-Z0-9]{16}\b"),
    _DetectionRule(
        "identifier", rf"{_URL_SCHEME_PATTERN}(?P<part>{_URL_USER}+):{_URL_PASSWORD}+@"
    ),
    _DetectionRule(
        "secret",
        rf"(?:\b|_)(?P<part>{_SECRET_KEY_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}})",
    ),
    _DetectionRule(
        "secret", rf"{_URL_SCHEME_PATTERN}{_URL_USER}*:(?P<part>{_URL_PASSWORD}+)@"
    ),
    _DetectionRule("opaque", r"[A-Za-z0-9+/_-]{32,}={0,2}"),
    _DetectionRule(
        "endpoint",
        rf"{_URL_SCHEME_PATTERN}(?:{_URL_PASSWORD}+@)?(?P<part>{_HOST_PATTERN})",
    ),
    _DetectionRule(
        "endpoint",
        rf"(?:\b|_)(?P<part>(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN})",
    ),
)

HIGH_CONFIDENCE_KINDS = "assign", "access", "hex"
KINDS = *HIGH_CONFIDENCE_KINDS, "identifier", "secret", "opaque", "endpoint"
_SECRET_KINDS = "assign", "hex", "secret", "opaque"

# A scope ends at a blank line, a document separator, a code fence, or the header of a configuration section.
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n(?=[\x20\t\r]*(?:\n|---|```|\[[^\[\]\n]+\][\x20\t\r]*\n))"
)
_MATCHES_SCHEMA = "array<struct<start: bigint, rank: int, end: bigint, scope: int>>"


def scan_secrets(
    docs_df: DataFrame, max_gap: int = 256, mask: str = "[REDACTED]"
) -> DataFrame:
    """Scan each ``text`` in full and add the ``spans`` of all secrets, plus ``redacted_text`` with them masked.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start and then
    by :data:`KINDS` order, and spans of different kinds may overlap. The high-confidence kinds are always reported:
    ``assign`` (a value of six or more characters assigned to a key such as "password"), ``access`` (a cloud access
    key id) and ``hex`` (24 or more hexadecimal digits). Low-confidence kinds require a corroborating match in the
    same scope, at most ``max_gap`` characters away:

    * ``secret`` (any other password) and ``opaque`` (a long run of mixed letters and digits) require an access key
      id, an ``identifier`` or an ``endpoint``;
    * ``identifier`` (a user or client) and ``endpoint`` (a host) require a secret of any kind.

    Null and empty texts have no spans and are left unchanged. Matches in different rows never corroborate each
    other, even if the rows share an id. The corroboration join shuffles only matches, keyed by row and position bin.
    """
    wrapped_df = docs_df.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("input")
    )
    scanned_df = store(
        map_text_chunks(
            wrapped_df,
            sanitize_text("input.text"),
            _find_matches,
            {"parts": _MATCHES_SCHEMA},
        ),
        "secrets",
    )
    corroborated_df = _find_corroborated_matches(
        scanned_df.select("row", F.inline("parts")), max_gap
    )
    corroborated_df = corroborated_df.groupBy("row").agg(
        F.expr("collect_set(struct(start, rank, end, scope)) as linked")
    )

    high_confidence_matches = F.filter(
        "parts", lambda match: _is_kind_in(match.rank, HIGH_CONFIDENCE_KINDS)
    )
    needs_corroboration = F.size(high_confidence_matches) < F.size("parts")
    joined_df = scanned_df.filter(needs_corroboration).join(
        corroborated_df, "row", "left"
    )
    spans = F.transform(
        F.sort_array(
            F.concat(high_confidence_matches, F.coalesce("linked", F.array()))
        ),
        lambda match: F.struct(
            F.lit(list(KINDS))[match.rank].alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
        ),
    )
    spans_df = joined_df.unionByName(
        scanned_df.filter(~needs_corroboration), allowMissingColumns=True
    ).withColumn("spans", spans)
    redacted_df = spans_df.withColumn(
        "redacted_text", replace_spans(F.col("input.text"), F.col("spans"), mask)
    )
    return unwrap_rows(redacted_df, "spans", "redacted_text")


def _is_kind_in(rank: Column, kinds: tuple[str, ...]) -> Column:
    return rank.isin(*map(KINDS.index, kinds))


def _find_matches(texts: pa.Array) -> dict[str, pa.Array]:
    """Return the rule matches in each text. If several rules match the same span, the first takes precedence.

    Arrow's linear-time regex engine prefilters the texts for each rule.
    """
    matches_per_text: list[dict[tuple, tuple]] = [{} for _ in range(len(texts))]
    for rule in _DETECTION_RULES:
        pattern, rank = re.compile(rule.pattern, re.ASCII), KINDS.index(rule.kind)
        part_group, value_group = (
            pattern.groupindex.get(name, 0) for name in ("part", "value")
        )
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            text = texts[text_index].as_py()
            scope_boundaries = [
                boundary.end() for boundary in _SCOPE_BOUNDARY_PATTERN.finditer(text)
            ]
            for match in pattern.finditer(text):
                if len(match[value_group]) >= rule.shortest and (
                    rule.kind != "opaque" or _has_mixed_case_and_digits(match[0])
                ):
                    start, end = match.span(part_group)
                    matches_per_text[text_index].setdefault(
                        (start, end),
                        (start, rank, end, bisect_right(scope_boundaries, start)),
                    )
    fields = {
        "start": pa.int64(),
        "rank": pa.int32(),
        "end": pa.int64(),
        "scope": pa.int32(),
    }
    return {
        "parts": pa.array(
            [list(matches.values()) for matches in matches_per_text],
            pa.list_(pa.struct(fields)),
        )
    }


def _has_mixed_case_and_digits(token: str) -> bool:
    return all(
        any(map(predicate, token))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )


def _find_corroborated_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Return the low-confidence matches that have a corroborating match. The result may contain duplicates.

    The range join is implemented as an equi-join on bins of ``max_gap`` characters. A rule's matches do not
    overlap, so the number of matches per bin is bounded regardless of text or scope length.
    """
    bin_size = max(1, max_gap)
    matches_df = matches_df.withColumn(
        "is_secret", _is_kind_in(F.col("rank"), _SECRET_KINDS)
    )

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence((start - {margin}) div {bin_size}, (end + {margin}) div {bin_size})"
        return df.withColumn("stretch", F.explode(F.expr(bins_expr)))

    low_confidence_df = explode_bins(
        matches_df.filter(~_is_kind_in(F.col("rank"), HIGH_CONFIDENCE_KINDS)), 0
    ).alias("weak")
    join_condition = F.expr(
        "weak.row = partner.row and weak.scope = partner.scope and weak.stretch = partner.stretch"
        " and weak.is_secret != partner.is_secret"
        f" and greatest(partner.start - weak.end, weak.start - partner.end) between 0 and {max_gap}"
    )
    return low_confidence_df.join(
        explode_bins(matches_df, max_gap).alias("partner"), join_condition, "left_semi"
    )
