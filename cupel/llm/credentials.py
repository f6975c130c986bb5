"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Some matches are conclusive on their own, such as ``password = ...``. A username, host or random-looking string
is a weak signal, and is reported only if a complementary match is nearby in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from cupel.llm.frames import (
    document_key,
    join_side,
    pack_columns,
    int_div,
    store,
    unpack_columns,
)
from cupel.operators.frames import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule for one kind of credential part. Its span is the last capture group of each match passing ``accepts``."""

    kind: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


def _has_mixed_case_and_digit(value: str) -> bool:
    return all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Strong rules come first. Patterns use only syntax supported by both Python and RE2.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    DetectionRule("access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{16,})"),
    DetectionRule("hex", SECRET, True, r"([0-9a-f]{24,})"),
    DetectionRule("url_user", IDENTIFIER, False, r"://([^\s:/@]+):[^\s/@]+@"),
    DetectionRule("url_password", SECRET, False, r"://[^\s:/@]*:([^\s/@]+)@"),
    DetectionRule(
        "url_host",
        ENDPOINT,
        False,
        r"://(?:[^\s/@]*@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        False,
        rf"(?:\b|_)(?i:user(?:_?name|_?id)?|uid|login|account(?:_?name)?|(?:client|key|app)_?id){_ASSIGNMENT_PATTERN}([\w.@-]*\w)",
    ),
    DetectionRule(
        "phrase",
        SECRET,
        False,
        rf"(?:\b|_)(?i:pass(?:word|wd|phrase)?|pwd|(?:access|account|secret)_?key){_ASSIGNMENT_PATTERN}([^\s\"';,]{{3,}})",
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        False,
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?:\w+://)?[\w.-]*\w(?::[0-9]+)?)",
    ),
    DetectionRule(
        "socket", ENDPOINT, False, r"\b((?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5})\b"
    ),
    DetectionRule(
        "random",
        SECRET,
        False,
        r"([A-Za-z0-9+/_-]{32,}={0,2})",
        _has_mixed_case_and_digit,
    ),
)

# A scope ends at a blank line, at a section header such as [default] and at a YAML document marker.
SCOPE_BREAK = r"\n[ \t\r]*(?:\[[^\[\]\n]*\][ \t\r]*|---[ \t\r]*)?(?=\n)"


def find_secrets(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start offset, then rule order.

    A finding has ``start`` and exclusive ``end`` in code points, the ``kind``, ``role`` and ``strong`` of its
    rule, and ``partner``: the start offset of the nearest complementary match, or null. A secret complements an
    identifier or an endpoint if both are in the same scope, at most ``reach`` characters apart. Strong matches are
    always reported. Weak matches need a partner, and are dropped if they overlap a match from an earlier rule.
    ``match_start`` is the offset of the full regex match: for an assignment, the name rather than the value.

    Null or empty text has no findings. Each row's text is scanned in full, regardless of length and of null or
    duplicate IDs. Extra columns are ignored, and empty input produces no rows.
    """
    keys_df, findings_df = _scan_for_secrets(docs, reach)
    findings = coalesce(
        "findings", array().cast(findings_df.schema["findings"].dataType)
    )
    return keys_df.join(findings_df, "key", "left").select(
        "key.doc_id", findings.alias("findings")
    )


def redact_secrets(
    docs: DataFrame, *, reach: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask the ``find_secrets`` findings in ``text``. Overlapping findings share one mask, and null text stays null."""
    _, findings_df = _scan_for_secrets(docs, reach)
    text, findings = col("text"), col("findings")

    def redact_finding(acc: Column, finding: Column) -> Column:
        masked_segment = concat(
            substring(text, acc.upto + 1, finding.start - acc.upto), lit(mask)
        )
        suffix = when(finding.start >= acc.upto, masked_segment).otherwise("")
        return struct(
            concat(acc.text, suffix).alias("text"),
            greatest(acc.upto, finding.end).alias("upto"),
        )

    initial_acc = struct(lit("").alias("text"), lit(0).alias("upto"))
    redacted = aggregate(
        findings,
        initial_acc,
        redact_finding,
        lambda acc: concat(acc.text, substr(text, acc.upto + 1)),
    )
    lookup_df = join_side(store(findings_df, counting=size(findings)))
    return unpack_columns(
        pack_columns(docs, key=document_key(), text=text).join(
            lookup_df, "key", "left"
        ),
        text=coalesce(redacted, text),
    )


def _scan_for_secrets(docs: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Return all document keys, and the findings for documents that have any. Each text is read once."""
    if reach < 1:
        raise ValueError("reach must be at least one character")
    match_rules_udf = arrow_udf(
        _match_rules_batch,
        "array<struct<rule int, start int, end int, scope int, match_start int>>",
    )
    scanned_df = materialize(
        docs.select(document_key().alias("key"), match_rules_udf("text").alias("parts"))
    )
    rule_cols = {
        name: lit([getattr(rule, name) for rule in RULES])[col("rule")]
        for name in ("kind", "role", "strong")
    }
    matches_df = scanned_df.select("key", inline("parts")).withColumns(rule_cols)
    reported_df = _join_nearest_complement(matches_df, reach).filter(
        col("strong") | isnotnull("partner")
    )
    finding = struct("start", "end", *rule_cols, "partner", "match_start").alias(
        "finding"
    )
    sorted_findings = sort_array(collect_list(struct("start", "rule", finding)))
    return scanned_df.select("key"), reported_df.groupBy("key").agg(
        sorted_findings["finding"].alias("findings")
    )


def _match_rules_batch(texts: pa.Array) -> pa.Array:
    """Return the rule matches for each text. A combined regex first filters out texts that cannot have findings."""
    prefilter_pattern = "|".join(
        rule.pattern for rule in RULES if rule.strong or rule.role == SECRET
    )
    candidates = pc.if_else(
        pc.match_substring_regex(texts, prefilter_pattern), texts, None
    )
    match_type = pa.struct(
        {name: pa.int32() for name in ("rule", "start", "end", "scope", "match_start")}
    )
    return pa.array(
        [_match_rules(text) if text else [] for text in candidates.to_pylist()],
        pa.list_(match_type),
    )


def _match_rules(text: str) -> list[tuple[int, int, int, int, int]]:
    scope_boundaries = [match.end() for match in re.finditer(SCOPE_BREAK, text)]
    matches, matched_mask = [], bytearray(len(text))
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if rule.accepts(text[start:end]) and (
                rule.strong or matched_mask.find(1, start, end) < 0
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                matches.append(
                    (
                        rule_index,
                        start,
                        end,
                        bisect_right(scope_boundaries, start),
                        match.start(),
                    )
                )
    return matches


def _join_nearest_complement(matches_df: DataFrame, reach: int) -> DataFrame:
    """Pair each match with its nearest complementary match using a binned interval join.

    Bins are ``reach`` characters wide, so a text with many credentials is spread across tasks and each
    match is compared only with its neighbours.
    """

    def explode_bins(margin: int) -> DataFrame:
        range_start = greatest(col("start") - margin, lit(0))
        range_end = col("end") + margin
        return matches_df.withColumn(
            "bin",
            explode(sequence(int_div(range_start, reach), int_div(range_end, reach))),
        )

    is_secret = col("role") == SECRET
    candidate_span = struct("start", "end").alias("other")
    candidates_df = (
        explode_bins(0)
        .select(
            "key", "scope", "bin", (~is_secret).alias("suits_secret"), candidate_span
        )
        .distinct()
    )
    distance = greatest(
        col("other.start") - col("end"), col("start") - col("other.end")
    )
    return (
        explode_bins(reach)
        .withColumn("suits_secret", is_secret)
        .join(candidates_df, ["key", "scope", "bin", "suits_secret"], "left")
        .groupBy(*matches_df.columns)
        .agg(
            F.min(when(distance <= reach, struct(distance, "other.start")))[
                "start"
            ].alias("partner")
        )
    )
