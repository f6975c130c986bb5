"""Tests for secret scanning. All credentials, accounts and hosts in this file are fake."""

import hashlib
import random
import re

from cupel.llm import queries
from cupel.llm.credentials import find_secrets, redact_secrets
from tests.compare import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    make_texts_df,
    with_colliding_columns,
)

ACCESS = "AKIA" + "MADEUP01" * 2
RANDOM = "Made0Up/" * 5

STRONG_RULES = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def strong_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(spark, texts, **options):
    return [
        row.findings
        for row in sorted(
            find_secrets(make_texts_df(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        f"the build id is {RANDOM}": [],
        "user = maria, host = db.example.test, see https://docs.example.test": [],
        f"{ACCESS} {RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS)],
        f"{ACCESS} {'far ' * 60}{RANDOM}": [("access", ACCESS)],
        "[one]\nuser = maria\n[two]\npwd = abc1": [],
        "DB_USER=maria\nDB_PWD=abc1\n10.0.0.7:5432": [
            ("account", "maria"),
            ("phrase", "abc1"),
            ("socket", "10.0.0.7:5432"),
        ],
        "é😀 pg://bob:s3c@db.test:1/x": [
            ("url_user", "bob"),
            ("url_password", "s3c"),
            ("url_host", "db.test:1"),
        ],
        "host: db.test password: 'abcdef'": [("host", "db.test"), ("assign", "abcdef")],
    }
    for text, findings in zip(cases, scan_secrets(spark, cases), strict=True):
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == cases[text]


def test_interval_join_finds_nearest_complementary_match_across_bins(spark):
    rng, text, spans = random.Random(0), "", []
    for _ in range(300):
        name, value = rng.choice(["user", "pwd"]), "x" * rng.choice([3, 5, 31])
        text += f"{' ' * rng.randint(1, 30)}{name}="
        spans.append((name, len(text), len(text := text + value)))
    expected = []
    for name, start, end in spans:
        gap, partner_start = min(
            (max(other[1] - end, start - other[2]), other[1])
            for other in spans
            if other[0] != name
        )
        expected += [(start, end, partner_start)] * (gap <= 20)
    (findings,) = scan_secrets(spark, [text], reach=20)
    assert [
        (finding.start, finding.end, finding.partner) for finding in findings
    ] == expected
    assert 50 < len(expected) < 250


def test_strong_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_key",
        "PassWD",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEF12",
        "0123456789ab",
        "é",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(200)] + [
        "token=token = abcdefgh"
    ]
    actual = [
        [(f.kind, f.start, f.end) for f in findings if f.strong]
        for findings in scan_secrets(spark, texts)
    ]
    assert actual == list(map(strong_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(STRONG_RULES)


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    secret = f'token = "{"ab12" * 8}" or {ACCESS}.'
    rows = [
        (1, None),
        (2, ""),
        (None, secret),
        (3, "clean"),
        (3, ACCESS),
        (3, ACCESS),
        (4, f"{long_text} {secret}"),
    ]
    docs_df = with_colliding_columns(make_texts_df(spark, rows))
    counts = [
        (row.doc_id, len(row.findings)) for row in find_secrets(docs_df).collect()
    ]
    assert_same_rows(
        counts, [(1, 0), (2, 0), (None, 3), (3, 0), (3, 1), (3, 1), (4, 3)]
    )
    redacted_rows, masked = (
        redact_secrets(docs_df, mask="#").collect(),
        'token = "#" or #.',
    )
    expected = [
        (1, None),
        (2, ""),
        (None, masked),
        (3, "clean"),
        (3, "#"),
        (3, "#"),
        (4, f"{long_text} {masked}"),
    ]
    assert_same_rows([(row.doc_id, row.text) for row in redacted_rows], expected)
    assert_colliding_columns_preserved(redacted_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(spark, [])
        == redact_secrets(make_texts_df(spark, [])).collect()
        == []
    )


def test_linked_secrets_counts_and_hashes_strong_findings(spark, medium_data):
    expected = []
    for doc_id, text in fetch_rows(medium_data, "SELECT doc_id, text FROM documents"):
        spans = strong_spans(text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(queries.linked_secrets(spark, medium_data).drop("spans"), expected)


def test_linked_secrets_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("é😀 Token = 'abcdef' passwd=short", (1, 0, 0), "assign:3:18", ""),
        (
            f"secret={'ab12' * 6} host=db.test",
            (1, 0, 1),
            "assign:0:31,hex:7:31",
            ",host:37:44",
        ),
        (
            f"{ACCESS}TOKEN={ACCESS}",
            (1, 2, 0),
            "access:0:25,assign:20:46,access:26:46",
            "",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    make_texts_df(spark, enumerate(case[0] for case in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(strong.encode()).hexdigest(), strong + weak)
        for doc_id, (_, counts, strong, weak) in enumerate(cases)
    ]
    assert_same_rows(queries.linked_secrets(spark, str(tmp_path)), expected)
