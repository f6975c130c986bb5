"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.lines import (
    edit_distance,
    fingerprint_lines,
    remove_repeated_lines,
    within_edit_distance,
)
from tests.compare import assert_same_rows, fetch_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    brute_force_components,
    generate_text,
    make_texts_df,
    with_colliding_columns,
    replace_words,
)


def reference_edit_distance(one, other):
    row = list(range(len(other) + 1))
    for char in one:
        prev_row, row = row, [row[0] + 1]
        for i, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (char != other_char)
                )
            )
    return row[-1]


def compute_sketches(lines, **options):
    return [
        line["sketch"]
        for line in fingerprint_lines(pa.array(["\n".join(lines)]), **options)[
            0
        ].as_py()
    ]


def normalized_hamming_distance(one, other):
    return (int.from_bytes(one) ^ int.from_bytes(other)).bit_count() / (8 * len(one))


def meet(one, other):
    has_matching_block = any(
        one[i : i + 8] == other[i : i + 8] for i in range(0, len(one), 8)
    )
    return has_matching_block and normalized_hamming_distance(one, other) <= 0.25


def add_typos(line, rng, num_typos):
    for i in rng.sample([i for i, char in enumerate(line) if char != " "], num_typos):
        line = f"{line[:i]}ж{line[i + 1 :]}"
    return line


@settings(max_examples=1_500)
@given(st.text("abc ", max_size=12), st.text("abc ", max_size=12), st.integers(0, 9))
def test_edit_distance_matches_reference(one, other, limit):
    assert edit_distance(one, other) == reference_edit_distance(one, other)
    assert within_edit_distance(one, other, limit) == (
        reference_edit_distance(one, other) <= limit
    )


def test_within_edit_distance_is_exact_for_thousands_of_edits():
    line = generate_text(0, 5_000)
    edited = add_typos(line, random.Random(0), 6_000)
    assert within_edit_distance(line, edited, 6_000) and not within_edit_distance(
        line, edited, 5_999
    )


def test_unrelated_lines_have_dissimilar_fingerprints_at_any_length():
    for num_words in (10, 100, 5_000):
        assert (
            normalized_hamming_distance(
                *compute_sketches(
                    [generate_text(1, num_words), generate_text(2, num_words)]
                )
            )
            > 0.35
        )


def test_ngrams_are_sorted_at_most_about_twice_and_rarely_searched(monkeypatch):
    lines = [generate_text(n, 60) for n in range(100)] + [
        generate_text(0, 1_000),
        "again and " * 20,
    ]
    sort = np.sort
    search = np.searchsorted
    sort_sizes = []
    search_sizes = []
    monkeypatch.setattr(
        np, "sort", lambda values: sort_sizes.append(values.size) or sort(values)
    )
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: search_sizes.append(keys.size) or search(array, keys),
    )
    assert len(compute_sketches(lines)) == len(lines)
    total_chars = sum(map(len, lines))
    assert sum(sort_sizes) < 2.2 * total_chars
    assert sum(search_sizes) < 0.2 * total_chars


def test_sorts_only_ngrams_that_may_repeat_or_affect_the_sketch(monkeypatch):
    lines = [generate_text(n, 60) for n in range(100)]
    sort, sort_sizes = np.sort, []
    monkeypatch.setattr(
        np, "sort", lambda values: sort_sizes.append(values.size) or sort(values)
    )
    assert len(compute_sketches(lines)) == len(lines)
    assert sum(sort_sizes) < 0.7 * sum(map(len, lines))


@pytest.mark.parametrize(
    ("blocks", "voters", "expected"),
    [(8, 7, "c7514409e7a9"), (3, 1, "7910ba22b7f6"), (13, 9, "f1055d2de700")],
)
def test_fingerprints_match_full_sort_baseline(blocks, voters, expected):
    lines = [
        "a",
        "é1",
        "a" * 13,
        "a" * 500,
        generate_text(0, 12_000),
        *(generate_text(n, n) for n in range(1, 300)),
    ]
    lines += ["again and " * repeats for repeats in range(1, 20)]
    sketches = compute_sketches(lines, blocks=blocks, voters=voters)
    assert hashlib.sha256(b"".join(sketches)).hexdigest()[:12] == expected


def test_digests_are_sensitive_to_ngram_order():
    lines = [
        " word ".join(["", *order, ""]) for order in ("abba", "baab", "abab", "ABBA")
    ]
    digests = [
        line["digest"]
        for line in fingerprint_lines(pa.array(["\n".join(lines)]))[0].as_py()
    ]
    assert len(set(digests)) == 3 and digests[0] == digests[3]


def test_fingerprint_is_independent_of_surrounding_lines():
    lines = [
        "a",
        "ab",
        "abcd",
        "abcde",
        generate_text(0, 3),
        "b",
        generate_text(1, 200),
        "a",
    ]
    assert compute_sketches(lines) == [compute_sketches([line])[0] for line in lines]
    assert len(set(compute_sketches(lines))) == len(set(lines))


@pytest.mark.parametrize(
    ("characters", "blocks", "after_typo", "after_word"),
    [(100, 8, 0.97, 0.8), (300, 8, 0.99, 0.99), (100, 16, 0.99, 0.9)],
)
def test_candidate_recall_for_edited_lines_meets_documented_rate(
    characters, blocks, after_typo, after_word
):
    rng = random.Random(0)
    lines = [generate_text(n, 90)[:characters] for n in range(300)]
    mistyped = [add_typos(line, rng, 1) for line in lines]
    reworded = [
        replace_words(line, rng.randrange(10), by=generate_text(-n, 1))
        for n, line in enumerate(lines)
    ]
    for edited, min_recall in ((mistyped, after_typo), (reworded, after_word)):
        matches = map(
            meet,
            compute_sketches(lines, blocks=blocks),
            compute_sketches(edited, blocks=blocks),
        )
        assert sum(matches) > min_recall * len(lines)


@pytest.mark.parametrize(
    ("characters", "shift"), [(1_000, 80), (3_000, 200), (20_000, 1_000)]
)
def test_long_line_sketches_match_after_early_insertion_or_deletion(characters, shift):
    lines = [generate_text(n, characters // 5)[:characters] for n in range(100)]
    added = [
        f"{line[:20]} {generate_text(f'new {n}', shift)[:shift]} {line[20:]}"
        for n, line in enumerate(lines)
    ]
    removed = [line[:20] + line[20 + shift :] for line in lines]
    for edited in (added, removed):
        assert sum(
            map(meet, compute_sketches(lines), compute_sketches(edited))
        ) >= 0.95 * len(lines)


def test_shifted_copies_of_long_lines_are_removed(spark):
    lines = [generate_text(n, 400) for n in range(20)]
    docs = make_texts_df(spark, enumerate([*lines, *(line[150:] for line in lines)]))
    expected = [(n, line, 1, 0) for n, line in enumerate(lines)] + [
        (n, "", 1, 1) for n in range(20, 40)
    ]
    assert_same_rows(remove_repeated_lines(docs), expected)


@pytest.mark.parametrize(("blocks", "similarity"), [(8, 0.8), (16, 0.97)])
def test_keeps_first_line_of_each_duplicate_group(spark, blocks, similarity):
    rng = random.Random(0)
    lines = [
        add_typos(generate_text(rng.randrange(12), 20), rng, rng.randrange(4))
        for _ in range(120)
    ]

    def is_near_duplicate(one, other):
        max_len = max(len(one[0]), len(other[0]))
        return (
            meet(one[1], other[1])
            and 1 - reference_edit_distance(one[0], other[0]) / max_len >= similarity
        )

    groups = brute_force_components(
        list(zip(lines, compute_sketches(lines, blocks=blocks), strict=True)),
        is_near_duplicate,
    )
    assert 12 <= len(set(groups)) < len(set(lines)) - 10
    deduped_docs = [
        [lines[i] for i in range(start, start + 4) if groups[i] == i]
        for start in range(0, 120, 4)
    ]
    docs = make_texts_df(
        spark, [(n, "\n".join(lines[4 * n : 4 * n + 4])) for n in range(30)]
    )
    expected = [
        (n, "\n".join(doc_lines), 4, 4 - len(doc_lines))
        for n, doc_lines in enumerate(deduped_docs)
    ]
    assert_same_rows(
        remove_repeated_lines(docs, blocks=blocks, similarity=similarity), expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(0, 40_000)
    cases = [
        (None, "No id\nShared, 2020!", "No id", 2, 1),
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (
            3,
            "shared 1999\n\n---\n1 2\nSHARED  2024\r\n\n---\n1 2\n",
            "shared 1999\n\n---\n1 2\n\n---\n1 2\n",
            9,
            1,
        ),
        (4, "shared 2001", "", 1, 1),
        *[(5, "a\nb\nA.", "a\nb", 3, 1)] * 2,
        (5, "Same id", "Same id", 1, 0),
        (6, long_text, long_text, 1, 0),
        (7, f"x {long_text} y\nown line", "own line", 2, 1),
    ]
    rows = remove_repeated_lines(
        with_colliding_columns(make_texts_df(spark, [case[:2] for case in cases]))
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows]
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_table_without_lines(spark, rows):
    assert_same_rows(
        remove_repeated_lines(make_texts_df(spark, rows)),
        [(*row, 0, 0) for row in rows],
    )


def group_by_edit_similarity(lines):
    """Group lines at an edit similarity threshold of 0.8, finding candidates by word overlap instead of fingerprints."""
    lines_by_shingle = defaultdict(set)
    groups = {line: frozenset([line]) for line in lines}
    for line in lines:
        words = line.split()
        for i in range(len(words)):
            lines_by_shingle[" ".join(words[i : i + 3])].add(line)
    vocabulary = {line: set(line.split()) for line in lines}
    for one, other in {
        pair
        for bucket in lines_by_shingle.values()
        for pair in combinations(sorted(bucket), 2)
    }:
        words_a = vocabulary[one]
        words_b = vocabulary[other]
        max_len = max(len(one), len(other))
        if (
            2 * len(words_a & words_b) >= max(len(words_a), len(words_b))
            and 5 * edit_distance(one, other) <= max_len
        ):
            merged = groups[one] | groups[other]
            groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def test_job_keeps_a_line_per_group_and_removes_most_duplicates(spark, medium_data):
    def extract_normalized_lines(texts):
        lines = (
            line
            for text in texts
            for line in text.split("\n")
            if any(map(str.isalpha, line))
        )
        return [
            " ".join(re.findall(r"[^\W_]+", re.sub(r"\d", "0", line.lower())))
            for line in lines
        ]

    before = set(
        extract_normalized_lines(
            text for (text,) in fetch_rows(medium_data, "SELECT text FROM documents")
        )
    )
    after = extract_normalized_lines(
        row.text for row in queries.fuzzy_line_dedup(spark, medium_data).collect()
    )
    assert set(after) < before
    assert len(after) == len(set(after))
    groups = group_by_edit_similarity(before)
    retained_lines = set(after)
    assert all(group & retained_lines for group in groups)
    assert len(before) - len(after) >= 0.9 * (len(before) - len(groups))
