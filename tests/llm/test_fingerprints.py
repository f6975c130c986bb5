"""Tests that check I-Match fingerprints against the term sets they represent."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from cupel.llm import fingerprints
from cupel.llm.fingerprints import fit_lexicon, fingerprint_similarity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    capture_plan,
    make_texts_df,
    with_colliding_columns,
)

TERMS = [f"térm{i}" for i in range(2_000)]
TEXTS = [
    " ".join(["the", *random.Random(i).sample(TERMS, 120), f"typo{i}"])
    for i in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_texts_df(spark, enumerate(TEXTS)))


def similarity_to_first(spark, lexicon, *texts):
    fingerprints_df = lexicon.with_fingerprints(make_texts_df(spark, enumerate(texts)))
    reference = lit(fingerprints_df.first().fingerprint)
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity(reference, "fingerprint")
        ).collect()
    ][1:]


def test_lexicon_keeps_terms_within_idf_range(spark):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    lexicon = fit_lexicon(
        make_texts_df(spark, enumerate(TEXTS)), min_idf=2.6, max_idf=3.1
    )
    expected_df = make_texts_df(
        spark,
        [(0, term) for term, n in doc_freqs.items() if 2.6 <= math.log(200 / n) <= 3.1],
    )
    assert_same_rows(lexicon.terms, expected_df.select(xxhash64("text")))
    assert 0 < lexicon.size < len(TERMS)


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    terms = TEXTS[0].split()[1:-1]
    variants = (
        ", ".join(reversed(terms)).upper(),
        " ".join(terms * 500),
        f"the unseen {TEXTS[0]} typo7",
    )
    assert similarity_to_first(spark, lexicon, TEXTS[0], *variants) == [1, 1, 1]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    base_words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    edited_texts = (
        " ".join(base_words[:-num_replaced] + other_words[-num_replaced:])
        for num_replaced in (2, 20, 122)
    )
    small_edit, large_edit, unrelated = similarity_to_first(
        spark, lexicon, TEXTS[0], *edited_texts
    )
    assert 1 > small_edit > 0.9 > large_edit > 0.1 > unrelated


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    skewed_lexicon = fit_lexicon(
        make_texts_df(spark, enumerate([*TEXTS, *[TEXTS[0]] * 100, *[TEXTS[1]] * 6]))
    )
    assert_same_rows(skewed_lexicon.terms, lexicon.terms)


@pytest.mark.parametrize("broadcast_terms", [fingerprints.MAX_BROADCAST_TERMS, 0])
def test_near_duplicates_stay_similar_in_skewed_corpus(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_terms)
    near_dups = [f"{TEXTS[0]} visitor{i}" for i in range(100)]
    skewed_lexicon = fit_lexicon(make_texts_df(spark, enumerate([*TEXTS, *near_dups])))
    words = TEXTS[0].split()
    replacements = [term for term in TEXTS[1].split() if term not in words]
    edited_texts = (
        " ".join(replacements[:num_replaced] + words[num_replaced:])
        for num_replaced in (1, 6)
    )
    texts = [
        near_dups[0],
        near_dups[1],
        near_dups[0].upper(),
        near_dups[0].replace(" ", "  "),
        *edited_texts,
        TEXTS[2],
    ]
    fingerprints_df = skewed_lexicon.with_fingerprints(
        make_texts_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    similarity_df = fingerprints_df.select(
        fingerprint_similarity(lit(fingerprints_df.first().fingerprint), "fingerprint")
    )
    *duplicate_scores, one_word_edit, six_word_edit, unrelated = (
        value for (value,) in similarity_df.collect()
    )
    assert duplicate_scores == [1] * 4
    assert 1 > one_word_edit > 0.9 > six_word_edit > 0.6 and unrelated < 0.1


def test_out_of_vocabulary_text_falls_back_to_all_terms(spark, lexicon):
    text, other_text = (
        " ".join(f"{prefix}{i}" for i in range(120)) for prefix in ("new", "other")
    )
    upper, longer, unrelated = similarity_to_first(
        spark, lexicon, text, text.upper(), f"{text} more", other_text
    )
    assert upper == 1 > longer > 0.9 and unrelated == 0


def test_broadcast_and_join_lookups_match_on_edge_case_rows(
    spark, lexicon, monkeypatch
):
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "the térm1"),
        (5, "térm1 the"),
        (None, TEXTS[0]),
        *[(6, TEXTS[0])] * 2,
    ]
    docs_df = with_colliding_columns(make_texts_df(spark, rows)).withColumn(
        "fingerprint", lit(0)
    )
    broadcast_rows = lexicon.with_fingerprints(docs_df).collect()
    doc_fingerprints = [row.fingerprint for row in broadcast_rows]
    assert [doc_fingerprints.index(value) for value in doc_fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        5,
    ]
    assert similarity_to_first(spark, lexicon, None, "", "?", TEXTS[0]) == [1, 0, 0]
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert_same_rows(lexicon.with_fingerprints(docs_df), broadcast_rows)
    assert_colliding_columns_preserved(broadcast_rows)


def test_empty_input_produces_empty_lexicon(spark):
    empty_lexicon = fit_lexicon(make_texts_df(spark, []))
    assert (
        empty_lexicon.size,
        empty_lexicon.with_fingerprints(make_texts_df(spark, [])).collect(),
    ) == (0, [])
    assert similarity_to_first(spark, empty_lexicon, TEXTS[0], TEXTS[0], TEXTS[1]) == [
        1,
        0,
    ]


def test_plan_tokenizes_once_and_does_not_copy_lexicon_per_row(spark, lexicon, capsys):
    plan = capture_plan(
        lexicon.with_fingerprints(spark.range(3).selectExpr("string(id) AS text")),
        capsys,
    )
    assert plan.count("regexp_extract_all(") == 1
    assert "AS lexicon" not in plan and "Python" not in plan
