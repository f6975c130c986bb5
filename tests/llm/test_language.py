"""Tests for language identification on held-out documents and synthetic languages."""

import pickle
import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cupel.llm import queries
from cupel.llm.language import fit_language_model
from cupel.operators.frames import local_frame
from cupel.sources.datasets import read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    capture_plan,
    generate_text,
    make_texts_df,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string"
ROUND = "ol um ba mo lu an".split()
SHARP = "kri tz ek sti ix pe".split()
CYRILLIC = "ко ра ни ст ел ом".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Labelled documents in two synthetic languages, one of which uses two scripts."""
    variants = [("round", ROUND), ("sharp", SHARP), ("sharp", CYRILLIC)]
    rows = [
        (n, generate_text(n, 40, variants[n % 3][1]), variants[n % 3][0])
        for n in range(300)
    ]
    return local_frame(
        spark,
        [*rows, rows[0], (300, None, "void"), (301, "42", "void"), (302, "abc", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def predict(spark, model, *texts):
    return sorted(model.predict(make_texts_df(spark, enumerate(texts))).collect())


def test_each_script_of_a_language_gets_its_own_centroid(spark, labelled, model):
    texts = generate_text("new", 40, SHARP), generate_text("new", 40, CYRILLIC).upper()
    multi_rows = predict(spark, model, *texts)
    single_rows = predict(
        spark, fit_language_model(labelled, centroids_per_language=1), *texts
    )
    assert [(row.lang_pred, row.rejected) for row in multi_rows] == [
        ("sharp", False)
    ] * 2
    assert all(
        single.score + 0.15 < multi.score <= 1
        for single, multi in zip(single_rows, multi_rows, strict=True)
    )


def test_unknown_scripts_and_gibberish_are_rejected_but_short_texts_are_not(
    spark, model
):
    gibberish = "".join(random.Random(0).choices(string.ascii_lowercase + "   ", k=400))
    rows = predict(spark, model, "αυτό είναι ένα κείμενο", gibberish, "molu", "Ek kri.")
    assert [row.rejected for row in rows] == [True, True, False, False]
    assert {row.lang_pred for row in rows} <= {"round", "sharp"} == set(model.languages)


def test_model_size_stays_bounded_with_noisy_labels(spark, labelled):
    noisy_df = local_frame(
        spark,
        [(1_000 + n, generate_text(n, 10), f"typo {n:02}") for n in range(40)],
        SCHEMA,
    )
    bounded_model = fit_language_model(
        labelled.filter("lang != 'void'").union(noisy_df), sample_languages=3
    )
    num_dense = bounded_model.centroids.shape[1]
    assert set(bounded_model.languages[:num_dense]) == {"round", "sharp", "typo 00"}
    assert bounded_model.languages[num_dense:] == tuple(
        f"typo {n:02}" for n in range(1, 40)
    )
    assert (
        len(pickle.dumps(bounded_model.rare)) < 3 * bounded_model.centroids[:, 0].nbytes
    )


def test_predicts_hundreds_of_languages_without_rejections(spark):
    scripts = {
        f"script {n:03}": [chr(0x4E00 + 4 * n + offset) for offset in range(4)]
        for n in range(300)
    }
    rows = [
        (n, generate_text(n, 80, letters), lang)
        for n, (lang, letters) in enumerate(scripts.items())
    ]
    model = fit_language_model(local_frame(spark, rows, SCHEMA))
    predictions = predict(
        spark,
        model,
        *(generate_text("new", 40, letters) for letters in scripts.values()),
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang in scripts
    ]


def test_sparse_and_dense_centroids_give_same_predictions(spark, labelled):
    texts = (
        generate_text("new", 40, SHARP),
        generate_text("new", 40, ROUND),
        "Ek kri.",
        "αυτό είναι",
        generate_text(0, 2_000),
        "42",
        None,
    )
    models = (
        fit_language_model(labelled, centroids_per_language=1, sample_languages=limit)
        for limit in (1, 2)
    )
    for sparse, dense in zip(
        *(predict(spark, model, *texts) for model in models), strict=True
    ):
        assert sparse.asDict() == pytest.approx(dense.asDict(), abs=1e-5)


def test_learns_rare_labels_when_texts_of_frequent_labels_have_no_letters(spark):
    rows = [
        (1, "1", "void"),
        (2, "2", "void"),
        (3, "olum", "round"),
        (4, "ekix", "sharp"),
    ]
    model = fit_language_model(local_frame(spark, rows, SCHEMA), sample_languages=1)
    assert [row.lang_pred for row in predict(spark, model, "olum", "ekix")] == [
        "round",
        "sharp",
    ]


def test_edge_case_rows(spark, model):
    long_text = f"{generate_text(0, 50, SHARP)} {generate_text(1, 100_000, ROUND)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½!"),
        (None, "olum"),
        (4, long_text),
        (5, "ekix"),
        (5, "ekix"),
    ]
    docs = with_colliding_columns(make_texts_df(spark, rows)).withColumns(
        {"score": lit("mine"), "lang": lit("sharp")}
    )
    predictions = model.predict(docs).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["round"] * 2 + [
        "sharp"
    ] * 2
    assert [(row.score, row.rejected) for row in predictions[:3]] == [(0, True)] * 3
    accepted_rows = model.drop_rejected(docs).collect()
    assert accepted_rows == docs.collect()[3:]
    assert_colliding_columns_preserved(predictions + accepted_rows)


def test_ties_are_broken_by_language_sort_order(spark):
    model = fit_language_model(
        local_frame(spark, [(1, "same text", "b"), (2, "same text", "a")], SCHEMA)
    )
    assert predict(spark, model, "same text")[0].lang_pred == "a"


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_df = local_frame(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    rows = predict(spark, model, "word", "1")
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
    assert model.predict(empty_df).collect() == []


def test_model_is_independent_of_ids_and_partitioning(labelled):
    shuffled_df = labelled.withColumn("doc_id", -col("doc_id")).repartition(5)
    base_model, shuffled_model = (
        fit_language_model(df, sample_per_language=60) for df in (labelled, shuffled_df)
    )
    np.testing.assert_array_equal(base_model.centroids, shuffled_model.centroids)


def test_drop_rejected_evaluates_udf_once_without_shuffle(labelled, model, capsys):
    plan = capture_plan(model.drop_rejected(labelled), capsys)
    assert (plan.count(") ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_held_out_documents_are_classified_correctly_and_accepted(spark, medium_data):
    df = queries.language_predictions(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    held_out = df.filter("held_out").collect()
    assert 280 < len(held_out) < 390
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.01
