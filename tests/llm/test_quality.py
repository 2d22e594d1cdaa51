"""Tests for held-out accuracy of ordinal quality grading, using texts with injected noise."""

import random
from statistics import mean

import numpy as np
import pytest

from mastwatch.llm import queries
from mastwatch.llm.quality import fit_quality_model, grade_documents
from tests.checks import rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

NOISE_RATE_BY_GRADE = {1: 0.8, 2: 0.4, 3: 0.12, 5: 0.0}
GRADES = list(NOISE_RATE_BY_GRADE) * 200


def _make_graded_text(seed, grade: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    return " ".join(
        f"{w.upper()}$$" if rng.random() < NOISE_RATE_BY_GRADE[grade] else w
        for w in words
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [_make_graded_text(n, grade) for n, grade in enumerate(GRADES)]
    )
    return fit_quality_model(
        corpus, table(spark, doc_id=list(range(800)), stars=GRADES), "stars"
    )


def test_job_predicts_held_out_ratings(spark, data_dirs):
    results = collect_by_doc_id(queries.quality_grades(spark, data_dirs["large"]))
    labelled = [
        label | results[label["doc_id"]]
        for label in read_sample_rows(data_dirs["large"], "labels")
    ]
    assert len(results) == len(read_sample_rows(data_dirs["large"]))
    assert mean(r["kept"] == r["quality"] for r in labelled if r["held_out"]) > 0.99


def test_model_separates_four_grades_with_ordered_thresholds(model):
    probs = model.grade_chances(
        [_make_graded_text(f"new{n}", grade) for n, grade in enumerate(GRADES)]
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (probs >= 0).all() and probs.sum(axis=1) == pytest.approx(1)
    assert (model.grades[probs.argmax(axis=1)] == GRADES).mean() > 0.95


def test_keeps_documents_likely_to_meet_min_grade(spark, model):
    corpus = documents(
        spark, [_make_graded_text("new", grade) for grade in NOISE_RATE_BY_GRADE]
    )
    results = collect_by_doc_id(grade_documents(corpus, model, min_grade=3))
    assert [results[n]["kept"] for n in range(4)] == [False, False, True, True]
    assert [results[n]["expected_grade"] for n in range(4)] == pytest.approx(
        [1, 2, 3, 5], abs=0.4
    )


def test_grade_probabilities_are_independent_of_batch(model):
    text = _make_graded_text("alone", 2)
    assert model.grade_chances([text])[0] == pytest.approx(
        model.grade_chances([text, "", text])[2]
    )


def test_handles_edge_case_rows_and_ratings(spark):
    ratings = table(
        spark,
        doc_id=[1, 2, 3, 4, 5, 5, None],
        quality=[0, None, float("nan"), 2, 2, 1, 1],
    )
    model = fit_quality_model(make_edge_case_documents(spark), ratings)
    results = rows(grade_documents(make_edge_case_documents(spark), model))
    grade_by_id = {row["doc_id"]: row["expected_grade"] for row in results}
    assert len(results) == 10 and model.grades.tolist() == [0, 1, 2]
    assert (
        grade_by_id[1] == grade_by_id[2] == grade_by_id[3] < 0.5 < 1.5 < grade_by_id[4]
    )


def test_predicts_constant_grade_with_one_or_no_training_grades(spark):
    corpus = documents(spark, ["ka", "ki"])
    ratings = table(spark, doc_id=[0], quality=[4])
    for train_ratings, grade in ((ratings, 4), (ratings.limit(0), 0)):
        model = fit_quality_model(corpus, train_ratings)
        assert {
            (r["expected_grade"], r["kept"])
            for r in rows(grade_documents(corpus, model))
        } == {(grade, True)}
    assert grade_documents(documents(spark, []), model).count() == 0
