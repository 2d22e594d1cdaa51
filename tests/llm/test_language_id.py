"""Tests for language identification accuracy and calibration on held-out texts."""

import zlib
from statistics import mean

import numpy as np
import pytest

from mastwatch.llm import queries
from mastwatch.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.checks import group_records, rows
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    records = [
        {"text": generate_text(n, 2 + n % 60, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(300)
    ]
    return fit_language_model(documents(spark, records))


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, data_dirs):
    results = collect_by_doc_id(queries.language_id(spark, data_dirs["sample"]))
    records = [
        record | results[record["doc_id"]]
        for record in read_sample_rows(data_dirs["sample"])
    ]
    held_out = [r for r in records if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    accuracy = mean(r["lang"] == r["lang_pred"] for r in held_out)
    assert held_out == [r for r in records if r["held_out"]]
    assert accuracy > 0.98
    assert mean(r["score"] for r in held_out) == pytest.approx(accuracy, abs=0.02)
    assert mean(r["rejected"] for r in held_out) < 0.02


def test_identifies_short_texts(model):
    for lang in SYLLABLES:
        predicted, _, rejected = model.predict(
            [generate_text(f"new{n}", 4, lang) for n in range(200)]
        )
        assert predicted.count(lang) >= 198 and rejected.sum() <= 4


def test_rejects_unknown_scripts_and_evenly_mixed_languages(model):
    assert model.predict(["Это совсем другой язык", "Αυτή είναι άλλη γλώσσα"])[2].all()
    mixed_texts = [
        f"{generate_text(1, n, 'aa')} {generate_text(2, 100 - n, 'bb')}"
        for n in range(101)
    ]
    _, _, rejected = model.predict(mixed_texts)
    assert (
        rejected[30:70].any() and not rejected[:10].any() and not rejected[-10:].any()
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    text = f"{generate_text(1, 3000, 'aa')} {generate_text(2, 30_000, 'cc')}"
    assert model.predict([text])[0] == ["cc"]
    assert np.array_equal(
        model.logits([text])[0], model.logits(["ka", text, "", "é"])[1]
    )


def test_handles_edge_case_rows(spark):
    corpus = make_edge_case_documents(spark)
    edge_case_model = fit_language_model(corpus)
    results = group_records(
        rows(identify_languages(corpus, edge_case_model)), "lang_pred", "rejected"
    )
    assert {key: len(group) for key, group in results.items()} == {
        ("aa", False): 3,
        ("bb", False): 3,
        ("und", True): 4,
    }
    assert {row["score"] for row in results["und", True]} == {0}
    assert drop_unidentified(corpus, edge_case_model).count() == 6


def test_predicts_undetermined_without_training_labels(spark, model):
    unlabelled_df = documents(spark, [generate_text(1, 10)])
    (row,) = rows(identify_languages(unlabelled_df, fit_language_model(unlabelled_df)))
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    assert identify_languages(documents(spark, []), model).count() == 0
