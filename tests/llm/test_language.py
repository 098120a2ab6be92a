"""Tests for language identification on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyband.llm import queries
from tallyband.llm.language import (
    identify_languages,
    filter_identified,
    train_language_model,
)
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return load_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter(~queries.is_held_out()))


def test_held_out_accuracy_without_label_leakage(spark, docs, out):
    docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    ).write.parquet(f"{out}/documents.parquet")
    predictions_df = queries.language_id(spark, out).join(docs, "doc_id")
    held_out = collect_sorted_rows(
        predictions_df.filter("held_out AND lang_pred != 'und'").select(
            "lang_pred", "lang", "rejected"
        )
    )
    assert (
        len(held_out) > 300
        and predictions_df.filter(
            "lang_pred = 'xx' OR score NOT BETWEEN 0 AND 1"
        ).isEmpty()
    )
    assert (
        np.mean(
            [
                predicted == lang and not rejected
                for predicted, lang, rejected in held_out
            ]
        )
        >= 0.97
    )


def test_scores_of_short_phrases_are_calibrated(docs, model):
    rows = collect_sorted_rows(
        docs.filter(queries.is_held_out()).select("text", "lang")
    )
    phrases = [
        (word, lang)
        for text, lang in rows
        for word in text.split()[3:9]
        if word.isalpha()
    ]
    results = [(*model.predict(word, 0.65), lang) for word, lang in phrases]
    correct, scores, rejected = np.array(
        [
            (predicted == lang, score, is_rejected)
            for predicted, score, is_rejected, lang in results
        ]
    ).T
    assert abs(correct.mean() - scores.mean()) < 0.08
    assert correct[rejected == 0].mean() > 0.9 > correct[rejected == 1].mean()


def test_predicts_from_full_text_and_handles_edge_cases(spark, docs, model):
    english, german = (
        docs.filter(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("en", "de")
    )
    rejected_rows = [
        (1, None),
        (2, ""),
        (3, "12 — ½ ?"),
        (4, "совсем другой язык и письмо " * 20),
    ]
    accepted_rows = [
        (5, english * 20 + german * 400),
        (None, english),
        (6, english),
        (6, english),
    ]
    input_df = documents(spark, rejected_rows + accepted_rows)
    predictions_df = (
        identify_languages(input_df, model)
        .filter("doc_id IS DISTINCT FROM 4")
        .select("doc_id", "lang_pred")
    )
    assert_same_rows(
        predictions_df,
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (5, "de"),
            (None, "en"),
            (6, "en"),
            (6, "en"),
        ],
    )
    assert_same_rows(
        filter_identified(input_df, model), documents(spark, accepted_rows)
    )


def test_duplicates_and_partitioning_do_not_change_model(docs):
    baseline_model, duplicated_input_model = (
        train_language_model(df, 100) for df in (docs, docs.union(docs).repartition(7))
    )
    assert (
        baseline_model.languages == ("de", "en", "es", "fr")
        and (
            baseline_model.classifier.weights
            == duplicated_input_model.classifier.weights
        ).all()
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    unlabelled_df = documents(spark, [(1, "words"), (2, "12")]).withColumn(
        "lang", lit(None)
    )
    model = train_language_model(unlabelled_df)
    assert_same_rows(
        identify_languages(unlabelled_df, model),
        [(1, "und", 0.0, False), (2, "und", 0.0, True)],
    )
    assert identify_languages(
        unlabelled_df.limit(0), train_language_model(unlabelled_df.limit(0))
    ).isEmpty()
