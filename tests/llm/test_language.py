"""Tests for language identification on held-out, out-of-distribution and edge-case documents."""

import random

import numpy as np

from eventlens.llm import language, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, count_values, documents, generate_text


def generate_synthetic_language(rng: random.Random, num_words: int) -> str:
    """Generate text in a synthetic language."""
    syllables = "ka ki ku lu mo pi wa ji zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.language_predictions(spark, data_dir).filter("held_out")
    rows = predictions_df.join(queries.read_table(spark, data_dir), "doc_id").collect()
    assert len(rows) > 250
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert np.mean([row.rejected for row in rows]) <= 0.05
    assert all(0 < row.score <= 1 for row in rows)


def test_rejects_out_of_distribution_and_non_alphabetic_texts(spark):
    rng = random.Random(4)
    to_cyrillic = str.maketrans("kaiulmopwjz", "каиулмопвйз")
    rows = [(i, generate_text(rng, 80), "en") for i in range(300)]
    rows += [(300 + i, generate_synthetic_language(rng, 80), "is") for i in range(40)]
    rows += [
        (400 + i, generate_synthetic_language(rng, 80).translate(to_cyrillic), "is")
        for i in range(40)
    ]
    rows += [
        (500, None, "xx"),
        (501, "123", "xx"),
        (None, generate_text(rng, 9), "en"),
        (502, "word"),
    ]
    model = language.fit(documents(spark, rows + rows[:5]), sample_size=100, clusters=6)
    assert set(model.languages) == {"en", "is"}
    assert model.languages.count("is") >= 2

    expected = {
        generate_text(rng, 8): ("en", False),
        generate_text(rng, 100_000): ("en", False),
        generate_synthetic_language(rng, 30).upper(): ("is", False),
        generate_synthetic_language(rng, 30).translate(to_cyrillic): ("is", False),
        generate_synthetic_language(rng, 50)
        + " "
        + generate_text(rng, 5000): ("en", False),
        None: ("und", True),
        "": ("und", True),
        "12345 ... !!!": ("und", True),
    }
    outliers = ["Ξεσκεπάζω την ψυχοφθόρα βδελυγμία, " * 9, "Hath. " * 400]
    docs_df = documents(
        spark, [(0, text, "fr") for text in [*expected, *outliers, *EDGE_CASE_TEXTS]]
    )
    actual = {
        row.text: row for row in language.detect_language(docs_df, model).collect()
    }
    assert {
        text: (actual[text].lang_pred, actual[text].rejected) for text in expected
    } == expected
    assert all(
        actual[text].rejected and actual[text].lang_pred in ("en", "is")
        for text in outliers
    )
    assert all(0 <= row.score <= 1 and row.words == "extra" for row in actual.values())


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    assert count_values(
        language.detect_language(docs_df, language.fit(docs_df)), "lang_pred"
    ) == {("aa",): 2}


def test_model_fit_without_labels_rejects_only_non_alphabetic_texts(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "42")])
    predictions_df = language.detect_language(docs_df, language.fit(docs_df))
    actual = count_values(predictions_df, "doc_id", "lang_pred", "rejected")
    assert actual == {(1, "und", False): 1, (2, "und", True): 1}
