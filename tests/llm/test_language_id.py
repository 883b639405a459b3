import random
import string

import numpy as np
import pytest

from pulselake.llm.language_id import (
    LanguageFilters,
    drop_unidentified,
    fit_language_filters,
    identify_languages,
)
from pulselake.llm.sampling import sample_by_label
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    with_extra_columns,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(17)
    rows = [
        (language, random_text(rng, 80, language))
        for language in [*SYLLABLES, "south"] * 20
    ]
    return fit_language_filters(
        make_labelled_df(spark, [*rows, (None, "unlabelled"), ("silent", None)])
    )


def test_predicts_language_of_unseen_texts(spark, filters):
    rng = random.Random(18)
    expected = list(SYLLABLES) * 30
    texts = [
        random_text(rng, rng.randint(1, 20), language).upper()
        for language in expected[:-1]
    ] + [random_text(rng, 70_000, expected[-1])]
    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), filters)
    )
    assert [row.lang_pred for row in rows] == expected and all(
        0.6 < row.score <= 1 for row in rows
    )


def test_prediction_uses_full_text(spark, filters):
    rng = random.Random(19)
    row = identify_languages(
        make_documents_df(
            spark, [f"{random_text(rng, 30_000)} {random_text(rng, 90_000, 'east')}"]
        ),
        filters,
    ).first()
    assert row.lang_pred == "east" and 0.65 < row.score < 0.85


def test_handles_non_alphabetic_texts_and_tied_scores(spark, filters):
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_df(spark, [None, "", "12 ½ …_😀", "\u0301", "漢字"]), filters
        )
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 4 + [
        ("south", 0)
    ]


def test_saturated_filter_score_is_corrected_for_false_positives():
    rng = np.random.default_rng(20)
    slots = (rng.random((1, 2**16)) < 0.7).astype(np.uint8)
    noise = "".join(rng.choice(list(string.ascii_lowercase + " "), 50_000)).encode()
    uncorrected, corrected = (
        LanguageFilters(["full"], slots, np.array([fp_rate])).shares([noise])[0].item()
        for fp_rate in (0, 0.49)
    )
    assert uncorrected > 0.45 and corrected < 0.05


def test_supports_more_than_eight_languages(spark):
    texts = {f"language{n}": chr(0x4E00 + n) * 3 for n in range(20)}
    fitted_filters = fit_language_filters(make_labelled_df(spark, list(texts.items())))
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(
            identify_languages(
                make_documents_df(spark, list(texts.values())), fitted_filters
            )
        )
    ] == list(texts)


def test_sample_size_is_capped_per_label(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 20, 'rare', 'common') AS label",
        "string(IF(id < 2000, id, 1999)) AS text",
    )
    labels, sample_df = sample_by_label(df, 300, 2)
    sizes = dict(sample_df.groupBy("label").count().collect())
    assert labels == ["common", "rare"] and sizes[1] == 20 and 150 < sizes[0] <= 300
    with pytest.raises(ValueError, match="different labels"):
        sample_by_label(df, 300, 1)


def test_handles_edge_case_inputs(spark, filters):
    identifiable_text = random_text(random.Random(21), 9)
    docs_df = with_extra_columns(
        make_documents_df(
            spark,
            [identifiable_text, identifiable_text, "漢字", "42", None],
            [1, 1, None, 2, 3],
        ),
        "score",
        "lang",
        "label",
    )
    assert drop_unidentified(docs_df, filters).collect() == docs_df.collect()[:2]
    assert identify_languages(docs_df.limit(0), filters).count() == 0
    untrained = fit_language_filters(docs_df.limit(0))
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, untrained).collect()
    } == {("und", 0)}
    assert drop_unidentified(docs_df, untrained).collect() == docs_df.collect()[:3]
