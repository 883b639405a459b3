"""Tests for toxicity scoring. All insults and threats in this file are synthetic."""

import random

import pytest

from pulselake.llm import clause_grammar as grammar
from pulselake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    with_extra_columns,
)

SLURS = ["blorpik", "blorpun", "zib", "wrönk"]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


def random_toxic_text(rng, num_words):
    return " ".join(
        f"{random_text(rng, 25)} {rng.choice(SLURS)}."
        for _ in range(max(2, num_words // 25))
    )


def test_composed_transducer_weight_matches_sequential_application():
    def apply_transducer(transducer, tags):
        paths = [((), transducer.start, 1.0)]
        for tag in tags:
            paths = [
                ((*output, out_tag), next_state, acc * w)
                for output, state, acc in paths
                for out_tag, next_state, w in transducer.arcs(state, tag)
            ]
        return [
            (output, weight)
            for output, state, weight in paths
            if transducer.accepts(state)
        ]

    rng = random.Random(22)
    composed = grammar.ClauseTransducer(grammar.CASCADE.values())
    for _ in range(300):
        tags = rng.choices(
            [*range(grammar.ATTACK), *[grammar.WORD] * 8], k=rng.randrange(15)
        )
        parses = [(tags, 1.0)]
        for transducer in grammar.CASCADE.values():
            parses = [
                (output, acc * w)
                for parse, acc in parses
                for output, w in apply_transducer(transducer, parse)
            ]
        assert composed.weigh(tags, [1.0] * len(tags)) == pytest.approx(
            sum(weight for _, weight in parses)
        )


def test_scores_clauses_rather_than_individual_words(spark):
    toxic = [
        "You are an IDIOT!",
        "I’ll kill you",
        "No, you moron",
        "He said hello. You idiot",
        "eres un estúpido",
    ]
    non_toxic = [
        "You are not an idiot",
        "You aren't stupid",
        "I will never hurt you",
        "Someone said you are an idiot",
        "The word “idiot” is rude",
        "Kill the process and restart it",
        "You are kind",
    ]
    untrained = fit_toxicity(make_labelled_df(spark, []))
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, [*toxic, *non_toxic, "What an idiot"]), untrained
        )
    )
    assert [row.text for row in rows[:-1] if row.predicted] == toxic
    assert (
        rows[3].worst_clause == "you idiot"
        and rows[0].attack_weight == 3 * rows[-1].attack_weight
    )


def test_learns_insults_from_labels_despite_many_near_duplicates(spark):
    rng = random.Random(23)
    duplicated_text = f"{random_toxic_text(rng, 300)} innocent bystander"
    rows = [(random_toxic_text(rng, 100), 1) for _ in range(40)] + [
        (random_text(rng, 100), 0) for _ in range(300)
    ]
    rows += [(f"{duplicated_text} {n}", 1) for n in range(150)] + [
        (None, 1),
        ("zib", None),
        ("zib", 7),
    ]
    model = fit_toxicity(make_labelled_df(spark, rows))
    toxic = [
        *(random_toxic_text(rng, num_words) for num_words in (10, 200, 60_000)),
        "you blorpesque blorpling",
    ]
    non_toxic = [
        *(random_text(rng, num_words) for num_words in (1, 200, 60_000)),
        "innocent bystander",
        "you are not a blorpik",
    ]
    scored = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, toxic + non_toxic), model)
    )
    assert [row.predicted for row in scored] == [1] * len(toxic) + [0] * len(non_toxic)


def test_handles_edge_case_inputs(spark):
    model = fit_toxicity(make_labelled_df(spark, [("fine", 0), (None, 1)]))
    docs_df = with_extra_columns(
        make_documents_df(
            spark, [None, "", "fine", "you jerk", "you jerk"], [None, 1, 2, 3, 3]
        ),
        "score",
        "n_words",
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.1
        and 0.7 < scores[3] == scores[4] < 1
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0
