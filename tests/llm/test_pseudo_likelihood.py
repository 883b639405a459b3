import random

import numpy as np
import pytest

from pulselake.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from pulselake.llm.window_network import WindowNetwork
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, with_extra_columns

TINY_NETWORK = WindowNetwork(reach=1, embedding=3, hidden=4, groups=3)


def random_phrases(rng, count):
    """Return the tokens of ``count`` synthetic phrases, each with three words that always co-occur."""
    return [
        word
        for n in rng.choices(range(30), k=count)
        for word in (f"left{n}", f"middle{n}", f"right{n}", ".")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    return fit_masked_model(
        make_documents_df(
            spark, [" ".join(random_phrases(rng, 400)) for _ in range(400)] + [None]
        ).coalesce(2)
    )


def random_weights(rng):
    return rng.normal(size=len(TINY_NETWORK.initial_weights(np.ones(9), rng)))


def test_symbol_probabilities_sum_to_one():
    weights = random_weights(np.random.default_rng(14))
    contexts = np.tile([4, 7], (9, 1))
    assert np.exp(
        TINY_NETWORK.log_probabilities(weights, contexts, np.arange(9)[::-1])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(15)
    weights = random_weights(rng)
    contexts = rng.integers(9, size=(20, 2))
    targets = rng.integers(9, size=20)

    def loss(delta):
        return -TINY_NETWORK.log_probabilities(weights + delta, contexts, targets).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(weights)) * 1e-6
    ]
    assert TINY_NETWORK.gradient(weights, contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_unseen_fluent_texts_have_lower_perplexity_than_shuffled_or_random_texts(
    spark, model
):
    rng = random.Random(16)
    fluent = [random_phrases(rng, 20) for _ in range(20)]
    texts = [
        *fluent,
        *(rng.sample(words, len(words)) for words in fluent),
        [f"{rng.getrandbits(40):x}" for _ in range(80)],
    ]
    rows = collect_sorted_by_id(
        score_pseudo_likelihood(
            make_documents_df(spark, list(map(" ".join, texts))), model
        )
    )
    perplexities = [row.pseudo_perplexity for row in rows]
    assert (
        5 * max(perplexities[:20]) < min(perplexities[20:40])
        and max(perplexities[20:40]) < perplexities[40]
    )


def test_score_is_independent_of_row_position(spark, model):
    text = "left1 middle1 right1 unheard."
    rows = collect_sorted_by_id(
        score_pseudo_likelihood(
            make_documents_df(spark, [text, "right2", text, text * 40_000]).coalesce(1),
            model,
        )
    )
    assert (
        rows[0].log_likelihood == pytest.approx(rows[2].log_likelihood)
        and rows[0].log_likelihood < 0
    )
    assert (rows[0].n_tokens, rows[3].n_tokens) == (5, 200_000)


def test_training_uses_each_document_once(spark):
    spelling_only_network = WindowNetwork(groups=16)
    model = fit_masked_model(
        make_documents_df(spark, [f"qz{n}" for n in range(300)] + ["qz0"]),
        network=spelling_only_network,
    )
    assert model.pair_counts[ord("q"), ord("z")] == 301


def test_distinguishes_thousands_of_words_with_same_first_byte(spark):
    rng = random.Random(17)
    topics = [[f"w{n}" for n in range(offset, 3000, 2)] for offset in range(2)]
    texts = [" ".join(rng.choices(topics[n % 2], k=500)) for n in range(1600)]
    model = fit_masked_model(make_documents_df(spark, texts).coalesce(2))
    pairs = []
    for even_word, odd_word in zip(*topics, strict=True):
        template = " ".join(
            " ".join([*rng.sample(words, 2), "{}", *rng.sample(words, 2)])
            for words in topics
        )
        pairs += [
            template.format(even_word, odd_word),
            template.format(odd_word, even_word),
        ]
    scores = np.array(
        [
            row.log_likelihood
            for row in collect_sorted_by_id(
                score_pseudo_likelihood(make_documents_df(spark, pairs), model)
            )
        ]
    )
    assert np.mean(scores[::2] > scores[1::2] + 0.01) > 0.95


def test_rare_words_are_scored_by_frequency(spark):
    model = fit_masked_model(
        make_documents_df(spark, ["abaca"] * 4 + ["acaba"]), schedule=[(1, 0.02)]
    )
    rows = collect_sorted_by_id(
        score_pseudo_likelihood(
            make_documents_df(spark, ["abaca", "acaba", "acaba"]), model
        )
    )
    assert rows[0].log_likelihood - rows[1].log_likelihood == pytest.approx(
        np.log(4), abs=1e-4
    )
    assert rows[1].log_likelihood == rows[2].log_likelihood


def test_probabilities_and_gradient_are_correct_with_more_symbols_than_slots():
    rng = np.random.default_rng(18)
    counts = rng.integers(1, 50, size=60)
    full_vocab_batch = (np.tile([4, 57], (60, 1)), np.arange(60))
    network = TINY_NETWORK.covering(counts)
    weights = network.initial_weights(counts, rng)
    assert np.exp(
        network.log_probabilities(weights, *full_vocab_batch)
    ) == pytest.approx(counts / counts.sum(), rel=1e-4)
    weights, examples = rng.normal(size=len(weights)), (
        rng.integers(60, size=(40, 2)),
        rng.integers(60, size=40),
    )
    assert np.exp(
        network.log_probabilities(weights, *full_vocab_batch)
    ).sum() == pytest.approx(1)

    def loss(delta):
        return -network.log_probabilities(weights + delta, *examples).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, *examples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_handles_edge_case_inputs(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [None, " ", "word", "word"], [None, 1, 2, 2]),
        "n_tokens",
        "slice",
    )
    untrained = fit_masked_model(docs_df.limit(0))
    rows = [
        tuple(row)
        for row in score_pseudo_likelihood(docs_df, untrained)[
            "n_tokens", "log_likelihood", "pseudo_perplexity"
        ].collect()
    ]
    assert (
        rows[:2] == [(0, 0.0, None)] * 2
        and rows[2] == pytest.approx(rows[3])
        and rows[2][1] < 0
    )
    assert score_pseudo_likelihood(docs_df.limit(0), untrained).count() == 0


def test_gradient_sums_repeated_rows_without_sorting(monkeypatch):
    rng = np.random.default_rng(19)
    network = WindowNetwork(groups=3).covering(np.ones(60))
    weights = rng.normal(size=len(network.initial_weights(np.ones(60), rng)))
    contexts = rng.integers(60, size=(200, 4))
    targets = rng.integers(60, size=200)
    per_example_sum = sum(
        network.gradient(weights, contexts[[n]], targets[[n]]) for n in range(200)
    )
    monkeypatch.setattr(
        np, "unique", lambda *_, **__: pytest.fail("the rows were sorted")
    )
    assert np.allclose(network.gradient(weights, contexts, targets), per_example_sum)


def test_probabilities_are_numerically_stable_with_extreme_weights():
    weights = (300 * random_weights(np.random.default_rng(20))).astype(np.float32)
    assert np.exp(
        TINY_NETWORK.log_probabilities(weights, np.tile([4, 7], (9, 1)), np.arange(9))
    ).sum() == pytest.approx(1)
