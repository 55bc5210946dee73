"""Test GRU gradients and language predictions on synthetic languages and edge-case rows."""

from random import Random

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from wattloom.llm import gru
from wattloom.llm.language_id import (
    identify_languages,
    label_language_spans,
    train_language_model,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "äöüßmnop"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    languages = enumerate(9 * list(ALPHABETS))
    rows = [
        (doc_id, generate_text(rng, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in languages
    ]
    edge_case_rows = [
        (None, "abc", "aa"),
        (50, None, "bb"),
        (51, "", "empty"),
        (52, "abc", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            frame(spark, LABELLED_DOCS_SCHEMA, rows + edge_case_rows)
        ),
        steps=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUNetwork(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 4))
    classes = np.array([0, 1, 2, 1])
    symbols[4:, 0] = gru.PAD_SYMBOL

    def compute_loss() -> float:
        target_probs = gru.predict_probabilities(network, symbols)[
            :, classes, np.arange(4)
        ]
        return -np.log(target_probs[symbols != gru.PAD_SYMBOL]).mean()

    for param, grad in zip(network, gru.compute_gradients(network, symbols, classes)):
        for index in map(tuple, rng.permutation(np.argwhere(grad))[:25]):
            param[index] += 1e-6
            loss_plus = compute_loss()
            param[index] -= 2e-6
            assert grad[index] == pytest.approx(
                (loss_plus - compute_loss()) / 2e-6, abs=1e-7
            )
            param[index] += 1e-6


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1, 3000])
def test_probabilities_match_gru_equations(scale):
    rng = np.random.default_rng(1)
    network = gru.GRUNetwork(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    network.inputs[:] *= scale
    symbols = rng.integers(0, 256, 9)
    logits = np.zeros((9, 3))
    for direction, timesteps in enumerate([range(9), reversed(range(9))]):
        state = np.zeros(4)
        for t in timesteps:
            input_proj = network.inputs[:, direction, symbols[t]]
            recurrent_proj = state @ network.recurrent[:, direction]
            update, reset = (1 + np.tanh((input_proj + recurrent_proj)[:2] / 2)) / 2
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * recurrent_proj[2]
            )
            logits[t] += network.output[direction] @ state
    expected = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert gru.predict_probabilities(network, symbols[:, None])[
        ..., 0
    ] == pytest.approx(expected)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = Random(2)
    expected = [
        (generate_text(rng, 12, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ] * 2
    mixed_language_text = generate_text(rng, 3000, ALPHABETS["aa"]) + generate_text(
        rng, 30_000, ALPHABETS["bb"]
    )
    expected += [
        (mixed_language_text, "bb"),
        (None, "und"),
        ("", "und"),
        ("12 😀 !", "und"),
    ]
    docs = with_conflicting_columns(frame(spark, "text string, truth string", expected))
    assert model.languages == list(ALPHABETS)
    results = collect_dicts(identify_languages(docs, model))
    assert len(results) == len(expected)
    for row in results:
        probs = dict(row["lang_probs"])
        assert row["lang_pred"] == row["truth"] and row["a.b"] == "x"
        assert row["score"] == max(probs.values(), default=0) <= 1
        assert sum(probs.values()) == pytest.approx(float(row["truth"] != "und"))


def test_language_spans_cover_every_byte(spark, model):
    rng = Random(3)
    aa_text, cc_text = (
        generate_text(rng, 80, ALPHABETS[lang]) for lang in ("aa", "cc")
    )
    docs = frame(spark, "text string", [(None,), (aa_text + cc_text,), ("",)])
    null_text_spans, spans, empty_text_spans = (
        row["lang_spans"] for row in collect_dicts(label_language_spans(docs, model))
    )
    labels = [lang for _, length, lang in spans for _ in range(length)]
    expected_labels = ["aa"] * len(aa_text) + ["cc"] * len(cc_text.encode())
    assert null_text_spans == empty_text_spans == () and spans[0][0] == 0
    assert np.mean(np.array(labels) == expected_labels) > 0.95


def test_empty_tables(spark, model):
    empty_df = frame(spark, LABELLED_DOCS_SCHEMA, [])
    assert identify_languages(empty_df, model).isEmpty()
    untrained_model = train_language_model(empty_df)
    predictions_df = identify_languages(
        frame(spark, "text string", [("abc",)]), untrained_model
    )
    assert collect_rows(predictions_df) == [("abc", "und", 0.0, ())]
