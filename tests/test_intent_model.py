"""The trained intent model; the questions are invented for the test."""

import itertools

import pytest

from tests.rows import questions
from warta.lexicon import INTENTS
from warta.operators import intent_model


@pytest.fixture(scope="module")
def asked(spark):
    starts = ["tren", "berita", "bandingkan", "jelaskan", "kabar", "definisi", "harga"]
    things = ["rupiah", "IHSG", "emas", "OJK", "obligasi", "dolar", "inflasi", "minyak"]
    texts = [f"{a} {b} {c}" for a, b, c in itertools.product(starts, things, ["sekarang", "tahun depan"])]
    return questions(spark, [*texts, "  TREN  Rupiah\nsekarang ", "tren rupiah sekarang", None, " \t", ""])


def test_saved_model_agrees_with_the_rules_on_texts_it_never_saw(spark, asked, tmp_path):
    training = intent_model.train_intent_model(asked, str(tmp_path / "m"))
    assert training.agreement >= 0.9 and training.learned >= 60
    scores = intent_model.intent_scores(spark, str(tmp_path / "m"), asked).collect()
    assert len(scores) == asked.count() - 3
    assert all(s.label in INTENTS and 0.25 <= s.score <= 1 for s in scores)
    same = {(s.label, s.score) for s in scores if s.question_id in (1, 113, 114)}
    assert len(same) == 1


def test_equal_texts_are_held_out_together(asked):
    texts = intent_model.held_out_texts(asked).select("text", "held_out").distinct().collect()
    assert len(texts) == len({t.text for t in texts}) == 112
    assert 0.1 <= sum(t.held_out for t in texts) / len(texts) <= 0.3


def test_nothing_to_learn_from_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="keyword"):
        intent_model.train_intent_model(questions(spark, ["emas", None]), str(tmp_path / "m"))
