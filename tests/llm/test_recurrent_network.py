"""The recurrent network's probabilities and gradients against direct evaluations."""

import numpy as np
import pytest

from takedown.llm import gru

CLASS_WORDS, SHORTLIST = 3, 12


@pytest.fixture(params=[1.0, 60.0], ids=["small", "large"])
def model(request):
    """Weights in double precision; large ones need the guarded softmax."""
    rng = np.random.default_rng(5)
    start = gru.start_weights(rng.integers(1, 50, SHORTLIST + gru.ENDINGS).astype(float), CLASS_WORDS)
    drawn = gru.Weights(*(x + 0.3 * rng.standard_normal(x.shape) for x in start))
    return drawn._replace(classes=drawn.classes * request.param, words=drawn.words * request.param)


def test_probabilities_of_all_tokens_add_up_to_one(model):
    state, every = np.tanh(np.random.default_rng(1).standard_normal((gru.HIDDEN, 1))), np.arange(SHORTLIST + gru.ENDINGS)
    log = gru.log_likelihood(model, np.repeat(state, len(every), 1), every)
    assert np.isfinite(log).all()
    assert np.exp(log).sum() == pytest.approx(1)


def test_gradients_are_the_slopes_of_the_loss(model):
    rng = np.random.default_rng(2)
    wanted = rng.integers(0, SHORTLIST + gru.ENDINGS, (5, 4))
    given = np.concatenate([np.zeros((1, 4), int), wanted[:-1]])
    fresh, begin = given == 0, np.zeros((gru.HIDDEN, 4))

    def loss(w):
        state, total = begin, 0.0
        for tokens, target, new in zip(given, wanted, fresh):
            state, _ = gru.advance(w, np.where(new, 0.0, state), tokens)
            total -= gru.log_likelihood(w, state, target).sum()
        return total / wanted.size

    slopes, _ = gru._gradients(model, begin, given, wanted, fresh)
    for name, x, slope in zip(model._fields, model, slopes):
        for _ in range(6):
            at, step = tuple(rng.integers(0, x.shape)), np.zeros(x.shape)
            step[at] = 1e-5
            measured = (loss(model._replace(**{name: x + step})) - loss(model._replace(**{name: x - step}))) / 2e-5
            assert slope[at] == pytest.approx(measured, rel=1e-3, abs=1e-5), name


def test_long_texts_are_scored_like_short_windows(model):
    texts = [np.r_[np.random.default_rng(n).integers(1, SHORTLIST, n), 0] for n in (0, 1, 7, 300)]
    for text, found in zip(texts, gru.score(model, texts, 0, room=8)):
        state, last, total = np.zeros((gru.HIDDEN, 1)), 0, 0.0
        for token in text:
            state, _ = gru.advance(model, state, np.array([last]))
            total += gru.log_likelihood(model, state, np.array([token]))[0]
            last = token
        assert found == pytest.approx(total, rel=1e-4)
