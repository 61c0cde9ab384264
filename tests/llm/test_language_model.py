"""The recurrent language model: gradients, proper probabilities, exact base scores and odd rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailybars.llm import language_model
from dailybars.llm.recurrent import CLASS_WORDS, Learner, Shape, log_probabilities, score_texts, start_network


@pytest.fixture(scope="module")
def network():
    shape = Shape(CLASS_WORDS + 5, 6)
    random = np.random.default_rng(2)
    share = random.random(shape.words + 1)
    return shape, start_network(shape, share / share.sum()) + (random.standard_normal(len(start_network(shape, share))) * 0.1).astype(np.float32)


def test_probabilities_add_up_to_one(network):
    shape, flat = network
    state = np.random.default_rng(3).standard_normal((1, shape.hidden)).astype(np.float32)
    every = np.arange(shape.words + 1)
    found = log_probabilities(shape.unpack(flat), shape, np.repeat(state, len(every), axis=0), every)
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


def test_gradients_match_differences(network):
    shape, flat = network
    random = np.random.default_rng(4)
    inputs, targets = random.integers(0, shape.words + 1, (2, 5, 3))
    begins, state = inputs == 0, random.standard_normal((3, shape.hidden)).astype(np.float32)
    begins[2, 1] = True
    learner = Learner(flat, shape)
    learner.flat = learner.flat.astype(np.float64)  # small differences need doubles
    learner.net = shape.unpack(learner.flat)
    _, found, words, _ = learner.gradients(inputs, targets, begins, state)
    dense = {name: g for name, g in found.items() if name != "embed"}
    dense["embed"] = np.zeros_like(learner.net["embed"])
    dense["embed"][found["embed"][0]] = found["embed"][1]
    dense["to_word"] = np.zeros_like(learner.net["to_word"])
    for c, gradient, _ in words:
        dense["to_word"][c] = gradient
    for name, gradient in dense.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-4, -1e-4):
            learner.net[name][at] += step
            losses.append(learner.gradients(inputs, targets, begins, state)[0])
            learner.net[name][at] -= step
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-4 / 3, rel=0.02), name


def test_texts_scored_together_score_as_alone(network):
    shape, flat = network
    random = np.random.default_rng(6)
    texts = [np.append(random.integers(1, shape.words, n), 0) for n in (0, 3, 700, 3, 41)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    together = score_texts(flat, shape, np.concatenate(texts), starts, 0, block=64)
    alone = [score_texts(flat, shape, t, np.array([0, len(t)]), 0)[0] for t in texts]
    np.testing.assert_allclose(together, alone, rtol=1e-4)


def test_every_text_is_learned_from(spark):
    vocabulary = language_model.Vocabulary.build(np.arange(5, dtype=np.uint64) << np.uint64(60), np.array([9, 8, 7, 6, 5]), 5, 35, 5)
    start = start_network(Shape(vocabulary.words), vocabulary.shares)
    ids = np.array([1, 2, 3, 4, 0], np.uint16).tobytes()  # invented text: four words and an end
    for row in range(4):
        one = spark.createDataFrame([(row, True, bytearray(ids), 5)], "row long, learn boolean, ids binary, n_tokens long")
        assert not np.array_equal(language_model.train_network(one, vocabulary), start)


def test_likelihoods(spark):
    # invented texts: two "languages" whose words follow each other, then odd rows
    random = np.random.default_rng(8)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{j}" for j in random.integers(0, 30, 60))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "A1 a1 unseen"), (402, "A1 a1 unseen"), (None, "b2")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, word int, n int")
    learn = F.col("doc_id") % 10 != 0
    found = {(r.doc_id, r.n_tokens): r for r in language_model.text_likelihoods(docs, learn).collect()}
    counts = Counter(w for i, t in rows if i is not None and i % 10 for w in [*(t or "").lower().split(), None])
    tokens, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (distinct + 1))) for w in [*(t or "").lower().split(), None])
    for i, text in rows:
        row = found[i, len((text or "").split()) + 1]
        assert row.base_score == pytest.approx(base(text)) and row.train_tokens == tokens
        assert row.n_known == sum(w in counts for w in [*(text or "").lower().split(), None])
    held = [r for (i, _), r in found.items() if i is not None and i < 400 and i % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # words before tell which language goes on
    nothing = language_model.text_likelihoods(docs, F.lit(False)).collect()
    assert len(nothing) == len(rows) and all(r.score == r.base_score == 0 for r in nothing)
    assert language_model.text_likelihoods(docs.limit(0), learn).count() == 0
