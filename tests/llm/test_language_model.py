import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salonlens.llm import language_model as lm
from salonlens.llm.store import table
from tests.conftest import data_root


def test_order_matters(spark):
    """Half of the documents are held out; their words in another order are less likely."""
    docs = table(spark, os.path.join(data_root(), "sf0.01"), "documents").select("doc_id", "text")
    patterned = F.udf(lambda i: " ".join(["red fox jumps over blue dogs"] * (5 + i % 7)))
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 4 < 2, patterned("doc_id")).otherwise(F.col("text")))
    model = lm.fitted(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 4 = 1")
    mixed = F.udf(lambda t: " ".join(random.Random(1).sample(t.split(), len(t.split()))))
    mean = lambda d: lm.scored(d, model).agg(F.avg("mean_log_likelihood")).first()[0]
    assert mean(held) > mean(held.withColumn("text", mixed("text"))) + 0.5


def test_sum_of_single_predictions(make_docs):
    docs = make_docs(["a b c a b", None, "", "x", "a " * 50_000], extra=["tokens", "word"])
    model = lm.fitted(docs)
    frequent, flat = model.frequent, model.flat
    rows = {r.doc_id: r for r in lm.scored(docs, model).collect()}
    assert [rows[i].tokens for i in range(1, 6)] == [5, 0, 0, 1, 50_000]
    assert rows[2].log_likelihood == 0 and rows[2].mean_log_likelihood is None
    context, output, bias = lm._parts(flat)
    tokens = [frequent[w] for w in "a b c a b".split()]
    total = 0.0
    for i, t in enumerate(tokens):
        near = [tokens[i + o] if 0 <= i + o < 5 else lm.TOKENS for o in (-2, -1, 1, 2)]
        odds = np.tanh(sum(context[k][n] for k, n in enumerate(near))) @ output + bias
        total += odds[t] - np.log(np.exp(odds).sum())
    assert rows[1].log_likelihood == pytest.approx(total, rel=1e-4)


def test_every_word_has_its_own_chance(make_docs):
    """Words of one class differ by how often they stand in the corpus, sent to the tasks or joined."""
    # Made up: 320 words come first, then pairs of a known word and a random string of the same class.
    filler = " ".join(f"f{i}" for i in range(lm.FREQUENT))
    gibberish = next(w for w in (f"xq{i}zk" for i in range(10_000)) if lm.token_of(w, {}) == lm.token_of("salon", {}))
    docs = make_docs([filler] * 40 + ["salon " * 30, gibberish, "salon", f"{gibberish} salon salon"])
    model = lm.fitted(docs)
    assert "salon" not in model.frequent and model.totals[lm.token_of("salon", {})] == 35
    found = [{r.doc_id: r.log_likelihood for r in lm.scored(docs, model, common).collect()} for common in (0, 1, 100)]
    for rows in found:
        assert rows[43] - rows[42] == pytest.approx(np.log(33 / 2), rel=1e-4)
        assert rows == pytest.approx(found[0])


def test_every_place_is_learned_from(monkeypatch):
    seen = []
    monkeypatch.setattr(lm, "train", lambda flat, tokens, around, square: seen.append(len(tokens)))
    batch = pa.record_batch({"text": ["a b c", None, "d " * 100]})
    assert list(lm._train_batches([batch], {}, lm.start(np.ones(lm.TOKENS))))[0].column("number")[0].as_py() == sum(seen) == 103


def test_empty_table(make_docs):
    none = make_docs(["a"]).where("false")
    assert lm.scored(none, lm.fitted(none)).count() == 0


def test_steps_follow_the_slopes():
    """Two small and one large network, against the plain formulas for all places of a step."""
    rng = np.random.default_rng(1)
    tokens, around = rng.integers(0, lm.TOKENS, 200), rng.integers(0, lm.TOKENS + 1, (200, 4))
    for size in (0.1, 1, 100):
        flat = (lm.start(np.ones(lm.TOKENS)) * 10 * size).astype(np.float32)
        context, output, bias = lm._parts(flat.astype(float))
        hidden = np.tanh(sum(context[k][around[:, k]] for k in range(4)))
        odds = hidden @ output + bias
        odds -= odds.max(1, keepdims=True)
        chances = np.exp(odds) / np.exp(odds).sum(1, keepdims=True)
        own = odds[np.arange(200), tokens] - np.log(np.exp(odds).sum(1))
        assert lm._own_chances(flat, tokens, around) == pytest.approx(own, rel=1e-3, abs=1e-3)
        slope = (chances - np.eye(lm.TOKENS)[tokens]) / 200
        near, back = np.zeros_like(context), (slope @ output.T) * (1 - hidden**2)
        for k in range(4):
            np.add.at(near[k], around[:, k], back)
        slopes = np.concatenate([near.ravel(), (hidden.T @ slope).ravel(), slope.sum(0)])
        learned, square = flat.copy(), np.ones_like(flat)
        lm.train(learned, tokens, around, square, rate=1)
        assert flat - learned == pytest.approx(slopes / np.sqrt(1 + slopes**2), abs=1e-4 * max(1, size))


def test_few_odds_are_held_at_once(monkeypatch):
    """Odds of more places than a processor's cache holds take half as long again."""
    held = []
    matmul = np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, out: held.append(out.nbytes) or matmul(a, b, out=out))
    tokens, flat = np.arange(1000) % lm.TOKENS, lm.start(np.ones(lm.TOKENS))
    around = np.repeat(tokens[:, None], 4, axis=1)
    lm._own_chances(flat, tokens, around)
    lm.train(flat, tokens, around, np.ones_like(flat))
    assert max(held) <= 1 << 17
