"""How likely a document's words are, each read from the words on both sides of it.

A small network looks at the ``SIDE`` words before and after a place and gives the chance
of every token there.  A document's score is the sum of its tokens' conditional log
probabilities, a pseudo-likelihood: no token is predicted from itself.

Tokens are the corpus's most frequent words, counted over all documents, and classes of
rarer words by their hash.  A rarer word's chance is that of its class times the word's
share of the class, so every word has its own.  The shares of the ``COMMON`` commonest
words are sent to every task; all others are joined from the stored counts.

Every task trains a copy of the network on every place of its own documents, and the
copies are averaged by the number of places they learned from, so all documents take part
and no task or the driver sees more than one network's size at a time.

A word that was not counted is taken to be as rare as one that was seen once.

A null or empty text has no tokens, a sum of 0 and no mean.
"""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.llm.store import stored, table
from salonlens.llm.words import Words, listed, slices, words_of

FREQUENT, CLASSES = 320, 192
TOKENS = FREQUENT + CLASSES
WIDTH = 16
SIDE = 2
#: Most words whose counts are sent to every task, a few megabytes.
COMMON = 100_000
_OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
_SHAPES = [(len(_OFFSETS), TOKENS + 1, WIDTH), (WIDTH, TOKENS), (TOKENS,)]
#: Where the context vectors end, and where those of each offset begin.
_CUT = len(_OFFSETS) * (TOKENS + 1) * WIDTH
_LAYERS = np.arange(len(_OFFSETS)) * (TOKENS + 1)
#: Places whose odds are held at once; so few stay in a processor's cache.
CACHED = 64


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    """The network's layers as views of one row of numbers: context vectors, output layer, bias."""
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES])
    return [p.reshape(s) for p, s in zip(np.split(flat, ends[:-1]), _SHAPES, strict=True)]


def start(shares: np.ndarray) -> np.ndarray:
    """An untrained network that knows only how frequent each token is."""
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, 0.1, s) for s in _SHAPES[:2]] + [np.log(shares)]
    return np.concatenate([x.ravel() for x in layers]).astype(np.float32)


def _distinct_tokens(distinct: list[str], frequent: dict[str, int]) -> np.ndarray:
    """A frequent word's own token, or the class of a rarer one."""
    classes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)) % np.uint64(CLASSES)
    own = np.fromiter(map(frequent.get, distinct, repeat(-1)), np.int64, len(distinct))
    return np.where(own < 0, FREQUENT + classes.astype(np.int64), own)


def token_of(word: str, frequent: dict[str, int]) -> int:
    return int(_distinct_tokens([word], frequent)[0])


def tokens_of(words: Words, frequent: dict[str, int]) -> np.ndarray:
    """The tokens of all texts in a row."""
    return _distinct_tokens(listed(words.distinct), frequent)[words.codes]


def _around(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The tokens around each place, with a mark where the document has no more."""
    own = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    around = np.full((len(tokens), len(_OFFSETS)), TOKENS)
    for column, o in enumerate(_OFFSETS):
        here = slice(max(0, -o), len(tokens) - max(0, o))
        there = slice(max(0, o), len(tokens) - max(0, -o))
        if len(tokens) > abs(o):
            around[here, column] = np.where(own[here] == own[there], tokens[there], TOKENS)
    return around


def _hidden(vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What the network makes of the tokens around each place, with a last column of ones for the bias."""
    wide = np.ones((len(places), WIDTH + 1), np.float32)
    np.tanh(sum(vectors.take(places[:, i], 0) for i in range(len(_OFFSETS))), out=wide[:, :-1])
    return wide


def _odds(wide: np.ndarray, output: np.ndarray):
    """Every token's odds, a few places at a time, and what was taken off their logarithms."""
    room = np.empty((CACHED, TOKENS), np.float32)
    # No entry of ``wide`` is beyond 1, so the output layer bounds the odds.
    bounded = np.abs(output).sum(0).max() < 60
    for first in range(0, len(wide), CACHED):
        rows = slice(first, min(first + CACHED, len(wide)))
        odds = np.matmul(wide[rows], output, out=room[: rows.stop - first])
        off = 0 if bounded else odds.max(1)
        if not bounded:
            odds -= off[:, None]
        yield rows, np.exp(odds, out=odds), off


def _own_chances(flat: np.ndarray, tokens: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The log probability of the tokens that are there."""
    vectors, output = flat[:_CUT].reshape(-1, WIDTH), flat[_CUT:].reshape(-1, TOKENS)
    chances, by_token, ones = np.empty(len(tokens), np.float32), np.ascontiguousarray(output.T), np.ones(TOKENS, np.float32)
    for first in range(0, len(tokens), 4096):
        wide = _hidden(vectors, around[first : first + 4096] + _LAYERS)
        own = chances[first : first + 4096]
        own[:] = (wide * by_token.take(tokens[first : first + 4096], 0)).sum(1)
        for rows, odds, off in _odds(wide, output):
            own[rows] -= np.log(odds @ ones) + off
    return chances


def train(flat: np.ndarray, tokens: np.ndarray, around: np.ndarray, square: np.ndarray, rate: float = 0.05) -> None:
    """One pass over the given places, changing the network in place."""
    vectors, vector_squares = flat[:_CUT].reshape(-1, WIDTH), square[:_CUT].reshape(-1, WIDTH)
    # The bias is one more row of the output layer, read by a last column of ones.
    output, output_squares = flat[_CUT:].reshape(-1, TOKENS), square[_CUT:].reshape(-1, TOKENS)
    ones, places_in = np.ones(TOKENS, np.float32), np.arange(CACHED)
    for first in range(0, len(tokens), 512):
        there = tokens[first : first + 512]
        places = around[first : first + 512] + _LAYERS
        wide = _hidden(vectors, places)
        by_token, back, slope = np.ascontiguousarray(output[:-1].T), np.empty((len(there), WIDTH), np.float32), np.zeros_like(output)
        for rows, odds, _ in _odds(wide, output):
            sums = odds @ ones
            # Less the token that is there, the odds are the slopes, but for each place's sum.
            odds[places_in[: len(sums)], there[rows]] -= sums
            sums = sums[:, None] * len(there)
            slope += (wide[rows] / sums).T @ odds
            back[rows] = (odds @ by_token) / sums
        back *= 1 - wide[:, :-1] ** 2
        _step(output, output_squares, slope, rate)
        # Vectors of tokens that are not near have no slope and stay.
        slots = places[:, :, None] * WIDTH + np.arange(WIDTH)
        slope = np.bincount(slots.ravel(), np.repeat(back, len(_OFFSETS), axis=0).ravel(), vectors.size)
        _step(vectors, vector_squares, slope.astype(np.float32).reshape(vectors.shape), rate)


def _step(layer: np.ndarray, squares: np.ndarray, slope: np.ndarray, rate: float) -> None:
    squares += slope**2
    layer -= rate * slope / (np.sqrt(squares) + 1e-6)


def _count_batches(batches):
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"))
            classes = _distinct_tokens(listed(words.distinct), {})
            times = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct, pa.array(classes, pa.int32()), pa.array(times)], ["word", "token", "times"])


def _train_batches(batches, frequent: dict[str, int], flat: np.ndarray):
    flat, square, number = flat.copy(), np.full_like(flat, 1e-6), 0
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"))
            tokens = tokens_of(words, frequent)
            train(flat, tokens, _around(tokens, words.ends), square)
            number += len(tokens)
    if number:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat.astype(float) * number), pa.array(np.full(len(flat), number))], ["slot", "value", "number"])


def _score_batches(batches, model: Model, common):
    """Scores without the shares of the words in ``rare``, each listed as often as it stands there."""
    shares = common.value
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"))
            distinct, ends = listed(words.distinct), words.ends
            tokens = _distinct_tokens(distinct, model.frequent)
            share = np.fromiter(map(shares.get, distinct, repeat(np.nan)), float, len(distinct))
            share = np.where(tokens < FREQUENT, 0.0, share)[words.codes]
            tokens = tokens[words.codes]
            own = _own_chances(model.flat, tokens, _around(tokens, ends)).astype(float)
            rare = np.isnan(share)
            before = np.append(0.0, np.cumsum(own + np.where(rare, 0.0, share)))
            number = np.diff(ends, prepend=0)
            total = before[ends] - before[ends - number]
            unknown = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(rare))[np.append(0, ends)], pa.int32()), words.distinct.take(pa.array(words.codes[rare]))
            )
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(number), pa.array(total), unknown], ["doc_id", "tokens", "total", "rare"])


class Model(NamedTuple):
    """The frequent words' tokens, the network, and every rarer word's ``word``, ``token`` and ``times``.

    ``totals`` counts the words of each class.
    """

    frequent: dict[str, int]
    flat: np.ndarray
    counts: DataFrame
    totals: dict[int, int]


def fitted(docs: DataFrame) -> Model:
    """The model of all documents."""
    counts = docs.select("text").mapInArrow(_count_batches, "word string, token int, times long")
    counts = stored(counts.groupBy("word", "token").agg(F.sum("times").alias("times")), "word_counts")
    top = counts.orderBy(F.desc("times"), "word").limit(FREQUENT).collect()
    frequent = {r.word: i for i, r in enumerate(top)}
    counts = counts.where(~F.col("word").isin(list(frequent)))
    totals = {r.token: r.times for r in counts.groupBy("token").agg(F.sum("times").alias("times")).collect()}
    shares = np.ones(TOKENS)
    shares[: len(top)] += [r.times for r in top]
    for token, times in totals.items():
        shares[token] += times
    flat = start(shares / shares.sum())
    copies = docs.select("text").mapInArrow(lambda b: _train_batches(b, frequent, flat), "slot int, value double, number long")
    mean = copies.groupBy("slot").agg((F.sum("value") / F.sum("number")).alias("value")).collect()
    for r in mean:
        flat[r.slot] = r.value
    return Model(frequent, flat, counts, totals)


def scored(docs: DataFrame, model: Model, common: int = COMMON) -> DataFrame:
    """Per row: doc_id, tokens, log_likelihood (the sum) and mean_log_likelihood."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    top = model.counts.orderBy(F.desc("times"), "word").limit(common).collect()
    known = spark.sparkContext.broadcast({r.word: float(np.log(r.times / model.totals[r.token])) for r in top})
    network = model._replace(counts=None)
    rows = docs.select("doc_id", "text").mapInArrow(
        lambda b: _score_batches(b, network, known), f"doc_id {kind}, tokens long, total double, rare array<string>"
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    totals = spark.createDataFrame(list(model.totals.items()), "token int, total long")
    shares = model.counts.join(F.broadcast(totals), "token").select("word", F.log(F.col("times") / F.col("total")).alias("share"))
    # A word that was not counted has no class here; it is as rare as one seen once in a class of the mean size.
    unseen = -float(np.log(max(1.0, sum(model.totals.values()) / CLASSES)))
    rare = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(shares, "word", "left").groupBy("row").agg(F.sum(F.col("times") * F.coalesce("share", F.lit(unseen))).alias("more"))
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "tokens", total.alias("log_likelihood"), F.when(F.col("tokens") > 0, total / F.col("tokens")).alias("mean_log_likelihood")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's words are under a network trained on all of them."""
    docs = table(spark, data_dir, "documents")
    return scored(docs, fitted(docs))
