"""Toxicity: character n-grams averaged into a linear softmax.

Every character n-gram of every word has a small vector; a text's vectors are averaged
and a linear layer turns the mean into the odds of being toxic.  Vectors and layer are
trained together, so a misspelt or compounded word that was never seen still shares most
of its n-grams with words that were.

The model is fitted on at most ``most`` labelled documents of each class, drawn by a hash
of their ids, each with its whole text.  Every document is then scored on its whole text.

A null text is empty; a text without words gets the share of toxic documents among the
labelled ones.  Rows with a null label or doc_id are not used for fitting.  Where no row
of either class is labelled, every score is that same share, or 0 without labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.llm.labels import held_out, known_labels
from salonlens.llm.shingles import mixed
from salonlens.llm.store import table
from salonlens.llm.words import Words, slices, spread, words_of

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 8
MOST_LABELLED = 4000
#: Text scored at once, in bytes; its n-grams take many times the room.
SLICE_BYTES = 2 << 20
#: A document is rejected from this score on.
REJECT = 0.7


class Model(NamedTuple):
    """``weights`` holds each n-gram's share in the odds: its vector times the layer."""

    weights: np.ndarray
    bias: float
    without_words: float


def ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``<word>``, and how many each word has."""
    listed = words.to_pylist()
    lengths = np.array([len(w) + 3 for w in listed], np.int64)
    if not len(lengths):
        return np.zeros(0, np.int64), lengths
    letters = np.frombuffer("".join(f"<{w}>\n" for w in listed).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    own = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters)) - 1
    found, whose = [], []
    for n in SIZES:
        run = np.full(max(0, len(letters) - n), n, np.uint64)
        for i in range(n):
            run = run * np.uint64(0x100000001B3) + letters[i : i + len(run)]
        whole = left[: len(run)] >= n
        found.append((mixed(run[whole]) % np.uint64(BUCKETS)).astype(np.int64))
        whose.append(own[: len(run)][whole])
    whose = np.concatenate(whose)
    order = np.argsort(whose, kind="stable")
    return np.concatenate(found)[order], np.bincount(whose, minlength=len(lengths))


def _bags(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of every text, its distinct n-grams and their shares."""
    buckets, counts = ngrams(words.distinct)
    starts, bags, start = np.cumsum(counts) - counts, [], 0
    for end in words.ends.tolist():
        codes = words.codes[start:end]
        all_of = buckets[spread(starts[codes], counts[codes])]
        distinct, times = np.unique(all_of, return_counts=True)
        bags.append((distinct.astype(np.int32), (times / max(1, len(all_of))).astype(np.float32)))
        start = end
    return bags


def fit(texts: list[str], labels: np.ndarray, share: float, turns: int = 12, seed: int = 5) -> Model:
    """Train n-gram vectors and the linear layer on labelled texts.

    ``share`` is the share of toxic documents among all, which the odds are set to.
    """
    bags: list = []
    for part in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), most=SLICE_BYTES):
        bags += _bags(words_of(part.column("text")))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (WIDTH, BUCKETS)).astype(np.float32)
    layer, bias = np.linspace(-1, 1, WIDTH, dtype=np.float32) + 0.01, 0.0
    mean, square = np.zeros_like(vectors), np.zeros_like(vectors)
    class_weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    step = 0
    for turn in range(turns):
        order = rng.permutation(len(bags))
        rate = 0.1 * (1 - turn / turns)
        for first in range(0, len(order), 256):
            chosen = [i for i in order[first : first + 256] if len(bags[i][0])]
            if not chosen:
                continue
            step += 1
            places = np.concatenate([bags[i][0] for i in chosen])
            shares = np.concatenate([bags[i][1] for i in chosen])
            sizes = np.array([len(bags[i][0]) for i in chosen])
            begins = np.cumsum(sizes) - sizes
            hidden = np.stack([np.add.reduceat(v[places] * shares, begins) for v in vectors], axis=1)
            odds = np.clip(hidden @ layer * 10 + bias, -30, 30)
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) * class_weight[chosen] / len(chosen)
            spread_error = np.repeat(error, sizes) * shares
            pull = np.bincount(places, spread_error, BUCKETS).astype(np.float32)
            gradient = 10 * layer[:, None] * pull + 1e-5 * vectors
            layer -= 0.01 * (10 * hidden.T @ error).astype(np.float32)
            bias -= 0.5 * error.sum()
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            vectors -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return Model((10 * layer @ vectors).astype(np.float32), float(bias), share)


def scores(words: Words, model: Model) -> np.ndarray:
    """The chance of being toxic, for every text."""
    buckets, counts = ngrams(words.distinct)
    before = np.append(0.0, np.cumsum(model.weights[buckets], dtype=np.float64))
    stops = np.cumsum(counts)
    sums = before[stops] - before[stops - counts]
    total = np.append(0.0, np.cumsum(sums[words.codes]))
    number = np.append(0, np.cumsum(counts[words.codes]))
    starts = np.append(0, words.ends)[:-1]
    number = number[words.ends] - number[starts]
    odds = (total[words.ends] - total[starts]) / np.maximum(number, 1) + model.bias
    return np.where(number > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), model.without_words)


def fitted(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """A model from the labelled documents; ``labels`` has doc_id and toxic."""
    known = known_labels(labels, "toxic")
    share = known.agg(F.avg("label")).first()[0]
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    # At most 2 * most rows of an id and a label.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sorted(rows.select("doc_id", F.coalesce("text", F.lit("")), "label").collect())
    found = np.array([r[2] for r in rows], np.int64)
    if len(set(found.tolist())) < 2:
        odds = np.clip(share or 0.0, 1e-12, 1 - 1e-12)
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(odds / (1 - odds))), share or 0.0)
    return fit([r[1] for r in rows], found, share)


def _score_batches(batches, model: Model):
    for batch in batches:
        for part in slices(batch, most=SLICE_BYTES):
            chances = scores(words_of(part.column("text")), model)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chances)], [*part.schema.names, "score"])


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with a text column) and the score of each."""
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(lambda batches: _score_batches(batches, model), schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, all columns kept."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return scored(rows, fitted(docs, labels)).where(F.col("score") < REJECT).select("row.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document and whether it is rejected."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = scored(docs, fitted(docs, table(spark, data_dir, "labels")))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted")
    )
