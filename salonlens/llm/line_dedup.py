"""Repeated passages: runs of words that stand in several documents, kept once.

A run may begin and end anywhere in a sentence.  Prefix doubling names the runs that begin
at each word by their first 1, 2, 4, ... words; names are hashes of what they stand for, so
equal runs get equal names in every task.  Two overlapping names give that of a run of any
length.  Every longer repeated passage is the union of repeated runs of ``least_words``
words, so all of it is found and nothing shorter is.

Most runs stand nowhere else, so not all are compared.  A run's mark is the smallest name
among the shorter runs in it; neighbours mostly share theirs, and equal runs have equal
marks.  Marks are compared first, and then all runs whose mark stands in several documents.

The copy in the smallest doc_id stays, and within a document the first one, whole; later
copies go.  White space and line breaks between words make no difference.

Null and empty texts stay as they are.  Rows of one doc_id count as one document, and rows
without a doc_id come last and are no copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.llm.shingles import mixed
from salonlens.llm.sieve import sifted
from salonlens.llm.store import stored, table
from salonlens.llm.words import slices, words_of

LEAST_WORDS = 50
# Which bytes are white space between words.
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def runs(texts: pa.Array, least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of every text, the names and marks of its runs of ``least_words`` words, by first word."""
    words = words_of(texts, lower=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(words.distinct))
    names = marks = np.zeros(0, np.uint64)
    if len(words.codes) >= least_words:
        level, length = mixed(hashes[words.codes]), 1
        short = level
        while 2 * length <= least_words:
            level, length = mixed(level[:-length] * _ODD + level[length:]), 2 * length
            if length <= least_words // 2:
                short = level
        rest = least_words - length
        names = mixed(level[: len(level) - rest] * _ODD + level[rest:])
        marks = _smallest(short, len(short) - len(names) + 1)
    start = 0
    for end in words.ends.tolist():
        stop = max(start, end - least_words + 1)
        yield names[start:stop].view(np.int64), marks[start:stop].view(np.int64)
        start = end


def _distinct(values: np.ndarray) -> np.ndarray:
    """Each value once.  For a text's few hundred values sorting is faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _mark_batches(batches, least_words: int):
    for batch in batches:
        for part in slices(batch):
            found, again = [], []
            for names, marks in runs(part.column("text"), least_words):
                found.append(_distinct(marks[np.append(True, marks[1:] != marks[:-1])[: len(marks)]]))
                again.append(len(_distinct(names)) < len(names))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("place"), pa.array(found, pa.list_(pa.int64())), pa.array(again, pa.bool_())],
                ["key", "place", "names", "again"],
            )


def _run_batches(batches, least_words: int):
    for batch in batches:
        for part in slices(batch):
            found = [
                _distinct(names[np.isin(marks, shared.values.to_numpy())])
                for (names, marks), shared in zip(runs(part.column("text"), least_words), part.column("shared"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("place"), pa.array(found, pa.list_(pa.int64()))], ["key", "place", "names"])


def _without(text: str, names: np.ndarray, copies: np.ndarray, least_words: int) -> tuple[str, int]:
    """The text without its copied runs, and how many words went."""
    begins = np.arange(len(names))
    _, first, which = np.unique(names, return_index=True, return_inverse=True)
    # A run that overlaps its own first copy loses only what lies behind that copy.
    start = np.where(first[which] < begins, np.maximum(begins, first[which] + least_words), begins + least_words)
    start = np.where(np.isin(names, copies), begins, start)
    words = len(names) + least_words - 1
    drop = np.bincount(start, minlength=words + 1) - np.bincount(begins + least_words, minlength=words + 1)
    cut = np.cumsum(drop)[:words] > 0
    edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist()
    if not edges:
        return text, 0
    whole = text.encode()
    letters = ~_SPACE[np.frombuffer(whole, np.uint8)]
    places = np.flatnonzero(letters & ~np.append(False, letters[:-1]))
    places = np.concatenate([[0], places[1:], [len(whole)]])
    kept = [0, *places[edges].tolist(), len(whole)]
    return b"".join(whole[a:b] for a, b in zip(kept[::2], kept[1::2], strict=True)).decode(), int(cut.sum())


def _cut_batches(batches, least_words: int):
    for batch in batches:
        for part in slices(batch):
            # Null where nothing of the text is repeated, here or elsewhere.
            some = pc.is_valid(part.column("copies"))
            texts, counts = part.column("text").to_pylist(), np.zeros(len(part), np.int64)
            at = np.flatnonzero(some.to_numpy(zero_copy_only=False)).tolist()
            for i, (names, _), copies in zip(at, runs(part.column("text").filter(some), least_words), part.column("copies").filter(some), strict=True):
                texts[i], counts[i] = _without(texts[i], names, copies.values.to_numpy(), least_words)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(counts)], ["row", "text", "words_removed"])


def _shared(found: DataFrame, few: bool) -> DataFrame:
    """``key``, ``place``, ``name`` and its ``first`` place, for names that stand in several places.

    Where only a ``few`` names do, the others are left out before the join.
    """
    each = found.select("key", "place", F.explode("names").alias("name"))
    firsts = each.groupBy("name").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    firsts = firsts.select("name", "first")
    if few:
        firsts = stored(firsts, "first_places")
        each = sifted(each, "name", firsts).where("likely").drop("likely")
    return each.join(firsts, "name")


def drop_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` without later copies, and ``words_removed``.

    Texts that share nothing stay where they are; only the others are shuffled.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), place.alias("place"))
    marked = stored(
        rows.select("key", "place", "row.text").mapInArrow(
            lambda b: _mark_batches(b, least_words), "key long, place long, names array<long>, again boolean"
        ),
        "marks",
    )
    shared = stored(_shared(marked, few=True).groupBy("key").agg(F.collect_set("name").alias("shared")), "shared_marks")
    found = stored(
        sifted(rows, "key", shared).where("likely").select("key", "place", "row.text").join(shared, "key").mapInArrow(
            lambda b: _run_batches(b, least_words), "key long, place long, names array<long>"
        ),
        "runs",
    )
    copies = _shared(found, few=False).where("place > first").select("key", "name")
    within = marked.where("again").select("key", F.lit(None).cast("long").alias("name"))
    copies = stored(copies.union(within).groupBy("key").agg(F.collect_set("name").alias("copies")), "copies")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("words_removed", T.LongType())])
    split = sifted(rows, "key", copies)
    cut = split.where("likely").join(copies, "key", "left").select("row", "row.text", "copies").mapInArrow(lambda b: _cut_batches(b, least_words), schema)
    return cut.unionByName(split.where("not likely").select("row", "row.text", F.lit(0).cast("long").alias("words_removed")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select("row.doc_id", "text", "words_removed")
