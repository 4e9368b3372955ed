"""Packing: the whole corpus as token sequences of one length.

The documents' token ids, each document closed by an end mark, are laid end to end and
cut every ``size`` ids.  The place of a document in that long row comes from prefix sums
in two passes: every task counts along its own documents, and the tasks' totals (one row
per task) are summed to say where each task begins.  A document that crosses a cut gives
a piece on each side; only the last sequence of the corpus has room left.

A null text is an empty one, and an empty document still has its end mark.  Rows without
a doc_id and rows repeated whole are packed like any others.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salonlens.llm.store import stored, table
from salonlens.llm.words import slices, spread, words_of

SEQUENCE_IDS = 4096
END_ID = 2
#: Words whose ids a worker remembers; when full, it starts afresh.
REMEMBERED = 400_000

_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of single words, equal to those the tokenizer gives them inside a text.

    It suits tokenizers that drop white space and never join words across it.  Words of
    small Latin letters, perhaps with a full stop or comma, need none of the tokenizer's
    clean-up, so they go straight to its merge rules; all others take the full way.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.marks = {m: self._whole(m) if m else b"" for m in ("", ".", ",")}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _stem(self, word: str) -> bytes:
        if word.isascii():
            return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
        return self._whole(word)

    def ids(self, word: str) -> bytes:
        """Little-endian 32-bit ids of one word."""
        plain = _PLAIN.fullmatch(word)
        stem, mark = plain.groups() if plain else (word, "")
        found = self.known.get(stem)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[stem] = self._stem(stem) if plain else self._whole(stem)
        return found + self.marks[mark]


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _token_batches(batches, definition: str, end_id: int):
    """Rows with their ids, numbered along the task: ``before`` counts the ids of earlier rows."""
    encoder, before, task = _encoder(definition), 0, TaskContext.get().partitionId()
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"))
            ids = [encoder.ids(w) for w in words.distinct.to_pylist()]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            # The end mark is one more word, put after each text's last.
            flat = np.frombuffer(b"".join(ids) + np.array([end_id], "<u4").tobytes(), "<u4")
            codes = np.insert(words.codes, words.ends, len(ids))
            lengths = np.append(lengths, 1)
            starts = np.cumsum(lengths) - lengths
            tokens = flat[spread(starts[codes], lengths[codes])]
            ends = np.cumsum(lengths[codes])[words.ends + np.arange(len(words.ends))]
            counts = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.Array.from_buffers(
                        pa.binary(), len(ends),
                        [None, pa.py_buffer(np.append([0], ends * 4).astype(np.int32)), pa.py_buffer(tokens)],
                    ),
                    pa.array(counts),
                    pa.array(before + ends - counts),
                    pa.array(np.full(len(ends), task, np.int32)),
                ],
                ["doc_id", "ids", "doc_tokens", "before", "task"],
            )
            before += int(ends[-1]) if len(ends) else 0


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Per row: doc_id, ids (little-endian 32-bit), doc_tokens, and its place within its task."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _token_batches(batches, definition, end_id),
        f"doc_id {kind}, ids binary, doc_tokens long, before long, task int",
    )


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents: doc_id, start, length, doc_tokens, sequence_id, offset and their ids.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.
    """
    tokens = stored(token_ids(docs, tokenizer_file, end_id), "packing")
    totals = tokens.groupBy("task").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two numbers per task of the scan, so a broadcast stays within megabytes.
    begins = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    placed = tokens.join(F.broadcast(begins), "task").withColumn("at", F.col("begin") + F.col("before"))
    size_ = F.lit(size).cast("long")

    def piece(sequence):
        first = F.greatest(F.col("at"), sequence * size_)
        last = F.least(F.col("at") + F.col("doc_tokens"), (sequence + 1) * size_)
        start, length = first - F.col("at"), last - first
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence.alias("sequence_id"),
            (first - sequence * size_).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        )

    crossed = F.sequence(F.expr(f"at div {size}"), F.expr(f"(at + doc_tokens - 1) div {size}"))
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(crossed, piece)))


def word_tokenizer() -> str:
    """The tokenizer file used unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 ids, with a checksum of each piece's ids."""
    pieces = pack(table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
