"""Token ids of the whole corpus in compact binary files, and reading them back.

Documents lie in the order of their doc_id, each closed by an end mark.  A folder holds three
Parquet tables, so any store that Spark reaches will do and a lost task writes its part again:

* ``frequencies``: id and frequency, the one table that all blocks are coded with;
* ``blocks``: runs of whole documents with at least ``BLOCK_IDS`` ids, coded by ``rans``, with
  the documents' ids and lengths, checkpoints and checksums;
* ``shards``: how many ids of the corpus lie before each run of blocks.

Blocks do not need each other, so reading is spread over tasks as Spark likes, and a few
documents can be read without decoding the rest of their blocks.

A null text is an empty one and still has its end mark.  Rows without a doc_id come first;
repeated rows are written as often as they occur.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salonlens.llm import rans
from salonlens.llm.store import stored, table
from salonlens.llm.words import slices, spread
from salonlens.sources.tables import new_work_dir

END_ID = 0
BLOCK_IDS = 1 << 20
#: Words whose ids a worker remembers; when full, it starts afresh.
REMEMBERED = 400_000

#: A word of Latin letters with the space before it, if any.
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: First bytes of characters that may be white space, and the byte before the last one of such.
_MAY_BEGIN_WHITE, _MAY_END_WHITE = np.zeros(256, bool), np.zeros(256, bool)
_MAY_BEGIN_WHITE[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_MAY_END_WHITE[[0xC2, 0x80, 0x81, 0x9A]] = True
#: ASCII letters, and marks that do not belong to letters behind them, as an apostrophe can, nor to special tokens.
_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_MARK = np.isin(np.arange(256), list(b'!"#$%&)*+,.:;?'))


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: 256 + n for n, byte in enumerate(others)}


def spaced_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts in parts, and the number of parts up to each text's end.

    Parts begin at single spaces and line breaks between words, behind such line breaks, and
    at marks behind a letter.  Byte-level tokenizers never join anything across these places,
    so the parts can be encoded one by one.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    size = int(ends[-1]) if len(ends) else 0
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:size]
    spaces = np.flatnonzero((data == 32) | (data == 10))
    left, further = data[np.maximum(spaces - 1, 0)], data[np.maximum(spaces - 2, 0)]
    right = data[np.minimum(spaces + 1, size - 1)]
    white = (left <= 32) | ((left >= 128) & _MAY_END_WHITE[further]) | _MAY_BEGIN_WHITE[right]
    begins = np.zeros(size, bool)
    spaces = spaces[~white]
    begins[spaces] = True
    breaks = spaces[data[spaces] == 10] + 1
    begins[breaks[breaks < size]] = True
    begins[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    starts = np.append(0, ends[:-1])[: len(ends)]
    begins[starts[starts < ends]] = True
    places = np.flatnonzero(begins)
    offsets = np.append(places, size).astype(np.int32)
    words = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(places, ends)


class SpacedWordEncoder:
    """Ids of words with the white space before them, as a byte-level tokenizer gives them inside a text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        #: Two bytes an id where the vocabulary allows.
        self.ids_in = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _new(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            return array(self.ids_in, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        # The merge rules alone do for a plain word; they see a letter for each byte.
        if word.isascii():
            letters = word.replace(" ", "Ġ")
        else:
            letters = word.encode().decode("latin-1").translate(self.letters)
        return array(self.ids_in, [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as numbers of ``ids_in``."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        known, new = self.known, self._new
        found = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = new(word)
            found.append(ids)
        return found


_encoders: dict[str, SpacedWordEncoder] = {}


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids, one binary value for each end."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _encoded(batches, definition: str, end_id: int):
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = SpacedWordEncoder(definition)
    encoder = _encoders[definition]
    end = array(encoder.ids_in, [end_id])
    for batch in batches:
        for rows in slices(batch):
            words, ends = spaced_words(pc.fill_null(rows.column("text"), ""))
            ids = encoder.ids(words.dictionary.to_pylist())
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // end.itemsize
            # The end mark is one more word, put after each text's last.
            codes = np.insert(words.indices.to_numpy(), ends, len(ids))
            lengths = np.append(lengths, 1)
            flat = np.frombuffer(b"".join(ids) + end.tobytes(), end.typecode)
            tokens = flat[spread((np.cumsum(lengths) - lengths)[codes], lengths[codes])]
            last = np.cumsum(lengths[codes])[ends + np.arange(len(ends))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _binary(tokens, last)], ["doc_id", "ids"])


def _counted(batches, ids_in: str):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), ids_in))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[: len(found)] += found
    present = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], ["id", "n"])


def _blocks(batches, ids_in: str, coder: rans.Table, block_ids: int, schema: pa.Schema):
    shard, before = TaskContext.get().partitionId(), 0
    names, held, size, width = [], [], 0, array(ids_in).itemsize

    def block():
        coded = rans.encode(np.frombuffer(b"".join(held), ids_in), coder)
        lengths = [len(ids) // width for ids in held]
        row = {"shard": shard, "before": before, "doc_ids": names, "lengths": lengths, **coded._asdict()}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
            names.append(name)
            held.append(ids.as_py())
            size += len(held[-1]) // width
            if size >= block_ids:
                yield block()
                before += size
                names, held, size = [], [], 0
    if held:
        yield block()


def write(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS
) -> None:
    """Write the ids of all documents to a new folder."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ids_in = SpacedWordEncoder(definition).ids_in
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = stored(
        docs.select("doc_id", "text").mapInArrow(lambda b: _encoded(b, definition, end_id), f"doc_id {kind}, ids binary"),
        "token-ids",
    )
    # One row per id of the vocabulary, so the table is small whatever the corpus.
    counts = tokens.mapInArrow(lambda b: _counted(b, ids_in), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    frequencies[counts["id"]] = counts["n"]
    frequencies = rans.scaled(frequencies)
    rows = [(i, int(n)) for i, n in enumerate(frequencies) if n]
    spark.createDataFrame(rows, "id int, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")

    coder = rans.Table(frequencies)
    layout = (
        f"shard int, before long, doc_ids array<{kind}>, lengths array<long>, "
        "words binary, states binary, places array<long>, checksums array<long>"
    )
    schema = pa.schema([
        ("shard", pa.int32()), ("before", pa.int64()),
        ("doc_ids", pa.list_(spark.createDataFrame([], f"x {kind}").toArrow().schema.field(0).type)),
        ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()),
        ("places", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())),
    ])
    # The hash splits rows that share a doc_id, or have none, over several tasks.
    order = ["doc_id", F.xxhash64("ids")]
    in_order = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(lambda b: _blocks(b, ids_in, coder, block_ids, schema), layout).write.parquet(f"{folder}/blocks")
    sizes = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("shard").agg(F.sum(sizes).alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("begin"), "ids")
    begins.coalesce(1).write.parquet(f"{folder}/shards")


def _decoded(batches, frequencies: np.ndarray, wanted: set | None):
    coder = rans.Table(frequencies)
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            coded = rans.Coded(row["words"], row["states"], row["places"], row["checksums"])
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            chosen = np.arange(len(ends))
            if wanted is None:
                ids = rans.decode(coded, int(ends[-1]), coder)
            else:
                chosen = np.array([n for n, name in enumerate(row["doc_ids"]) if name in wanted], np.int64)
                parts = [rans.decode(coded, int(ends[-1]), coder, int(ends[n] - lengths[n]), int(ends[n])) for n in chosen]
                ids = np.concatenate([np.zeros(0, np.uint32), *parts])
            starts = row["before"] + ends - lengths
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_ids").slice(i, 1).flatten().take(pa.array(chosen)),
                    pa.array(np.full(len(chosen), row["begin"]) + starts[chosen]),
                    pa.array(lengths[chosen]),
                    _binary(ids, np.cumsum(lengths[chosen])),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read(spark: SparkSession, folder: str, doc_ids: list | None = None) -> DataFrame:
    """Per document of a folder: doc_id, start, n_tokens and its ids (little-endian, 32 bits each).

    ``start`` counts the ids of all documents before it.  With ``doc_ids`` only these documents
    are read, and of their blocks only the parts that hold them.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    frequencies = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    frequencies[rows["id"]] = rows["frequency"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    if doc_ids is not None:
        blocks = blocks.where(F.exists("doc_ids", lambda name: name.isin(doc_ids)))
    wanted = None if doc_ids is None else set(doc_ids)
    # One row of two numbers per task that wrote, so a broadcast stays within megabytes.
    begins = spark.read.parquet(f"{folder}/shards").select("shard", "begin")
    return blocks.join(F.broadcast(begins), "shard").mapInArrow(
        lambda b: _decoded(b, frequencies, wanted), f"doc_id {kind}, start long, n_tokens long, ids binary"
    )


def byte_tokenizer() -> str:
    """The tokenizer file used unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_token_ids(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ids of every document to files and read them back, with a checksum of each document's ids."""
    folder = folder or new_work_dir(spark, "token-files")
    write(table(spark, data_dir, "documents"), folder, byte_tokenizer())
    return read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
