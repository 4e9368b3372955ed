"""Fill-in-the-middle: documents turned so that a model learns to write what is missing.

A text is cut at two places into prefix, middle and suffix, and the middle goes to the end.
Each part stands behind its mark: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle.  A document
is written prefix first (form ``psm``) or suffix first (``spm``), or left as it is
(``plain``).  Form and cuts are drawn from a hash of its doc_id, so every run gives the same.

The texts of an Arrow batch become lists of characters (code points).  These are flattened
beside the number of their text, numbered, filtered by the part they belong to, made lists
again and joined.  The work is row by row, without a
shuffle, and memory is bounded by ``WINDOW_BYTES`` of text at a time: a longer text passes
through in several windows.

A null text is an empty one.  Empty texts and those that hold a mark already stay plain.
Rows without a doc_id share one draw; repeated rows give the same output each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salonlens.llm.store import table
from salonlens.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW_BYTES = 2 << 20
#: Per cent of the documents that are turned, and per cent of these with the suffix first.
TURNED, SUFFIX_FIRST = 90, 20


def characters(texts: pa.Array) -> pa.ListArray:
    """Every text as the list of its characters."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    places = np.flatnonzero((data & 0xC0) != 0x80)
    units = pa.StringArray.from_buffers(
        len(places), pa.py_buffer(np.append(places, len(data)).astype(np.int32)), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, ends).astype(np.int32)), units)


def cut_parts(lists: pa.ListArray, before: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every list of characters, joined to text.

    ``before`` counts the characters of the same text in earlier windows; the prefix has
    ``first`` characters of the whole text, prefix and middle together ``second``.
    """
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    counts = pc.list_value_length(lists).to_numpy()
    ordinals = np.arange(len(units)) - (np.cumsum(counts) - counts - before)[parents]
    part = (ordinals >= first[parents]).astype(np.int8) + (ordinals >= second[parents])
    bounds = [np.clip(cut - before, 0, counts) for cut in (first, second)]
    sizes = [bounds[0], bounds[1] - bounds[0], counts - bounds[1]]
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), units.filter(pa.array(part == number))
            ),
            "",
        )
        for number, size in enumerate(sizes)
    ]


def _parts(texts: pa.Array, total: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The three parts of every text; one long text is worked through in windows."""
    none = np.zeros(len(texts), np.int64)
    if len(texts) > 1 or total[0] <= WINDOW_BYTES:
        return cut_parts(characters(texts), none, first, second)
    text = texts[0].as_py()
    found = [
        cut_parts(characters(pa.array([text[start : start + WINDOW_BYTES]])), none + start, first, second)
        for start in range(0, len(text), WINDOW_BYTES)
    ]
    return [pa.array(["".join(window[i][0].as_py() for window in found)]) for i in range(3)]


def _turned(batches, turned: int, suffix_first: int):
    for batch in batches:
        for rows in slices(batch, "text", WINDOW_BYTES):
            texts = pc.fill_null(rows.column("text"), "")
            draws = [rows.column(f"h{i}").to_numpy() for i in (1, 2, 3, 4)]
            total = pc.utf8_length(texts).to_numpy().astype(np.int64)
            first, second = np.sort([draw % (total + 1) for draw in draws[:2]], axis=0)
            prefix, middle, suffix = _parts(texts, total, first, second)
            marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
            plain = pa.array((total == 0) | np.any(marked, axis=0) | (draws[2] % 100 >= turned))
            spm = pa.array(draws[3] % 100 < suffix_first)
            output = pc.binary_join_element_wise(
                pc.if_else(spm, SUFFIX, PREFIX), pc.if_else(spm, suffix, prefix),
                pc.if_else(spm, PREFIX, SUFFIX), pc.if_else(spm, prefix, suffix),
                MIDDLE, middle, "",
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(total),
                    pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
                    pc.if_else(plain, None, pa.array(first)),
                    pc.if_else(plain, None, pa.array(second - first)),
                    pc.if_else(plain, texts, output),
                ],
                ["doc_id", "characters", "form", "prefix_characters", "middle_characters", "output"],
            )


def fill_in_middle(
    docs: DataFrame, seed: int = 1, turned: int = TURNED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """One row per document: doc_id, characters, form, prefix_characters, middle_characters and output.

    The lengths of prefix and middle are null in plain rows.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = docs.select("doc_id", "text", F.sha2(key, 256).alias("hex"))
    draws = [F.conv(F.substring("hex", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.select("doc_id", "text", *draws).mapInArrow(
        lambda batches: _turned(batches, turned, suffix_first),
        f"doc_id {kind}, characters long, form string, prefix_characters long, middle_characters long, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The document's own text again.  Texts with marks stay plain, so the marks of others are only those put there."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def turned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document turned by characters, with digests of the output and of the text restored from it."""
    turned = fill_in_middle(table(spark, data_dir, "documents"))
    return turned.select(
        "doc_id",
        F.col("characters").alias("n"),
        "form",
        F.col("prefix_characters").alias("prefix_chars"),
        F.col("middle_characters").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
