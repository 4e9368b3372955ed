import numpy as np
import pytest
from tokenizers import Tokenizer

from salonlens.llm import packing
from salonlens.llm.store import table
from tests.conftest import data_dirs

# Odd spellings made up for the test.
TEXTS = [
    None, "", "  \t\n ", "Hello, World. it's 2024-05!", "Élan ÉCOLE café naïve, ß.", "a b\x1fc\x0bd \x0c",
    "ΟΔΟΣ σοφός İstanbul ǅ", "x" * 30_000, "word " * 9_000, "<|endoftext|> mid<|endoftext|>dle", "漢字 かな 🙂🙂.", "don't, we'll.",
]


def check_round_trip(docs, size):
    whole = Tokenizer.from_file(packing.word_tokenizer())
    pieces = packing.pack(docs, packing.word_tokenizer(), size).collect()
    expected = {r.doc_id: whole.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.doc_tokens == len(expected[p.doc_id]) and len(p.ids) == 4 * p.length > 0
    assert by_doc.keys() == expected.keys()
    for doc, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == expected[doc]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, parts in by_sequence.items():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] == size or sequence == len(by_sequence) - 1 and ends[-1] < size


@pytest.mark.parametrize("size", [7, 4096])
def test_odd_texts(make_docs, size):
    check_round_trip(make_docs(TEXTS, extra=["ids", "task"]).repartition(3), size)


def test_empty_table(make_docs):
    assert packing.pack(make_docs(["a"]).where("false"), packing.word_tokenizer()).count() == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_documents(spark, data_dir):
    check_round_trip(table(spark, data_dir, "documents"), 4096)
