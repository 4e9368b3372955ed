import random
import re

import pytest

from salonlens.llm import line_dedup as ld
from salonlens.llm.store import table
from tests.conftest import data_dirs


def by_force(rows, least):
    """Walk the documents in order and mark every run of words that began earlier, comparing the words themselves."""
    seen, found = set(), {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        pieces = re.findall(r"(?:\A[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*", r.text or "")
        words, own, cut = [p.strip(" \t\n\v\f\r") for p in pieces], {}, set()
        for a in range(len(words) - least + 1):
            run = " ".join(words[a : a + least])
            if run in seen:
                cut |= set(range(a, a + least))
            elif own.setdefault(run, a) < a:
                cut |= set(range(max(a, own[run] + least), a + least))
        seen |= own.keys()
        found[r.doc_id] = ("".join(p for i, p in enumerate(pieces) if i not in cut) if cut else r.text or "", len(cut))
    return found


def made_up(seed):
    """Invented documents that share runs of words of all lengths, most of them cut in mid-sentence."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(50)}" + rng.choice([" ", " ", " ", ". ", ".\n", "\n"]) for _ in range(700)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(650)
            parts += words[at : at + rng.randrange(1, 50)]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("least", [1, 7, 20])
def test_matches_all_runs(make_docs, least):
    docs = make_docs(made_up(least) + [None, "", "\n\n", "one line " * 20_000, "A b.\n" * 3_000], extra=["names", "copies", "row"])
    got = {r.row.doc_id: (r.text or "", r.words_removed) for r in ld.drop_repeated_runs(docs, least).collect()}
    assert got == by_force(docs.collect(), least)


def test_passage_inside_sentences(make_docs):
    # Made up: 60 words, of which no 50 stand in whole sentences of both documents.
    passage = " ".join(f"p{i}" + "." * (i in (20, 40)) for i in range(60))
    docs = make_docs([f"Once they said {passage} and left.", f"Another day began with {passage} before noon."])
    got = {r.row.doc_id: (r.text, r.words_removed) for r in ld.drop_repeated_runs(docs).collect()}
    assert got == {1: (f"Once they said {passage} and left.", 0), 2: ("Another day began with before noon.", 60)}


def test_rows_without_id_or_repeated(spark, make_docs):
    docs = make_docs(["some words here. " * 3])
    nameless = docs.selectExpr("cast(null as long) doc_id", "text")
    rows = ld.drop_repeated_runs(docs.select("doc_id", "text").union(docs.select("doc_id", "text")).union(nameless), 9).collect()
    assert sorted(r.words_removed for r in rows) == [0, 0, 9]
    assert ld.drop_repeated_runs(docs.where("false")).count() == 0


def test_documents(spark):
    for data_dir in data_dirs():
        expected = by_force(table(spark, data_dir, "documents").collect(), ld.LEAST_WORDS)
        got = {r.doc_id: (r.text or "", r.words_removed) for r in ld.documents_without_repeats(spark, data_dir).collect()}
        assert got == expected and any(n for _, n in got.values())
