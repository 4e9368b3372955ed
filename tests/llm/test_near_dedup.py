import random
import re

import pytest

from salonlens.llm import near_dedup as nd
from salonlens.llm.components import components
from salonlens.llm.store import table
from tests.conftest import data_dirs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def by_force(rows, width, percent=80):
    """Every pair of documents compared, with only those sharing a shingle looked at."""
    sets = {r.doc_id: shingles(r.text, width) for r in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    for i, s in sets.items():
        near = {}
        for x in s:
            for j in having[x]:
                if j < i:
                    near[j] = near.get(j, 0) + 1
        for j, both in near.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def invented(count, seed=3):
    """Made-up texts: originals, changed copies, copies of copies, and very short ones."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 6, 12, 60, 300]))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.03 else "new" + w for w in words]
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_matches_all_pairs(make_docs, width):
    docs = make_docs(invented(120) + [None, "", " \n", "One", "one", "ONE two", "é x y", "É x y", "a " * 20_000], extra=["bands", "kept"])
    got = {tuple(r) for r in nd.near_duplicates(docs, width).collect()}
    assert got == by_force(docs.collect(), width)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_matches_all_pairs_of_documents(spark, data_dir):
    got = {tuple(r) for r in nd.similar_documents(spark, data_dir).collect()}
    assert got == by_force(table(spark, data_dir, "documents").collect(), 2)


def test_dropping(spark, make_docs):
    long_text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([long_text, long_text + " end", "other words", None, None])
    nameless = docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    left = nd.drop_near_duplicates(docs.union(nameless))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {None, 1, 3, 4, 5}


def test_empty_table(make_docs):
    none = make_docs(["a"]).where("false")
    assert nd.near_duplicates(none).count() == 0
    assert nd.drop_near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component_id for r in components(chain).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}
