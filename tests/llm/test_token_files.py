import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salonlens.llm import rans, token_files
from salonlens.llm.store import table
from salonlens.sources.tables import new_work_dir
from tests.conftest import data_dirs

# Odd spellings made up for the test.
TEXTS = [
    None, "", " ", "  \t\n ", "Hello, World. it's  2024-05!", " a b\x1fc\x0bd \x0c e", "x  y  z 　 w\u0085 v",
    "é à  ï ñ ", "x" * 30_000, "word " * 9_000, "<|endoftext|> mid  <|endoftext|>dle <|endoftext|>", "漢字 かな 🙂🙂. x",
    "don't, we'll. 'tis 's", "a\n b \n\nc", "end. ", "one\ntwo***\nthrée's\n'll x\n", "\nÀ_b´ c\t\nd\u2028\ne", "it's they'LL!' 'x' -y-", "ΟΔΟΣ σοφός İstanbul", "१२३ ١٢٣ 12 3",
]


@pytest.mark.parametrize("n", [0, 1, 31, 33, 16384, 16385, 40_000])
def test_coder_gives_ids_back(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=70_000).astype(np.uint32)
    coder = rans.Table(rans.scaled(np.bincount(ids, minlength=3)))
    coded = rans.encode(ids, coder)
    assert (rans.decode(coded, n, coder) == ids).all()
    for first, stop in [(0, 1), (n // 2, n), (n // 3, n // 3 + 5), (n - 1, n + 9)]:
        assert (rans.decode(coded, n, coder, max(first, 0), stop) == ids[max(first, 0) : stop]).all()


def test_coder_nears_the_entropy_and_sees_damage():
    ids = np.random.default_rng(1).zipf(1.5, 200_000).clip(max=5_000)
    coder = rans.Table(rans.scaled(np.bincount(ids)))
    coded = rans.encode(ids, coder)
    shares = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert 8 * (len(coded.words) + len(coded.states)) < 1.03 * len(ids) * -(shares * np.log2(shares)).sum()
    damaged = coded._replace(words=b"\x01" + coded.words[1:] if coded.words[0] != 1 else b"\x02" + coded.words[1:])
    with pytest.raises(ValueError, match="damaged"):
        rans.decode(damaged, len(ids), coder)
    assert (rans.decode(damaged, len(ids), coder, 100_000, 100_010) == ids[100_000:100_010]).all()


def check(docs, block_ids, folder):
    spark = docs.sparkSession
    token_files.write(docs, folder, token_files.byte_tokenizer(), block_ids=block_ids)
    whole = Tokenizer.from_file(token_files.byte_tokenizer())
    expected, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = whole.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected.append((row.doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    return expected


@pytest.mark.parametrize("block_ids", [1, 500, 1 << 20])
def test_odd_texts(spark, make_docs, block_ids):
    docs = make_docs(TEXTS, first_id=-3, extra=["ids", "shard"]).repartition(5)
    folder = new_work_dir(spark, "test")
    expected = check(docs, block_ids, folder)
    some = token_files.read(spark, folder, [5, 8, 999]).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in some] == [e for e in expected if e[0] in (5, 8)]


def test_no_rows_no_ids_and_repeated_rows(spark, make_docs):
    folder = new_work_dir(spark, "test")
    token_files.write(make_docs(["a"]).where("false"), folder, token_files.byte_tokenizer())
    assert token_files.read(spark, folder).count() == 0
    docs = spark.createDataFrame([(None, "no id"), (7, "same"), (7, "same"), (3, "first")], "doc_id long, text string")
    check(docs, 2, new_work_dir(spark, "test"))


@pytest.mark.parametrize("data_dir", data_dirs())
def test_documents(spark, data_dir):
    docs = table(spark, data_dir, "documents").dropDuplicates(["doc_id"])
    expected = check(docs, 10_000, new_work_dir(spark, "test"))
    if docs.count() == table(spark, data_dir, "documents").count():
        got = token_files.stored_token_ids(spark, data_dir).orderBy("start").collect()
        assert [tuple(r) for r in got] == [(*e[:3], zlib.crc32(e[3])) for e in expected]
