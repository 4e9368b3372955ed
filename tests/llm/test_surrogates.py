"""All personal data here is made up for the tests."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salonlens.llm import surrogates as sg
from salonlens.llm.store import table
from tests.conftest import data_dirs

KEY = b"made up for the tests"
TEXTS = [
    "Anna Smith wrote to anna.s@mail7.example.com. Later Ms. Smith and Anna called +1 (017) 555-7713.",
    "ANNA.S@mail7.example.com, John Miller, card 4539 1488 0343 6467 or 4539148803436467.",
    'From 97.51.17.173: token = "04dbebab91ab85687d33eeaaf9ac699e1188f962".',
    "Ольга Иванова и Иван Иванов", "On 2024-05-01 version 2.0 of 1.2.3 had 1234 lines.", None, "", "plain words only",
]


def test_texts(make_docs):
    docs = make_docs(TEXTS, extra=["row", "key", "known"])
    rows = {r.doc_id: r for r in sg.without_personal(docs.union(docs), KEY).collect()}
    assert sg.without_personal(docs.union(docs), KEY).count() == 2 * len(TEXTS)
    assert list(rows[1].asDict()) == docs.columns
    assert [rows[i].text for i in (5, 6, 7, 8)] == TEXTS[4:]
    given_name, family, email, later, again, phone = re.fullmatch(
        r"(\w+) (\w+) wrote to (\S+@\w+\.example)\. Later Ms\. (\w+) and (\w+) called (\+1 \(\d{3}\) \d{3}-\d{4})\.", rows[1].text
    ).groups()
    assert (later, again) == (family, given_name) and given_name in sg.GIVEN_NAMES["latin", "f"] and given_name != "Anna"
    assert "Smith" != family and "7713" not in phone
    mail, man, card, plain = re.fullmatch(r"(\S+), (\w+) \w+, card ([\d ]{19}) or (\d{16})\.", rows[2].text).groups()
    assert mail == email and man in sg.GIVEN_NAMES["latin", "m"] and card.replace(" ", "") == plain and sg._luhn(plain) == 0
    assert re.fullmatch(r'From 2[45]\d\.\d+\.\d+\.\d+: token = "[0-9a-f]{40}"\.', rows[3].text) and "04dbe" not in rows[3].text
    assert re.fullmatch(r"\w+ \w+ова и \w+ \w+ов", rows[4].text) and "Иванов" not in rows[4].text
    assert rows[1].n_chars == len(rows[1].text)


@pytest.mark.parametrize("text, values", [
    ("Ring 0171 12 34 567 now", ["0171 12 34 567"]),
    ("or 030/1234567, +49 30/7654321.", ["030/1234567", "+49 30/7654321"]),
    ("at 03012345678", ["03012345678"]),
    ("Call me at 2125551234.", ["2125551234"]),
    ("Tel. 01.12.34.56.78", ["01.12.34.56.78"]),
    ("On 2024-05-01 030 1234567 rang", ["030 1234567"]),
    ("Sophie Dubois left. Dubois came back.", ["Sophie", "Dubois", "Dubois"]),
    ("Tel: 555-1234, room 555-9876", ["555-1234"]),
    ("From 2001:db9:0:1:2:3:4:5 and fe80::1a2b:3 at 12:30:45", ["2001:db9:0:1:2:3:4:5", "fe80::1a2b:3"]),
    ("Ludwig van Vanderholt", ["Ludwig", "Vanderholt"]),
    ("My name is Xanthe Okafor.", ["Xanthe", "Okafor"]),
    ("Best regards,\nTuva Lindqvist", ["Tuva", "Lindqvist"]),
    ("Open 12.05.2024 - 13.05.2024, 2024-05-01 12:30 and 01/13/2024", []),
    ("The largest is 2147483647, see https://example.com/2023/10/12345678/", []),
])
def test_forms(make_docs, text, values):
    assert [text[a:b] for a, b, *_ in sg.mentions(text)] == values
    new = sg.replace_personal(make_docs([text]), KEY).first()
    assert new.replaced == len(values) and not any(v in new.text for v in values)


def test_colliding_offers_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(sg, "_offer_batches", lambda b, key, n: _offers(b, n))
    values = spark.range(12).select(F.lit("phone").alias("kind"), F.col("id").cast("string").alias("value"))
    rows = sg.stand_ins(values, KEY).collect()
    assert len(rows) == len({r.new for r in rows}) == len({r.value for r in rows}) == 12


@pytest.mark.parametrize("kind, values", [
    ("email", [f"{a}@{b}.{end}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz" for end in ("com", "org", "net")]),
    ("phone", [f"{n:02}" for n in range(90)]),
])
def test_there_are_stand_ins_for_more_values_than_their_form_allows(spark, kind, values):
    rows = sg.stand_ins(spark.createDataFrame([(kind, v) for v in values], "kind string, value string"), KEY).collect()
    assert {r.value for r in rows} == set(values) and len({r.new for r in rows} - set(values)) == len(values)


def _offers(batches, attempt):
    for b in batches:
        new = pa.array([str(int(v) % 3 if attempt < 2 else 100 * attempt + int(v) // 2) for v in b.column("value").to_pylist()])
        yield pa.RecordBatch.from_arrays([*b.columns, new], ["kind", "value", "new"])


@settings(max_examples=150, deadline=None)
@given(st.text() | st.from_regex(sg._FOUND))
def test_the_screen_passes_all_that_holds_something(text):
    if sg.mentions(text):
        assert re.search(sg.SCREEN, text)


def test_documents(spark):
    for data_dir in data_dirs():
        before = table(spark, data_dir, "documents").select("doc_id", F.col("text").alias("old"))
        rows = before.join(sg.private_documents(spark, data_dir), "doc_id").collect()
        assert any(r.replaced for r in rows)
        for r in rows:
            assert (r.old == r.text) == (r.replaced == 0)
            assert not {v for *_, kind, v in sg.mentions(r.old or "") if kind != "given"} & {v for *_, v in sg.mentions(r.text or "")}


def test_empty_table(make_docs):
    assert sg.without_personal(make_docs(["a"]).where("false")).count() == 0
