"""Personal data replaced by invented values of the same kind and form.

Addresses, numbers, secrets and names are found in whole texts and each distinct value
gets one stand-in, derived from a secret key.  A stand-in keeps the form of what it
replaces: digits stay digits in the same layout, letters stay in their script and case, a
woman's name becomes a woman's name.  Names are known by a listed given name, a title or
the words before them; a number is left alone only where all of it is a date.  All mentions of a value get the same stand-in, in
every document, and a short mention ("Ms Smith") the same as the full one.

Two values never share a stand-in, and no stand-in is a value of the corpus: offers that
collide are drawn again until all differ.  This is checked over the distinct values, as
joins, and documents are shuffled to meet their stand-ins only if these are very many.

Null and empty texts stay as they are.  Rows repeated, or without a doc_id, are treated
like any others.
"""

from __future__ import annotations

import hashlib
import re
import secrets

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonlens.llm.store import stored, table

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Alice Anna Carmen Charlotte Claire Elena Emily Emma Hannah Helga Ingrid Isabel Julia Karen Laura Linda Lucia Maria Mary Patricia Sarah Sofia Susan "
        "Ursula Abigail Adriana Agnes Aisha Alexandra Alicia Amanda Amelia Amy Ana Andrea Angela Anita Anja Anke Ann Anne Annette Antonia Astrid Audrey Aurora "
        "Ayşe Barbara Beatrice Beatriz Bernadette Bianca Birgit Brenda Brigitte Camille Carla Carol Caroline Caterina Catherine Cecilia Chiara Chloe Christina "
        "Christine Clara Claudia Cristina Cynthia Daniela Deborah Denise Diana Donna Dorothy Edith Eleanor Elisa Elisabeth Elizabeth Elke Ella Ellen Elsa "
        "Emilia Erika Esther Eva Evelyn Fatima Federica Fiona Francesca Françoise Franziska Frieda Gabriela Gabriele Geneviève Gertrud Gisela Giulia Gloria "
        "Greta Hanna Heather Heidi Heike Helen Helena Hélène Inès Inge Irene Isabella Isabelle Jacqueline Jane Janet Jennifer Jessica Joan Joanna Johanna "
        "Josefina Judith Juliette Karin Katarina Katharina Katherine Kathleen Katja Kelly Kerstin Kimberly Kirsten Lara Lea Léa Lena Leonie Lisa Louise Lucy "
        "Luisa Magdalena Manon Margaret Margarita Marie Marina Marlene Marta Martha Martina Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mila Monica "
        "Monika Monique Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Paola Paula Pauline Petra Pia Pilar Priya Rachel Raquel "
        "Rebecca Regina Renate Rita Roberta Rosa Ruth Sabine Samantha Sandra Sara Silvia Simone Sonia Sophia Sophie Stefanie Stephanie Susanne Svenja Sylvie "
        "Tanja Teresa Theresa Ulrike Valentina Valeria Valerie Vanessa Vera Veronica Véronique Yasmin Yvonne Zoe"
    ).split(),
    ("latin", "m"): (
        "Antonio Carlos David Francisco Hans James John Jorge Jürgen Klaus Lukas Manuel Michael Miguel Paul Peter Philippe Pierre Robert Stefan Thomas Tom "
        "William Wolfgang Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfred Ali Andreas Andrew André Andrés "
        "Anthony Antoine Arnaud Arthur Benjamin Bernard Bernd Brian Bruno Charles Christoph Christophe Christopher Claude Daniel Dennis Diego Dieter Dirk "
        "Dmitri Dominik Donald Douglas Edward Emmanuel Enrique Eric Erik Ernst Fabian Felipe Felix Fernando Florian Francesco Franck François Frank Franz "
        "Frederick Friedrich Fritz Gabriel Gary George Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Günter Gustav Hassan Heinrich Heinz Helmut Henri "
        "Henry Herbert Hermann Holger Horst Hugo Ibrahim Ignacio Jack Jacob Jacques Jakob Jan Jason Javier Jean Jeffrey Jens Jérôme Joachim Johann Johannes "
        "Jonas Jonathan José Joseph Joshua Juan Jules Julian Julien Justin Kai Karl Kenneth Kevin Konrad Kurt Larry Laurent Leo Leon Lorenzo Louis Luca Lucas "
        "Ludwig Luigi Luis Manfred Marc Marcel Marco Marcus Mario Mark Markus Martin Mateo Matteo Matthew Matthias Max Maximilian Mehmet Mohamed Mohammed "
        "Moritz Nathan Nicholas Nicolas Niklas Nils Olaf Oliver Olivier Oscar Otto Pablo Patrick Pedro Philip Philipp Rafael Rainer Ralf Raymond Reinhard René "
        "Ricardo Richard Roberto Roger Roland Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stephan Stephen Steven Sven Théo Theodor Thierry Thorsten "
        "Tim Timothy Tobias Udo Uwe Vincent Walter Werner Xavier Yusuf Yves"
    ).split(),
    ("cyrillic", "f"): (
        "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Александра Алина Алла Анастасия Валентина Валерия Варвара Вера Виктория Галина Дарья Евгения "
        "Екатерина Елизавета Жанна Зинаида Зоя Инна Кира Кристина Ксения Лариса Лидия Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса Софья Тамара "
        "Юлия"
    ).split(),
    ("cyrillic", "m"): (
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей Анатолий Антон Аркадий Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав "
        "Вячеслав Геннадий Георгий Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Павел Пётр Роман Станислав Степан "
        "Тимофей Фёдор Юрий Яков"
    ).split(),
}
#: Titles that a family name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Monsieur Madame Г-н Г-жа".split()
#: What stands before a name of any kind, given names that are not listed included.
BEFORE_NAMES = "my name is|my name's|regards,|sincerely,|yours truly,|ich heiße|mein name ist|grüßen,?|je m'appelle|me llamo|mi nombre es|mi chiamo|меня зовут"
#: What stands before a number that is one to call, however it is written.
BEFORE_PHONES = "phone|tel|telefon|téléphone|teléfono|тел|mobile|mobil|cell|call|fax|whatsapp|ring"
#: Endings of family names that tell the gender; the stand-in ends alike.
ENDINGS = "ская ский ова ева ина ов ев ин".split()
SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}

_GIVEN = {n: group for group in GIVEN_NAMES.values() for n in group}
_CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁ]"
_FAMILY = _CAPITAL + r"[\w’'-]*[^\W\d_]"
_PARTICLES = "(?:(?:[A-ZА-Я]\\.|van|von|der|den|de|du|da|di|del|la|le|bin|al|el) ){0,3}"
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[0-9]|20)[0-9]{2}"


def _dates(between: str, year: str = _YEAR) -> str:
    return "|".join(between.join(parts) for parts in ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year)))


#: A whole date, or two with a line or slash between them; no digits go on behind it as in a number.
_DATE = "(?:" + "|".join([_dates("-"), _dates(r"\.", f"(?:{_YEAR}|[0-9]{{2}})"), _dates("/", f"(?:{_YEAR}|[0-9]{{2}})")]) + ")"
_FOUND = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![\w-])(?=[\w-]{0,40}?[0-9])(?=[\w-]{0,40}?[A-Za-z])[A-Za-z0-9_-]{20,}(?![\w-]))"
    r"|(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9]))"
    r"|(?P<date>(?<![\w.+(])(?:" + _DATE + "(?: ?[-–/] ?" + _DATE + r")?(?![./-]?\w)|(?:" + _dates(" ") + r")(?![ ./-]?\w)))"
    r"|(?P<number>(?<![\w.+])(?:[0-9](?:[ -]?[0-9]){12,18}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w))"
    r"|(?P<phone>(?<![\w.])(?:(?:\+|\(|(?<!/)(?=0[0-9]{1,5} ?/))[0-9](?:[ ()./-]{0,3}[0-9]){7,14}"
    r"|(?=[0-9]{2,5}[ ./-])[0-9](?:[ ().-]{0,3}[0-9]){7,14})(?!\w))"
    r"|(?P<plain>(?<![\w.+/-])[0-9]{7,12}(?![\w/-]|\.[0-9]))"
    r"|(?P<short>(?<![\w.+/-])[0-9]{3}[ .-][0-9]{4}(?![\w/-]|\.[0-9]))"
    r"|(?P<address6>(?<![\w:])(?:(?:[0-9a-fA-F]{1,4}:){7}|(?:[0-9a-fA-F]{1,4}:){1,6}(?=:[0-9a-fA-F])(?::[0-9a-fA-F]{1,4}){0,5}:)[0-9a-fA-F]{1,4}(?![\w:]))"
    r"|(?<!\w)(?:" + "|".join(TITLES) + r")\.? (?P<family>" + _FAMILY + ")"
    r"|(?<!\w)(?i:" + BEFORE_NAMES + r")[ \r\n]{1,2}(?P<first>" + _FAMILY + ")(?: " + _PARTICLES + "(?P<last>" + _FAMILY + "))?"
    r"|(?<!\w)(?P<given>" + _FAMILY + ")(?= " + _PARTICLES + "(?P<after>" + _FAMILY + "))"
)
_CALL = re.compile(r"(?<!\w)(?i:" + BEFORE_PHONES + r")\W{1,3}(?:(?:me|us|him|her|at|on|is|number|no|nr)\W{1,3}){0,3}$")
#: True for every text that can hold something; also for some that do not.
SCREEN = (
    r"@|[0-9a-fA-F]::?[0-9a-fA-F]{1,4}|[0-9](?:[ ()./-]{0,3}[0-9]){3}|[A-Za-z0-9_-]{20}|(?i:" + BEFORE_NAMES + r")[ \r\n]|(?:" + "|".join([*_GIVEN, *TITLES]) + r")\.? \S"
)

#: Up to so many mentions, the stand-ins are sent to every task instead of shuffling the texts.
BROADCAST_MENTIONS = 1_000_000

#: After so many attempts, stand-ins for numbers get more digits.
LONGER_AFTER = 5

Mention = tuple[int, int, str, str]


def mentions(text: str) -> list[Mention]:
    """Start, end, kind and value of everything personal in a text, in order.

    A value is the same for all spellings of one thing: letters in lower case, digits
    without their layout.  Once a full name is found, its parts count wherever they stand.
    """
    found: list[Mention] = []
    names: dict[str, str] = {}
    for m in _FOUND.finditer(text):
        kind = m.lastgroup if m.lastgroup not in ("last", "after") else {"last": "first", "after": "given"}[m.lastgroup]
        if kind == "given":
            if m["given"] in _GIVEN:
                names.setdefault(m["after"], "family")
                names[m["given"]] = "given"
        elif kind in ("family", "first"):
            for name in filter(None, (m["family"], m["first"], m["last"])):
                names.setdefault(name, "given" if name in _GIVEN and kind == "first" else "family")
        elif kind == "plain":
            if re.match("0[1-9][0-9]{7}", m[0]) or _CALL.search(text[max(0, m.start() - 40) : m.start()]):
                found.append((m.start(), m.end(), "phone", m[0]))
        elif kind == "short":
            if _CALL.search(text[max(0, m.start() - 40) : m.start()]):
                found.append((m.start(), m.end(), "phone", re.sub(r"\D", "", m[0])))
        elif kind in ("number", "phone"):
            found.append((m.start(), m.end(), kind, re.sub(r"[^\d+]", "", m[0])))
        elif kind == "date":
            continue
        else:
            found.append((m.start(), m.end(), kind, m[0].lower() if kind in ("email", "address6") else m[0]))
    if names:
        part = re.compile(r"(?<![\w@.-])(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?![\w@-])")
        taken = [(s, e) for s, e, _, _ in found]
        for m in part.finditer(text):
            if not any(s < m.end() and m.start() < e for s, e in taken):
                found.append((m.start(), m.end(), names[m[0]], m[0] if names[m[0]] == "given" else m[0].lower()))
    return sorted(found)


def _luhn(digits: str) -> int:
    """What the last digit is off from making a valid card number."""
    odd = [int(d) for d in digits[-1::-2]]
    even = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(odd) + sum(even)) % 10


def stand_in(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The value offered in place of another; further attempts give other ones.

    Later attempts are longer, so there is always room for one more value.
    """
    seed = hashlib.blake2b(f"{kind}\0{attempt}\0{value}".encode("utf-8", "surrogatepass"), key=key, digest_size=16).digest()
    draw = np.random.default_rng(int.from_bytes(seed))
    if kind == "given":
        names = sorted(_GIVEN[value], key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
        return names[(names.index(value) + 1) % len(names)]
    if kind == "address6" or (kind == "address" and attempt > LONGER_AFTER):
        # Addresses kept for use in documents.
        return "2001:db8:" + ":".join(f"{n:x}" for n in draw.integers(1, 1 << 16, 6))
    if kind == "address":
        # Class E: addresses that are never given out.
        return f"{draw.integers(240, 255)}." + ".".join(str(n) for n in draw.integers(0, 256, 3))
    if kind == "family":
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        hard, soft = (list(s) for s in SYLLABLES[script])
        ending = next((e for e in ENDINGS if value.endswith(e)), "")
        return "".join(str(draw.choice(hard)) + str(draw.choice(soft)) for _ in range(3 + attempt // 2)) + (str(draw.choice(hard)) if ending else "") + ending

    def other(c: str) -> str:
        if c.isdigit():
            return str(draw.integers(10))
        if c in "abcdefABCDEF" and kind == "secret":
            return str(draw.choice(list("abcdef" if c.islower() else "ABCDEF")))
        if c.isalpha():
            new = str(draw.choice(list("abcdefghijklmnopqrstuvwxyz" if c.isascii() or kind != "email" else "àáâèéêìíòóùúäöüñç")))
            return new.upper() if c.isupper() else new
        return c

    if kind == "email":
        local, _, domain = value.partition("@")
        return "".join(map(other, local + "a" * attempt)) + "@" + "".join(map(other, domain.partition(".")[0])) + ".example"
    kept = 2 if value.startswith("+") else 0
    new = value[:kept] + "".join(map(other, value[kept:] + "0" * max(0, attempt - LONGER_AFTER)))
    if kind == "number" and len(new) > 12 and _luhn(value) == 0:
        last = next(d for d in "0123456789" if _luhn(new[:-1] + d) == 0)
        new = new[:-1] + last
    return new


def rendered(mention: str, kind: str, new: str) -> str:
    """A stand-in in the layout or case of the mention it replaces."""
    if kind in ("number", "phone"):
        digits = iter(c for c in new if c.isdigit())
        return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)
    if kind == "family":
        return new.upper() if mention.isupper() else new.capitalize()
    return new


def _mention_batches(batches):
    for batch in batches:
        rows = []
        batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), SCREEN), False))
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            rows += [(key, kind, value) for kind, value in sorted({m[2:] for m in mentions(text)})]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], ["key", "kind", "value"])


def _offer_batches(batches, key: bytes, attempt: int):
    for batch in batches:
        values = zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist(), strict=True)
        offers = pa.array([stand_in(kind, value, key, attempt) for kind, value in values], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, offers], ["kind", "value", "new"])


def _replace_batches(batches):
    for batch in batches:
        texts, counts = [], []
        for text, known in zip(batch.column("text").to_pylist(), batch.column("known").to_pylist(), strict=True):
            new = {(k["kind"], k["value"]): k["new"] for k in known or []}
            parts, last, count = [], 0, 0
            for start, end, kind, value in mentions(text) if new else []:
                if start >= last:
                    parts += [text[last:start], rendered(text[start:end], kind, new[kind, value])]
                    last, count = end, count + 1
            texts.append("".join(parts) + text[last:] if parts else text)
            counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["row", "text", "replaced"]
        )


def stand_ins(values: DataFrame, key: bytes) -> DataFrame:
    """For distinct rows of kind and value, a stand-in (``new``) that no other row has or is."""
    left, taken, found, attempt = values, values.select("kind", F.col("value").alias("new")), None, 0
    while True:
        offers = left.mapInArrow(lambda b, n=attempt: _offer_batches(b, key, n), "kind string, value string, new string")
        # Given names are only exchanged within their lists, so these offers never collide.
        free = offers.where("kind <> 'given'").join(taken, ["kind", "new"], "left_anti")
        first = free.groupBy("kind", "new").agg(F.min("value").alias("value")).select("kind", "value", "new")
        agreed = stored(first.union(offers.where("kind = 'given'")), "stand_ins")
        found = agreed if found is None else found.union(agreed)
        left = stored(left.join(agreed, ["kind", "value"], "left_anti"), "values")
        if left.isEmpty():
            return found
        taken, attempt = taken.union(agreed.select("kind", "new")), attempt + 1


def replace_personal(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``), the ``text`` without personal data, and how much was ``replaced``.

    The same key gives the same stand-ins in another run; without one, a new key is drawn.
    """
    key = key or secrets.token_bytes(32)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    found = stored(rows.select("key", "row.text").mapInArrow(_mention_batches, "key long, kind string, value string").distinct(), "mentions")
    new = stand_ins(found.select("kind", "value").distinct(), key)
    known = found.join(new, ["kind", "value"]).groupBy("key").agg(F.collect_list(F.struct("kind", "value", "new")).alias("known"))
    if found.count() <= BROADCAST_MENTIONS:
        known = F.broadcast(known)
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("replaced", T.LongType())])
    return rows.join(known, "key", "left").select("row", "row.text", "known").mapInArrow(_replace_batches, schema)


def without_personal(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with personal data replaced in their texts; a column n_chars is counted anew."""
    new = replace_personal(docs, key)
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("replaced") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return new.select(*[c.alias(name) for name, c in columns.items()])


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and how many mentions were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal(docs).select("row.doc_id", "text", "replaced")
