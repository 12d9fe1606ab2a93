"""Pseudonyms keep their format, are one to one, and turn back with the key. All personal data is made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

from pyspark.sql import functions as F
from tests.llm.corpus import ODD_TEXTS, documents

from ledgerlens.llm.pseudonyms import permute, permute_text, pseudonymise

KEY = "a key made up for the test"


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


CARD = "4111 1111 1111 1111"
TEXTS = [
    (50, f"é Call +1 (017) 555-7713 or jo.doe42@mail.example.com, card {CARD}, from 203.0.113.7 on 2024-02-29."),
    (51, "again 203.0.113.7 and 4111111111111111"),
    (52, "not valid: 4111111111111112, 2023-02-29, 999.0.0.1, 1.2.3.4.5, 01.2.3.4, 12345"),
    (53, "a@b.c 0000000000000 1900-01-01 2099-12-31"),
]


def test_valid_values_change_within_their_format(spark):
    done = pseudonymise(documents(spark, TEXTS + ODD_TEXTS), KEY)
    got = {r.doc_id: r for r in done.collect()}
    pattern = r"é Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or ([a-z]{2}\.[a-z]{3}\d\d)@mail\.example\.com, card (4\d{3}(?: \d{4}){3}), from ([\d.]+) on ([\d-]+)\."
    parts = re.fullmatch(pattern, got[50].text)
    assert parts and got[50].kinds == ["phone", "email", "card", "ipv4", "date"]
    assert parts[4] != "jo.doe42" and parts[5] != CARD and parts[6] != "203.0.113.7" and (parts[2], parts[3]) != ("555", "7713")
    assert luhn(parts[5].replace(" ", "")) and all(int(o) < 256 for o in parts[6].split("."))
    assert 1900 <= dt.date.fromisoformat(parts[7]).year <= 2099
    # The same address has the same pseudonym in another document.
    assert got[51].text.startswith(f"again {parts[6]} and 4")
    assert got[52].text == TEXTS[2][1] and got[52].kinds == []
    for doc_id, text in ODD_TEXTS:
        assert got[doc_id].text == text and got[doc_id].kinds == []
    back = {r.doc_id: r.text for r in pseudonymise(done, KEY, back=True).collect()}
    assert back == dict(TEXTS + ODD_TEXTS)


def test_layouts_of_one_value_share_a_pseudonym(spark):
    cards = [CARD, "4111-1111-1111-1111", "4111111111111111"]
    phones = ["212-555-0123", "+1 212-555-0123", "(212) 555-0123", "+1.212.555.0123"]
    done = pseudonymise(documents(spark, list(enumerate(cards + phones))), KEY)
    got = {r.doc_id: r.text for r in done.collect()}
    digits = [re.sub("[^0-9]", "", got[i]) for i in range(len(got))]
    assert len(set(digits[:3])) == 1 and digits[0] != "4111111111111111"
    assert len({d[-10:] for d in digits[3:]}) == 1 and digits[3] != "2125550123"
    assert [re.sub("[0-9]", "0", got[i]) for i in range(len(got))] == [re.sub("[0-9]", "0", v) for v in cards + phones]
    assert {r.doc_id: r.text for r in pseudonymise(done, KEY, back=True).collect()} == dict(enumerate(cards + phones))


def slow_permute(values: list[int], radices: list[int], kind: str) -> list[int]:
    """The permutation of whole numbers, restated."""
    middle = -(-len(values) // 2)
    halves = [values[:middle], values[middle:]]
    for turn in range(8):
        side = turn % 2
        other = ",".join(map(str, halves[1 - side]))
        limits = radices[middle:] if side else radices[:middle]
        steps = [hashlib.sha256(f"{KEY}|{kind}|{turn}|{j}|{len(values)}|{other}".encode()).hexdigest()[:14] for j in range(len(limits))]
        halves[side] = [(v + int(step, 16)) % n for v, step, n in zip(halves[side], steps, limits)]
    return halves[0] + halves[1]


def slow_date(day: dt.date) -> dt.date:
    n = (day - dt.date(1900, 1, 1)).days
    high, low = slow_permute([n // 4297, n % 4297], [17, 4297], "date")
    return dt.date(1900, 1, 1) + dt.timedelta(days=high * 4297 + low)


def test_every_date_stays_in_range_and_turns_back(spark):
    days = [dt.date(1900, 1, 1) + dt.timedelta(days=n) for n in range(73_049)]
    assert days[-1] == dt.date(2099, 12, 31)
    docs = spark.createDataFrame([(n, str(day)) for n, day in enumerate(days)], "doc_id long, text string").repartition(4)
    done = pseudonymise(docs, KEY)
    got = [r.text for r in done.orderBy("doc_id").collect()]
    assert got == [str(slow_date(day)) for day in days] and len(set(got)) == len(days)
    assert [r.text for r in pseudonymise(done, KEY, back=True).orderBy("doc_id").collect()] == [str(day) for day in days]


def test_written_forms(spark):
    """Each form is found, keeps its layout and turns back; equal dates stay equal across layouts."""
    forms = ["1985-03-12", "12.03.1985", "12/03/1985", "03/25/1985", "212 555 0123", "+49 30 1234567", "+49 (0) 301-234567", "3782 822463 10005", "3782-822463-10005"]
    plain = ["32.03.1985", "13/13/1985", "1.2.3", "3782 822463 10006", "+12", "25/12/85"]
    docs = documents(spark, [(i, f"on {t}.") for i, t in enumerate(forms + plain)])
    done = pseudonymise(docs, KEY)
    got = [r.text[3:-1] for r in done.orderBy("doc_id").collect()]
    assert got[len(forms) :] == plain
    assert all(a != b and re.sub("[0-9]", "0", a) == re.sub("[0-9]", "0", b) for a, b in zip(got, forms))
    new = slow_date(dt.date(1985, 3, 12))
    assert got[:3] == [new.strftime(f) for f in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y")] and int(got[3][3:5]) > 12
    assert got[5][:6] == "+49 30"[:5] + got[5][5] and luhn(re.sub("[^0-9]", "", got[7]))
    assert [r.text for r in pseudonymise(done, KEY, back=True).orderBy("doc_id").collect()] == [f"on {t}." for t in forms + plain]


def test_valid_telephone_numbers_stay_valid(spark):
    rng = random.Random(5)
    numbers = [f"{rng.randrange(2, 10)}{rng.randrange(9)}{rng.randrange(10)}-{rng.randrange(200, 1000)}-{rng.randrange(10_000):04d}" for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(numbers)), "doc_id long, text string")
    done = pseudonymise(docs, KEY)
    got = [r.text for r in done.orderBy("doc_id").collect()]
    assert all(re.fullmatch(r"[2-9][0-8]\d-[2-9]\d\d-\d{4}", n) for n in got) and len(set(got)) == len(set(numbers))
    digits = [int(c) for c in numbers[0] if c != "-"]
    least, many = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0], [8, 9, 10, 8, 10, 10, 10, 10, 10, 10]
    moved = slow_permute([d - a for d, a in zip(digits, least)], many, "phone")
    assert got[0].replace("-", "") == "".join(str(m + a) for m, a in zip(moved, least))


def test_permutations_are_one_to_one(spark):
    pairs = [(i, j) for i in range(7) for j in range(11)]
    df = spark.createDataFrame([(list(p),) for p in pairs], "v array<bigint>")
    moved = df.select("v", permute(F.col("v"), F.array(F.lit(7), F.lit(11)), KEY, "x").alias("m"))
    rows = moved.select("v", "m", permute(F.col("m"), F.array(F.lit(7), F.lit(11)), KEY, "x", back=True).alias("b")).collect()
    assert sorted(tuple(r.m) for r in rows) == pairs and all(r.b == r.v for r in rows)
    assert sum(r.m == r.v for r in rows) < 10
    texts = spark.createDataFrame([(f"{i:03d}",) for i in range(1000)], "t string").select(permute_text(F.col("t"), KEY, "x"))
    assert sorted(r[0] for r in texts.collect()) == [f"{i:03d}" for i in range(1000)]


def test_other_keys_give_other_pseudonyms(spark):
    docs = documents(spark, TEXTS[:1])
    assert pseudonymise(docs, "one").first().text != pseudonymise(docs, "two").first().text


def test_empty_table(spark):
    assert pseudonymise(documents(spark, []), KEY).count() == 0
