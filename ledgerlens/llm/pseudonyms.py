"""Pseudonyms for personal data that keep their format.

Payment cards, telephone numbers, IPv4 addresses, dates and the names in e-mail addresses are
found and validated; each valid one is replaced by another valid one of the same form. The
replacement is a keyed permutation of all values of that form (a Feistel network over mixed
radices), so a value has the same pseudonym in every document, no two values share one, and
whoever has the key can turn it back. All of it runs in Spark's own functions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import bound

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![0-9])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "phone_abroad": r"\+[2-9](?:[ .()-]{0,2}[0-9]){7,14}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}| [0-9]{6} [0-9]{5}|-[0-9]{6}-[0-9]{5}))(?![0-9])",
    "ipv4": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
    r"|(?<![0-9./])(?:[0-9]{2}\.[0-9]{2}\.|[0-9]{2}/[0-9]{2}/)(?:19|20)[0-9]{2}(?![0-9/]|\.[0-9])",
}
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
#: All 73,049 days from 1900-01-01 to 2099-12-31, as a product of two factors.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)


def permute(values: Column, radices: Column, key: str, kind: str, back: bool = False) -> Column:
    """Keyed permutation of arrays ``values`` with 0 <= values[i] < radices[i].

    Each half is shifted in turn by a digest of the key and the other half. ``back`` undoes it.
    """

    def run(whole: Column) -> Column:
        digits, limits = whole["values"], whole["radices"]
        middle = F.ceil(F.size(digits) / 2).cast("int")
        part = lambda a, right: F.slice(a, middle + 1, F.size(a)) if right else F.slice(a, 1, middle)

        def shifted(half: Column, other: Column, right: bool, i: Column) -> Column:
            def one(v: Column, j: Column) -> Column:
                said = F.concat_ws("|", F.lit(key), F.lit(kind), i, j, F.size(digits), F.array_join(other, ","))
                step = F.conv(F.substring(F.sha2(said, 256), 1, 14), 16, 10).cast("long")
                return F.pmod(v - step if back else v + step, F.get(limits, j + (middle if right else 0)))

            return F.transform(half, one)

        start = F.struct(part(digits, False).alias("left"), part(digits, True).alias("right"))

        def turn(state: Column, i: Column) -> Column:
            left, right = state["left"], state["right"]
            return F.struct(
                F.when(i % 2 == 0, shifted(left, right, False, i)).otherwise(left).alias("left"),
                F.when(i % 2 == 1, shifted(right, left, True, i)).otherwise(right).alias("right"),
            )

        rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.aggregate(rounds, start, turn, lambda state: F.concat(state["left"], state["right"]))

    return bound(F.struct(values.cast("array<bigint>").alias("values"), radices.cast("array<bigint>").alias("radices")), run)


def permute_text(text: Column, key: str, kind: str, back: bool = False) -> Column:
    """Permute the letters a-z and A-Z and the digits of a short text within their kind; all else stays."""
    first = lambda c: F.when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65).when(c.between("0", "9"), 48)
    radix = lambda c: F.when(c.between("0", "9"), 10).when(first(c).isNotNull(), 26).otherwise(1)

    def run(chars: Column) -> Column:
        values = F.transform(chars, lambda c: F.coalesce(F.ascii(c) - first(c), F.lit(0)))
        moved = permute(values, F.transform(chars, radix), key, kind, back)
        return F.array_join(F.zip_with(chars, moved, lambda c, v: F.coalesce(F.char(first(c) + v), c)), "")

    return F.when(F.length(text) > 0, bound(F.split(text, ""), run)).otherwise(text)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a text of digits; ``doubled`` is 1 where the last one counts once, 0 where it counts twice."""
    reversed_digits = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    weighed = F.transform(reversed_digits, lambda d, i: F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _laid_out(digits: Column, layout: Column) -> Column:
    """``layout`` with its digits replaced in turn by ``digits``, as many."""
    start = F.struct(F.lit("").alias("out"), digits.alias("left"))

    def step(done: Column, c: Column) -> Column:
        taken = F.when(c.between("0", "9"), 1).otherwise(0)
        out = F.concat(done["out"], F.when(taken == 1, F.substring(done["left"], 1, 1)).otherwise(c))
        return F.struct(out.alias("out"), F.substring(done["left"], taken + 1, F.length(done["left"])).alias("left"))

    return F.aggregate(F.split(layout, ""), start, step, lambda done: done["out"])


def _card(hit: Column, key: str, back: bool) -> Column:
    """The issuer's first digit stays, the check digit follows from the others; the layout plays no part."""

    def run(digits: Column) -> Column:
        middle = F.substring(digits, F.lit(2), F.length(digits) - 2)
        new = F.concat(F.substring(digits, 1, 1), permute_text(middle, key, "card", back))
        checked = bound(new, lambda n: F.concat(n, F.pmod(-_luhn_sum(n, 0), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _laid_out(checked, hit))

    return bound(_digits(hit), run)


def _ipv4(hit: Column, key: str, back: bool) -> Column:
    octets = F.transform(F.split(hit, r"\."), lambda o: o.cast("int"))
    plain = F.array_join(octets, ".") == hit  # no leading zeros
    valid = plain & F.forall(octets, lambda o: o < 256)
    return F.when(valid, F.array_join(permute(octets, F.transform(octets, lambda _: F.lit(256)), key, "ipv4", back), "."))


def _moved_day(day: Column, key: str, back: bool) -> Column:
    """Permute days counted from the first one."""
    low = _DAYS[1]
    moved = permute(F.array(F.floor(day / low), day % low), F.array(*map(F.lit, _DAYS)), key, "date", back)
    return bound(moved, lambda m: (F.get(m, F.lit(0)) * low + F.get(m, F.lit(1))).cast("int"))


def _date(hit: Column, key: str, back: bool) -> Column:
    """A date has one pseudonym in all layouts but one: month first, where that is the only reading.

    Such a date must stay one, so it moves on until it does; others read day first.
    """
    start = F.lit(_FIRST_DAY).cast("date")
    day = lambda layout: F.datediff(F.try_to_date(hit, layout), start)
    told = lambda n, layout: F.date_format(F.date_add(start, n), layout)

    def on(state: Column, _: Column) -> Column:
        further = bound(_moved_day(state["day"], key, back), lambda n: F.struct(n.alias("day"), (F.dayofmonth(F.date_add(start, n)) > 12).alias("done")))
        return F.when(state["done"], state).otherwise(further)

    # Three in five days are after the 12th, so the walk is over long before its last step.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(99)), F.struct(day("MM/dd/yyyy").alias("day"), F.lit(False).alias("done")), on, lambda s: s["day"])
    plain = [F.when(day(layout).isNotNull(), told(_moved_day(day(layout), key, back), layout)) for layout in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")]
    return F.coalesce(*plain, F.when(day("MM/dd/yyyy").isNotNull(), told(walked, "MM/dd/yyyy")))


def _phone(hit: Column, key: str, back: bool) -> Column:
    """North American numbers. The country code stays; neither it nor the layout plays a part.

    Area codes and exchanges start with 2 to 9, and no area code has a 9 in the middle. Digits
    that keep these rules go on keeping them, and others go on breaking them, so valid numbers
    turn into valid ones and none stays in clear text.
    """
    code = F.when(hit.startswith("+1"), F.lit("+1")).otherwise(F.lit(""))
    number = F.substring(hit, F.length(code) + 1, F.length(hit))
    starts = lambda i: (i == 0) | (i == 3)
    least = lambda d, i: F.when(starts(i) & (d >= 2), 2).when((i == 1) & (d == 9), 9).otherwise(0)
    many = lambda d, i: F.when(starts(i), F.when(d >= 2, 8).otherwise(2)).when(i == 1, F.when(d == 9, 1).otherwise(9)).otherwise(10)

    def run(digits: Column) -> Column:
        moved = permute(F.transform(digits, lambda d, i: d - least(d, i)), F.transform(digits, many), key, "phone", back)
        return F.array_join(F.zip_with(moved, F.transform(digits, least), lambda m, low: m + low), "")

    return F.concat(code, _laid_out(bound(F.split(_digits(number), "").cast("array<int>"), run), number))


def _phone_abroad(hit: Column, key: str, back: bool) -> Column:
    """The first three digits stay, and with them the country; the layout plays no part."""
    return bound(
        _digits(hit), lambda digits: _laid_out(F.concat(F.substring(digits, 1, 3), permute_text(F.substring(digits, 4, 15), key, "phone abroad", back)), hit)
    )


def _email(hit: Column, key: str, back: bool) -> Column:
    """The domain stays."""
    name = F.substring_index(hit, "@", 1)
    return F.concat(permute_text(name, key, "email", back), F.substring(hit, F.length(name) + 1, F.length(hit)))


_MAKERS = {"email": _email, "phone": _phone, "phone_abroad": _phone_abroad, "card": _card, "ipv4": _ipv4, "date": _date}


def pseudonym(hit: Column, key: str, back: bool = False) -> Column:
    """``kind`` and ``value``, the pseudonym of one match of ``ANY``; both null where it is not valid."""

    def one(h: Column) -> Column:
        made = [
            F.when(h.rlike(f"^(?:{pattern})$"), F.struct(F.lit(kind).alias("kind"), _MAKERS[kind](h, key, back).alias("value")))
            for kind, pattern in PATTERNS.items()
        ]
        return functools.reduce(lambda a, b: F.coalesce(a, F.when(b["value"].isNotNull(), b)), made[1:], F.when(made[0]["value"].isNotNull(), made[0]))

    return bound(hit, one)


def pseudonymise(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text", back: bool = False) -> DataFrame:
    """Texts with every valid piece of personal data replaced by its pseudonym under ``key``.

    Returns ``doc_id``, ``text`` and ``kinds``, the kind of each replaced value in order.
    ``back`` turns pseudonyms made with the same key into the values they stand for. Numbers
    that fail their check (Luhn digit, octet range, calendar) stay as they are, and so do telephone
    numbers without a country code in other layouts than North America's, and dates with a
    month's name, one digit for a day or month, or two for the year. A null text
    stays null; repeated rows get equal results; null ids are returned as they are. Spark
    shows the key in query plans, so keep those as safe as the key.
    """
    text = F.col("text")
    hits = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    made = F.transform(hits, lambda h: F.struct(h.alias("old"), pseudonym(h, key, back).alias("new")))
    found = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).select(
        "doc_id", "text", F.when(text.rlike(ANY), made).alias("made")
    )
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(gaps, "made", lambda gap, m: F.concat(gap, F.coalesce(m["new"]["value"], m["old"], F.lit("")))), "")
    kinds = F.filter(F.transform("made", lambda m: m["new"]["kind"]), lambda k: k.isNotNull())
    return found.select(
        "doc_id",
        F.when(F.col("made").isNull(), text).otherwise(joined).alias("text"),
        F.coalesce(kinds, F.array().cast("array<string>")).alias("kinds"),
    )
