"""Pseudonyms for personal data that keep its format and link equal values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for, in this order where two could begin at one place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "date": r"(?<![\d-])(?:1[789]|20)\d\d-\d\d-\d\d(?![\d-])",
    "address": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)",
    "phone": r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?|\(\d{3}\))[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])",
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|[0-9A-Fa-f]{32,64}|(?<=password=)[!-~]{6,64})(?!\w)",
}
#: Every match of any pattern holds one of these or follows it; most texts need no closer look.
HINT = r"@|\d\d\d|\d\.\d|AKIA|password=|[0-9A-Fa-f]{32}"
#: A cycle of the calendar, 1700-01-01 to 2099-12-31, has 189 x 773 days.
FIRST_DAY, DAYS = "1700-01-01", (189, 773)


def _permuted(values: Column, bases: Column, key: str, kind: str) -> Column:
    """A keyed permutation of numbers, each below its base.

    A Feistel network: the halves take turns at being shifted, place by place,
    by a keyed hash of the other half. Each shift can be undone, so different
    values never get one pseudonym.
    """
    middle = F.floor(F.size(values) / 2).cast("int")

    def half(numbers: Column, second: bool) -> Column:
        return F.slice(numbers, middle + 1, F.size(numbers)) if second else F.slice(numbers, F.lit(1), middle)

    def shifted(own: Column, limits: Column, other: Column, turn: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), turn, F.array_join(other.cast("array<string>"), ","))
        return F.transform(
            F.arrays_zip(own.alias("a"), limits.alias("b")),
            lambda pair, at: F.pmod(
                pair["a"] + F.conv(F.substr(F.sha2(F.concat_ws("|", seed, at), 256), F.lit(1), F.lit(12)), 16, 10).cast("long"),
                pair["b"],
            ),
        )

    def turn(state: Column, number: Column) -> Column:
        first = F.when(number % 2 == 0, shifted(state["a"], half(bases, False), state["b"], number)).otherwise(state["a"])
        second = F.when(number % 2 == 1, shifted(state["b"], half(bases, True), state["a"], number)).otherwise(state["b"])
        return F.struct(first.alias("a"), second.alias("b"))

    start = F.struct(half(values, False).alias("a"), half(values, True).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda state: F.concat(state["a"], state["b"]))


def _respelled(text: Column, classes: list[tuple[str, str]], key: str, kind: str) -> Column:
    """``text`` with its characters permuted, each within its class of consecutive characters; others stay."""
    characters = F.split(text, "")

    def by_class(character: Column, value, otherwise: Column) -> Column:
        for first, last in reversed(classes):
            otherwise = F.when(character.between(first, last), value(first, last)).otherwise(otherwise)
        return otherwise

    values = F.transform(characters, lambda c: by_class(c, lambda a, _: F.ascii(c) - ord(a), F.lit(0)).cast("long"))
    bases = F.transform(characters, lambda c: by_class(c, lambda a, b: F.lit(ord(b) - ord(a) + 1), F.lit(1)).cast("long"))
    return F.array_join(
        F.zip_with(
            characters,
            _permuted(values, bases, key, kind),
            lambda c, new: by_class(c, lambda a, _: F.chr(new + ord(a)), c),
        ),
        "",
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _in_format(digits: Column, text: Column) -> Column:
    """``digits`` at the places that digits have in ``text``, so that one number is one, however it is written."""

    def put(done: Column, character: Column) -> Column:
        free = character.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(free, F.substr(done["left"], F.lit(1), F.lit(1))).otherwise(character)).alias("text"),
            F.when(free, F.substr(done["left"], F.lit(2))).otherwise(done["left"]).alias("left"),
        )

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("text"), digits.alias("left")), put, lambda done: done["text"])


def _number(text: Column, key: str, kind: str) -> Column:
    return _in_format(_respelled(_digits(text), [("0", "9")], key, kind), text)


def _checksum(digits: Column) -> Column:
    """The sum of a card number's digits, every second from the right doubled and its digits added up."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(text: Column, key: str) -> Column:
    """A card number whose last digit is right again; a number without a valid one is none and stays."""
    digits = _digits(text)
    new = _respelled(F.substr(digits, F.lit(1), F.length(digits) - 1), [("0", "9")], key, "card")
    last = F.pmod(-_checksum(F.concat(new, F.lit("0"))), F.lit(10))
    return F.when(_checksum(digits) % 10 == 0, _in_format(F.concat(new, last), text)).otherwise(text)


def _address(text: Column, key: str) -> Column:
    parts = F.split(text, r"\.").cast("array<long>")
    new = F.array_join(_permuted(parts, F.lit([256] * 4).cast("array<long>"), key, "address").cast("array<string>"), ".")
    return F.when(F.array_max(parts) < 256, new).otherwise(text)


def _date(text: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    high, low = DAYS
    parts = F.array(F.floor(day / low).cast("long"), day % low)
    new = _permuted(parts, F.lit([high, low]).cast("array<long>"), key, "date")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, F.lit(0)) * low + F.get(new, F.lit(1))).cast("int"))
    return F.when(day.isNull(), text).otherwise(F.date_format(moved, "yyyy-MM-dd"))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one value that a pattern has found."""
    is_a = lambda kind: text.rlike(f"^(?:{PATTERNS[kind]})$")
    letters = [("0", "9"), ("a", "z"), ("A", "Z")]
    name = _respelled(F.substring_index(text, "@", 1), letters, key, "email")
    country = F.regexp_extract(text, r"^(\+1)?", 0)
    return (
        F.when(is_a("email"), F.concat(name, F.lit("@"), F.substring_index(text, "@", -1)))
        .when(is_a("date"), _date(text, key))
        .when(is_a("address"), _address(text, key))
        .when(is_a("phone"), F.concat(country, _number(F.substr(text, F.length(country) + 1), key, "phone")))
        .when(is_a("identity"), _number(text, key, "identity"))
        .when(is_a("card"), _card(text, key))
        .when(text.rlike("^[0-9A-Fa-f]+$"), _respelled(text, [("0", "9"), ("a", "f"), ("A", "F")], key, "secret"))
        .otherwise(_respelled(text, letters, key, "secret"))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal numbers, dates, addresses and secrets in ``text`` by pseudonyms of the same format.

    Values are validated: dates and network addresses must exist, card numbers
    must have a right check digit, and so have their pseudonyms. A value gets
    the same pseudonym wherever it stands, under one secret ``key``, numbers also
    if they are written with other blanks or dashes; without the key it cannot be
    traced back. The domain of an e-mail address stays as it is. Adds ``replaced``, the number of values found
    (any such column is replaced).

    Null texts stay null and empty ones empty, with 0 found. Documents are
    treated one by one, so repeated rows stay equal and nothing is shuffled. An
    empty table stays empty.
    """
    pattern = "|".join(PATTERNS.values())
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern)
    text = F.array_join(
        F.zip_with(between, F.transform(found, lambda value: pseudonym(value, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))),
        "",
    )
    near = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    return docs.withColumns(
        {"text": F.when(near, text).otherwise(F.col("text")), "replaced": F.when(near, F.size(found)).otherwise(0)}
    )
