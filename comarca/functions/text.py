"""Text cleaning as native Column expressions.

Everything here compiles to JVM expressions (``translate``, ``regexp_replace``,
``upper``...) so it stays inside whole-stage code generation. Accent removal
uses a ``translate`` table generated at import time from the Unicode
character database (canonical decomposition, combining marks dropped) rather
than a Python UDF.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known damage of exported sales text: box-drawing and accented letters that
# stand for the vowels and the letter Ñ, as pairs (damaged, intended).
MOJIBAKE_PAIRS = [("┴", "A"), ("╔", "E"), ("═", "I"), ("Ë", "O"), ("┌", "U"), ("Ð", "Ñ")]
# The double quote is removed by the same repair.
MOJIBAKE_REMOVED = '"'

# Unicode-aware whitespace class (covers no-break and other wide spaces).
WS_RUN = r"(?U)\s+"
# Control characters below 32 other than tab, line feed and carriage return.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate`` that strip accents.

    Built by rule over the Basic Multilingual Plane: a character whose
    canonical decomposition is one base character plus combining marks maps
    to that base character; a combining mark on its own is deleted (it sits
    past the end of the ``to`` string). Characters without a decomposition
    stay as they are.
    """
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            deleted.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            mapped_from.append(ch)
            mapped_to.append(base)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def strip_accents(c: Column | str) -> Column:
    """Remove accents by canonical decomposition (``Ñ`` -> ``N``, ``é`` -> ``e``)."""
    src, dst = accent_table()
    return F.translate(_col(c), src, dst)


def repair_mojibake(c: Column | str) -> Column:
    """Replace the known damaged characters and drop double quotes."""
    src = "".join(a for a, _ in MOJIBAKE_PAIRS) + MOJIBAKE_REMOVED
    dst = "".join(b for _, b in MOJIBAKE_PAIRS)
    return F.translate(_col(c), src, dst)


def sales_text(c: Column | str) -> Column:
    """Text cleaning of the sales loader: mojibake repaired, ``"`` removed, ``'`` -> blank."""
    src = "".join(a for a, _ in MOJIBAKE_PAIRS) + "'" + MOJIBAKE_REMOVED
    dst = "".join(b for _, b in MOJIBAKE_PAIRS) + " "
    return F.translate(_col(c), src, dst)


def collapse_spaces(c: Column | str) -> Column:
    """Runs of whitespace become one blank, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def clean_name(c: Column | str) -> Column:
    """ERP loader name cleaning: single-spaced, upper case, no quotes, no accents.

    Line breaks and both quote characters are removed before spaces are
    collapsed, so the result never has leading, trailing or double blanks and
    cleaning is idempotent.
    """
    c = _col(c)
    no_breaks = F.regexp_replace(c, r"[\r\n]", "")
    no_quotes = F.translate(no_breaks, "'\"", "")
    return F.upper(collapse_spaces(strip_accents(no_quotes)))


def excel_safe(c: Column | str) -> Column:
    """Spreadsheet-safe text: null -> '', no control characters, no accents, single blanks."""
    c = F.coalesce(_col(c), F.lit(""))
    return collapse_spaces(strip_accents(F.regexp_replace(c, CONTROL_CHARS, "")))


def apply_replacements(c: Column | str, pairs: list[tuple[str, str]]) -> Column:
    """Apply (bad, good) replacements in order; each pair replaces every occurrence.

    The pairs are one constant that the expression walks through, so their number does not matter to the plan.
    """
    table = json.dumps([{"bad": bad, "good": good} for bad, good in pairs])
    each = F.from_json(F.lit(table), "array<struct<bad string, good string>>")
    return F.aggregate(each, _col(c), lambda text, pair: F.replace(text, pair["bad"], pair["good"]))


def order_replacements(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Longest damaged text first, ties by the damaged text, so longer sequences win."""
    return sorted(pairs, key=lambda p: (-len(p[0]), p[0]))


def collect_char_fixes(char_fixes: DataFrame) -> list[tuple[str, str]]:
    """Read the replacement table, which people maintain by hand, into ordered pairs."""
    rows = (
        char_fixes.where(F.col("bad_text").isNotNull() & (F.col("bad_text") != ""))
        .select("bad_text", F.coalesce("good_text", F.lit("")).alias("good_text"))
        .collect()
    )
    return order_replacements([(r.bad_text, r.good_text) for r in rows])


def split_first_dash(c: Column | str) -> tuple[Column, Column]:
    """Split trimmed text at the first ``-``: (code, rest), both trimmed; rest '' without a dash."""
    t = F.trim(F.coalesce(_col(c), F.lit("")))
    pos = F.instr(t, "-")
    code = F.trim(F.when(pos > 0, F.substring_index(t, "-", 1)).otherwise(t))
    rest = F.when(pos > 0, F.trim(t.substr(pos + 1, F.length(t)))).otherwise(F.lit(""))
    return code, rest


def split_contact(rest: Column) -> tuple[Column, Column]:
    """(name, contact) of an advisor cell rest: trailing digits are the contact number."""
    digits = F.regexp_extract(rest, r"(\d+)$", 1)
    contact = F.when(digits != "", digits)
    name = F.trim(F.regexp_replace(rest, r"\s*\d+$", ""))
    return name, contact
