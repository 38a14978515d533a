"""Code and null-token normalisation as native Column expressions.

Exported sheets carry codes as spreadsheet cells: ``123.0`` when the cell was
numeric, surrounding blanks, lower case. Every join between sources goes
through :func:`norm_code` so that ``' 123 '``, ``'123.0'`` and ``'123'`` meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheet exports use for "no value" (compared exactly).
NULL_TOKENS = ["", "nan", "N/A", "n/a", "NULL", "null", "-", "#N/A"]

# Code values that mean "no code" (compared after trimming, any case).
NULL_CODE_WORDS = ["NAN", "NONE", "NULL", "N/A", "#N/A"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_text(c: Column | str) -> Column:
    """Trim, drop one trailing ``.0`` and upper-case; null stays null."""
    return F.upper(F.regexp_replace(F.trim(_col(c)), r"\.0$", ""))


def norm_code(c: Column | str) -> Column:
    """:func:`code_text`, with a blank result turned into null."""
    t = code_text(c)
    return F.when(t != "", t)


def norm_code_strict(c: Column | str) -> Column:
    """:func:`norm_code` that also maps the words nan/none/null/n/a/#n/a to null."""
    t = code_text(c)
    return F.when((t != "") & ~t.isin(*NULL_CODE_WORDS), t)


def norm_code_or_empty(c: Column | str) -> Column:
    """:func:`code_text` with null turned into the empty string (key form of the routed tables)."""
    return F.coalesce(code_text(c), F.lit(""))


def null_token(c: Column | str) -> Column:
    """Null for the exact spreadsheet null tokens, else the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def doc_type(c: Column | str = "doc_type") -> Column:
    """Document type trimmed (`0` invoice, `1` return)."""
    return F.trim(_col(c))
