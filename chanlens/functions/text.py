"""Text tests and parsers used by attribution and ledger typing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# One or more Unicode decimal digits and nothing else (no trailing newline).
PAID_SEARCH_PATTERN = r"^\p{Nd}+\z"
# An ISO calendar day, exactly.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case A-Z only; other characters are left exactly as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def tag_has(c, word: str) -> Column:
    """True when the text contains ``word``, ASCII case ignored; false when missing."""
    return F.coalesce(ascii_lower(c).contains(word.lower()), F.lit(False))


def code_starts(c, prefix: str) -> Column:
    """True when the (already lower-cased) code starts with ``prefix``; false when missing."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def is_paid_search(c) -> Column:
    """A UTM campaign made only of Unicode decimal digits marks a paid-search sale."""
    return F.coalesce(_col(c).rlike(PAID_SEARCH_PATTERN), F.lit(False))


def code_prefix(c, n: int = 5) -> Column:
    """First ``n`` characters of a code (the whole code when shorter)."""
    return F.substring(_col(c), 1, n)


def phone_suffix(c, n: int = 10) -> Column:
    """Last ``n`` characters of a phone number; shorter values stay whole, null stays null."""
    return F.right(_col(c), F.lit(n))


def is_blank(c) -> Column:
    """Empty or white space only."""
    return F.regexp_replace(_col(c), r"\s", "") == ""


def strip_space(c) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def cost_text(c) -> Column:
    """Cost text with every thousands comma and surrounding white space removed."""
    return strip_space(F.regexp_replace(_col(c), ",", ""))


def is_cost(c) -> Column:
    return F.coalesce(cost_text(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_cost(c, precision: int = 20, scale: int = 2) -> Column:
    """Cost text -> decimal; null when the text is not a plain decimal number."""
    text = cost_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def iso_date(c) -> Column:
    """An exact ``yyyy-mm-dd`` text -> date; anything else (or an impossible day) -> null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def local_time(c) -> Column:
    """Local wall-clock time written in a text timestamp, any UTC offset ignored.

    Accepts ``yyyy-mm-dd``, ``yyyy-mm-dd HH:MM[:SS[.f]]`` and the ISO ``T`` form;
    blank or unreadable text gives null.
    """
    head = F.regexp_extract(
        _col(c), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?", 0
    )
    return F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz")


def text_day(c) -> Column:
    """First ten characters of a text timestamp read as a date."""
    return F.substring(_col(c), 1, 10).try_cast("date")
