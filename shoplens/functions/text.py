"""Text cleaning for city and state names.

Spark's ``initcap`` only starts a word after a space and ``trim`` only removes
spaces, so both are rebuilt here from ``split``/``transform`` and ``btrim``; the
work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.config import WHITESPACE

# Zero-width split point after every character that is not a cased letter
# (general categories Lu, Ll, Lt). Each piece then holds at most one run of
# cased letters at its start.
_WORD_START = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Title-case: a cased letter is title case at the start of the value or after an
    uncased character (digit, apostrophe, hyphen, space, combining mark...), lower
    case otherwise. No Unicode normalisation is applied."""
    pieces = F.split(_col(c), _WORD_START)
    return F.array_join(
        F.transform(
            pieces,
            lambda w: F.concat(F.initcap(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ),
        "",
    )


def upper_case(c: Column | str) -> Column:
    """Full Unicode upper case."""
    return F.upper(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) from both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-null text that is empty or only white space."""
    col = _col(c)
    return col.isNotNull() & (F.length(strip_whitespace(col)) == 0)


def clean_city(c: Column | str) -> Column:
    """City as the dimension shows it: title-cased, then outer white space removed."""
    return strip_whitespace(title_case(c))


def clean_state(c: Column | str) -> Column:
    """State as the dimension shows it: upper-cased, then outer white space removed."""
    return strip_whitespace(upper_case(c))
