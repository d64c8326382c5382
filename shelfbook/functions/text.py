"""Text helpers as Spark column expressions.

Form and sheet values arrive with stray white space, including tabs and the
ideographic space U+3000 that ``trim`` does not remove, so trimming uses an
explicit Unicode white-space class.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: ASCII controls \t-\r,
# \x1c-\x1f, space, NEL, NBSP, Ogham space, the U+2000-U+200A spaces, line and
# paragraph separators, narrow NBSP, medium math space and U+3000.  The class
# is written so that both Java regex and RE2 read it the same way.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def utrim(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def clean_text(col: Column | str) -> Column:
    """Trimmed text with null read as '' (how a blank form field arrives)."""
    return F.coalesce(utrim(col), F.lit(""))


def fold_ascii(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as is."""
    return F.translate(col, UPPER_ASCII, LOWER_ASCII)


def like_pattern(keyword: str) -> str:
    """Turn a search keyword into a LIKE pattern for ``contains``.

    ``%`` and ``_`` inside the keyword keep their wildcard meaning; a backslash
    is doubled so that it matches itself.  ASCII letters are folded to lower
    case, matching :func:`fold_ascii` on the searched side.
    """
    folded = keyword.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))
    return "%" + folded.replace("\\", "\\\\") + "%"


def keyword_filter(columns: list[Column | str], keyword: str | None) -> Column | None:
    """OR of a LIKE-contains test over ``columns``; None for a blank keyword.

    Null columns never match, as in SQL.
    """
    if keyword is None or keyword.strip() == "":
        return None
    pattern = like_pattern(keyword.strip())
    tests = [F.coalesce(fold_ascii(F.col(c) if isinstance(c, str) else c).like(pattern),
                        F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def apply_filters(df, *conditions: Column | None):
    """Filter ``df`` by every condition that is not None (blank filters are skipped)."""
    for cond in conditions:
        if cond is not None:
            df = df.filter(cond)
    return df
