"""Text columns: Unicode strip, missing-value tokens and the match key.

The match key is how work posts are compared between reports and the
mapping sheet: strip, Unicode NFKD, drop every non-ASCII code point,
collapse whitespace runs, uppercase.  It is built from native Spark
expressions (``translate``, ``regexp_replace``, ``transform``) so it runs
inside the JVM on every executor; no Python UDF is involved.

NFKD followed by dropping non-ASCII works one code point at a time, so a
fold table computed once from ``unicodedata`` is exact: a code point maps
to the ASCII part of its own decomposition.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.config import MISSING_TOKENS

# Characters Python's str.strip() and str.split() treat as whitespace that
# Java's Unicode \s does not: the information separators U+001C..U+001F.
_WS_CLASS = "[\\s\\x1c-\\x1f]"
# The same characters one by one.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
              "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WS_RUN = f"(?U){_WS_CLASS}+"
_ASCII_WS_RUN = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]+"


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, list[str], list[str]]:
    """Return the NFKD-to-ASCII fold of every non-ASCII code point.

    ``(single_src, single_dst, multi_src, multi_dst)``: code points whose
    fold is one ASCII character, as two aligned strings for ``translate``,
    and code points whose fold has several, as two aligned lists.  Code
    points whose fold is empty are in neither; they are deleted later.
    """
    single_src, single_dst, multi_src, multi_dst = [], [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch)
        if folded == ch:
            continue
        ascii_part = "".join(c for c in folded if ord(c) < 0x80)
        if len(ascii_part) == 1:
            single_src.append(ch)
            single_dst.append(ascii_part)
        elif len(ascii_part) > 1:
            multi_src.append(ch)
            multi_dst.append(ascii_part)
    return "".join(single_src), "".join(single_dst), multi_src, multi_dst


def _array_literal(items: list[str]) -> Column:
    """An array of strings as one literal joined on U+0001 and split again.

    Catalyst folds the split of a literal into an array literal, and the
    expression is built with one call instead of one per element.
    """
    return F.split(F.lit("\x01".join(items)), "\x01")


def ustrip(col: Column) -> Column:
    """Strip Unicode whitespace at both ends, as Python's ``str.strip``.

    Only values that begin or end outside printable ASCII are trimmed; most
    cells do not.
    """
    plain = F.substring(col, 1, 1).between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(plain, col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def null_tokens(cells: Column) -> Column:
    """Turn cells equal to a missing-value token into NULL."""
    return F.transform(cells, lambda c: F.when(~c.isin(*MISSING_TOKENS), c))


def ascii_fold(col: Column) -> Column:
    """NFKD followed by deleting every non-ASCII code point."""
    single_src, single_dst, multi_src, multi_dst = fold_tables()
    src = _array_literal(multi_src)
    dst = _array_literal(multi_dst)
    expanded = F.array_join(
        F.transform(
            F.split(col, ""),
            lambda c: F.coalesce(F.get(dst, F.array_position(src, c) - 1), c),
        ),
        "",
    )
    # A row holds a character that folds to several letters exactly when
    # deleting those characters (a hashed translate) shortens it.
    has_multi = F.char_length(F.translate(col, "".join(multi_src), "")) != F.char_length(col)
    with_multi = F.when(has_multi, expanded).otherwise(col)
    singles = F.translate(with_multi, single_src, single_dst)
    return F.regexp_replace(singles, "[^\\x00-\\x7F]", "")


def match_key(col: Column) -> Column:
    """Match key of a text cell; NULL gives ''.

    Order: strip, NFKD, delete non-ASCII, collapse whitespace, uppercase.
    There is no second strip, so a deleted leading dash leaves a space.
    """
    stripped = ustrip(col)
    ascii_only = F.when(stripped.rlike("[^\\x00-\\x7F]"), ascii_fold(stripped)).otherwise(stripped)
    # Only ASCII is left, so the ASCII whitespace class is enough here.
    collapsed = F.regexp_replace(ascii_only, _ASCII_WS_RUN, " ")
    return F.coalesce(F.upper(collapsed), F.lit(""))


def collapse_ws(col: Column) -> Column:
    """Replace each run of Unicode whitespace by one space."""
    return F.regexp_replace(col, _WS_RUN, " ")
