"""Trimming and normalising text columns with built-in, code-generated expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.contract import BOROUGHS

# Every character with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITE_SPACE_CHARS = list(WHITE_SPACE)


def trim_white_space(c: Column | str) -> Column:
    """Strip White_Space characters from both ends; inner text and case are kept.

    Most values have nothing to strip, so the first and last characters are checked first
    (two set lookups) and only values that need it are trimmed, which copies the text."""
    c = _col(c)
    edge = F.substring(c, 1, 1).isin(*_WHITE_SPACE_CHARS) | F.substring(c, -1, 1).isin(*_WHITE_SPACE_CHARS)
    return F.when(edge, F.btrim(c, F.lit(WHITE_SPACE))).otherwise(c)


def trim_text(c: Column | str, null_as_empty: bool = False) -> Column:
    """Trimmed text. NULL and '' stay NULL (or become '' when `null_as_empty`);
    text made only of white space becomes ''."""
    c = _col(c)
    trimmed = trim_white_space(c)
    if null_as_empty:
        return F.coalesce(trimmed, F.lit(""))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(trimmed)


def normalize_category(c: Column | str) -> Column:
    """Trimmed and upper-cased text: NULL or '' gives NULL, white space only gives ''."""
    return F.upper(trim_text(c))


def normalize_or_null(c: Column | str, allowed: tuple[str, ...] = BOROUGHS) -> Column:
    """The normalised value when it is in `allowed`, else NULL."""
    n = normalize_category(c)
    return F.when(n.isin(*allowed), n)
