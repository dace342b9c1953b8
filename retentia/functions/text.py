"""String cleaning: trimming of every kind of white space, blanks, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000..U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_trim(c: Column | str) -> Column:
    """Strip leading and trailing white space of every kind; NULL stays NULL.

    Spark's trim() strips only the space character, so a tab or no-break space
    would survive; btrim with an explicit character set removes them all.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, with an empty result turned into NULL."""
    return F.nullif(clean_trim(c), F.lit(""))


def label_or_unknown(c: Column | str, unknown: str = "Unknown") -> Column:
    """Trimmed label, 'Unknown' when NULL or empty (segment labels)."""
    return F.coalesce(blank_to_null(c), F.lit(unknown))


def canonical_country(c: Column | str) -> Column:
    """Map the two spellings the cleaning knows; anything else stays as is."""
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(low == F.lit("brazil"), F.lit("Brazil"))
        .when(low == F.lit("united kingdom"), F.lit("United Kingdom"))
        .otherwise(c)
    )
