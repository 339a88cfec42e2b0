"""Lenient parsing of the feed's text fields into typed columns.

The feed sends every field as text and the text is dirty: times with or
without a zone, numbers with trailing zeros, ``n/a``, ``NaN`` or a currency
sign.  These expressions turn such text into typed values, giving NULL for
anything that does not parse, so a bad field never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: the characters Python's str.strip() removes
# (tab, newline, vertical tab, form feed, carriage return, file/group/record/
# unit separators, space, next line, no-break space, Ogham space mark, en quad
# through hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space).  Spark's trim removes spaces only.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# What is left of a plain decimal number once its digits are removed.
_DECIMAL_RESIDUES = ("", ".", "-", "+", "-.", "+.")
# An ISO-8601 date with an optional time, fraction and zone (Z or +hh:mm).
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
# A directory day name.
DAY_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_number_trimmed(text: Column) -> Column:
    """Already-trimmed text as a double when it is a plain decimal number, else NULL.

    Equivalent to matching ``PLAIN_DECIMAL``, but cheaper: the text must cast
    to a double and consist of digits plus at most a leading sign and a
    point, which rules out NaN, infinities, exponents and suffixes like ``1d``.
    """
    value = text.try_cast("double")
    residue = F.translate(text, "0123456789", "")
    plain = residue.isin(*_DECIMAL_RESIDUES) & (F.length(residue) < F.length(text))
    return F.when(plain, value)


def plain_number(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    return parse_number_trimmed(strip(c))


def iso_timestamp(c: Column | str) -> Column:
    """Parse ISO-8601 text as a UTC timestamp; naive text is taken as UTC.

    Offsets are converted to UTC.  Text of another shape, or an impossible
    date, gives NULL.  The session time zone must be UTC (see ``session.prepare``).
    """
    return parse_iso_trimmed(strip(c))


def parse_iso_trimmed(text: Column) -> Column:
    """Already-trimmed ISO-8601 text as a UTC timestamp, else NULL (see ``iso_timestamp``)."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def is_valid_day(c: Column | str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd; never NULL."""
    c = _col(c)
    return F.coalesce(
        c.rlike(DAY_NAME) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL (NaN means missing here)."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_text(c: Column | str, max_len: int | None = None) -> Column:
    """Trim, turn empty text into NULL, then cut to ``max_len`` characters; case is kept."""
    text = F.nullif(strip(c), F.lit(""))
    if max_len is not None:
        text = F.substring(text, 1, max_len)
    return text


def area_label(c: Column | str) -> Column:
    """A community area as trimmed text; an integral number loses a trailing ``.0``.

    Empty text stays empty and nothing is truncated.
    """
    text = strip(_col(c).cast("string"))
    return F.regexp_replace(text, r"^([+-]?[0-9]+)\.0+$", "$1")


_TRUE_WORDS = ("true", "1", "t", "yes", "y")
_FALSE_WORDS = ("false", "0", "f", "no", "n")


def to_boolean(c: Column | str, data_type: str) -> Column:
    """Lenient boolean by source type.

    Booleans pass through.  Numbers truncate towards zero first, so 0.5 is
    false and 2 is true.  Text accepts true/1/t/yes/y and false/0/f/no/n,
    trimmed and in any case; other text is NULL.
    """
    c = _col(c)
    if data_type == "boolean":
        return c
    if data_type in ("tinyint", "smallint", "int", "bigint", "float", "double") or data_type.startswith(
        "decimal"
    ):
        return F.when(c.isNull() | F.isnan(c.cast("double")), F.lit(None).cast("boolean")).otherwise(
            F.abs(c.cast("double")) >= 1
        )
    word = F.lower(strip(c.cast("string")))
    return F.when(word.isin(*_TRUE_WORDS), F.lit(True)).when(word.isin(*_FALSE_WORDS), F.lit(False))
