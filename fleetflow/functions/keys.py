"""The trip business key: SHA-256 over seven canonicalised fields.

A trip's identity is its start, end, taxi, pickup and dropoff areas, miles and
fare.  Each part is written as canonical text and the parts are joined with
``||``:

* a time: UTC, cut to whole seconds, as ``2024-01-06T23:45:00Z``;
* miles, fare, and areas that are numbers: the shortest text with at most 15
  significant digits (``10.0`` gives ``10``, ``2.50`` gives ``2.5``);
* other text: trimmed and lower-cased; ``none``, ``nan`` and ``nat`` count as
  missing;
* a missing or unparseable value: empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetflow.functions.parsing import _col, strip

KEY_SEPARATOR = "||"
# Text values that mean "missing" in a key part.
MISSING_WORDS = ("none", "nan", "nat")


def time_part(ts: Column | str) -> Column:
    """Canonical text of a timestamp key part (session time zone UTC).

    ``yyyy-MM-dd'T'HH:mm:ss'Z'`` with the fraction dropped, built from the
    plain timestamp text, which is cheaper than a pattern formatter.
    """
    text = F.date_trunc("second", _col(ts)).cast("string")
    return F.coalesce(F.concat(F.translate(text, " ", "T"), F.lit("Z")), F.lit(""))


def _g15(x: Column) -> Column:
    """``%.15g`` with trailing zeros and a trailing point removed (the general path)."""
    g = F.format_string("%.15g", x)
    g = F.regexp_replace(g, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(g, r"\.(e|$)", "$1")


def number_part(x: Column | str) -> Column:
    """Canonical text of a number: the shortest form with at most 15 significant digits.

    Fast path: Java's plain text of the double (``2.5``, ``10.0``) when it has
    no exponent and at most 15 digits; it round-trips, so it is the value
    rounded to 15 digits, and only a trailing ``.0`` has to go.  Other values
    take ``%.15g`` with zeros stripped.
    """
    x = _col(x)
    plain = x.cast("string")
    digits = F.length(plain) - F.when(x < 0, F.lit(1)).otherwise(F.lit(0))
    short = ~plain.contains("E") & (digits <= 16)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(""))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(short & plain.endswith(".0"), F.substring_index(plain, ".", 1))
        .when(short, plain)
        .otherwise(_g15(x))
    )


def text_part(c: Column | str, trimmed: bool = False) -> Column:
    """Canonical text of a text key part: trimmed, lower-cased, missing words empty."""
    t = F.lower(_col(c) if trimmed else strip(_col(c)))
    return F.when(t.isNull() | t.isin(*MISSING_WORDS), F.lit("")).otherwise(t)


def joined_key(parts: Iterable[Column]) -> Column:
    """Lower-case hex SHA-256 of canonical key parts."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)
