"""JSON taken apart without changing what was received.

Spark's JSON functions read a number as a double when they copy an object or a
nested member to text, so ``41.880`` would become ``41.88``.  Here numbers are put in
marked quotes before parsing and freed afterwards; white space between tokens is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "\x01"
# Text up to the next number outside a string (strings are skipped whole), then the number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
# A marked number as a JSON string, as it stands in copied text.
_MARKED = r'"\\u0001([^"\\]*)\\u0001"'


def _mark(text: Column) -> Column:
    return F.regexp_replace(text, "(?s)" + _NUMBER, r'$1"\\u0001$2\\u0001"')


def _free(text: Column) -> Column:
    return F.translate(F.regexp_replace(text, _MARKED, "$1"), _MARK, "")


def array_elements(text: Column) -> Column:
    """The elements of a JSON array, each as JSON text; NULL unless the text is one whole array."""
    # Inside another array, a cut-off array or anything after its end fails to parse.
    outer = F.from_json(F.concat(F.lit("["), _mark(text), F.lit("]")), "array<array<string>>")
    single = F.filter(F.array(outer), lambda arrays: F.size(arrays) == 1)
    return F.transform(F.get(F.get(single, F.lit(0)), F.lit(0)), _free)


def object_members(text: Column) -> Column:
    """Name and value of each member of a JSON object: strings decoded, anything else as JSON text, null as NULL."""
    members = F.from_json(_mark(text), "map<string,string>")
    return F.transform_values(members, lambda _, value: _free(value))
