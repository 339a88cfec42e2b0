"""Order MinHash fingerprints: likeness of texts by which words they share and in which order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

UNIT_CHARS = 8
ORDERS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def order_minhash(text: Column) -> Column:
    """Fingerprint of a text: an array of ``ORDERS`` 32-bit numbers, empty for a text without words.

    The k-mers are pairs of neighbouring units, a unit being up to 8 characters of
    a word, and each is numbered by occurrence, so that repeats count.  Each numbered k-mer has a place on a circle
    of hashes.  ``ORDERS`` starting points on the circle give as many orders; in
    each, the two minimal k-mers are taken, put back in text order, and hashed
    together.  A text of one unit has that unit as its only k-mer.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"\S{{1,{UNIT_CHARS}}}"), F.lit(0))
    hashes = F.transform(units, lambda unit: F.xxhash64(unit))
    kmers = _let(hashes, lambda u: F.transform(
        F.slice(u, 1, F.greatest(F.size(u) - 1, F.least(F.size(u), F.lit(1)))),
        lambda x, i: F.xxhash64(x, F.get(u, i + 1)),
    ))
    return _let(kmers, lambda k: F.when(F.size(k) == 0, F.array().cast("array<int>")).otherwise(_signature(k)))


def _signature(kmers: Column) -> Column:
    # A sorted number holds a hash in its high bits and a place in the text in its low ones.
    places = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(kmers) + 1))).cast("long") - 1

    def numbered(places: Column) -> Column:
        hashed = F.sort_array(F.transform(kmers, lambda k, i: k.bitwiseAND(F.bitwise_not(places)).bitwiseOR(i.cast("long"))))
        return _let(hashed, lambda h: _let(_run_starts(h, places), lambda starts: _let(
            F.flatten(F.transform(starts, lambda s, j: F.sequence(F.lit(0), F.coalesce(F.get(starts, j + 1), F.size(h)) - s - 1))),
            lambda occurrence: F.sort_array(F.transform(h, lambda x, i: F.xxhash64(
                F.get(kmers, x.bitwiseAND(places).cast("int")), F.get(occurrence, i)
            ).bitwiseAND(F.bitwise_not(places)).bitwiseOR(x.bitwiseAND(places)))),
        )))

    return _let(places, lambda p: _let(numbered(p), lambda circle: _let(
        F.filter(circle, lambda x, i: (i < 2) | (_arc(x) != _arc(F.get(circle, i - 2)))),
        lambda near: _let(F.transform(near, _arc), lambda arcs: F.transform(
            F.sequence(_long(-ORDERS // 2), _long(ORDERS // 2 - 1)), lambda arc: _let(
                # The first hash in the arc, else the first one after it.
                F.coalesce(F.nullif(F.array_position(arcs, arc), _long(0)) - 1, F.size(F.filter(arcs, lambda x: x < arc))).cast("int"),
                lambda at: _pair(kmers, F.get(near, at % F.size(near)).bitwiseAND(p), F.get(near, (at + 1) % F.size(near)).bitwiseAND(p)),
            ),
        )),
    )))


def _run_starts(hashed: Column, places: Column) -> Column:
    """Indexes at which another k-mer begins in the sorted array."""
    return F.filter(F.sequence(F.lit(0), F.size(hashed) - 1), lambda i: (i == 0) | (
        F.get(hashed, i).bitwiseOR(places) != F.get(hashed, i - 1).bitwiseOR(places)))


def _arc(x: Column) -> Column:
    """Number of the arc between two starting points in which a hash lies."""
    return F.shiftright(x, 64 - (ORDERS - 1).bit_length())


def _pair(kmers: Column, one: Column, other: Column) -> Column:
    """Hash of two k-mers in text order."""
    first, second = F.least(one, other).cast("int"), F.greatest(one, other).cast("int")
    return F.hash(F.get(kmers, first), F.get(kmers, second))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal numbers in two fingerprints: 1 for two empty ones, 0 if one is empty."""
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.get(one, i) == F.get(other, i)))
    return F.when(F.size(one) == F.size(other), F.when(F.size(one) == 0, 1.0).otherwise(equal / ORDERS)).otherwise(0.0)


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal text, eight characters for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(_long(0xFFFFFFFF)))), 8, "0")), "")


def with_next(rows: DataFrame, id_column: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows by descending id, and after the last row the first's.

    Rows are dealt into ranges of ids that hold about as many rows each, so no task
    sees the whole table; the first row of each range also goes to the range before it.  Rows
    without an id come last; rows of equal id follow in the order of ``columns``.
    """
    ranges = ranges or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(id_column)
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = rows.agg(F.percentile_approx(key, shares, F.lit(20 * ranges))).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    of_range = F.coalesce(F.size(F.filter(bounds, lambda b: b <= key)), F.lit(0))
    of_range = F.when(key.isNull(), 0).otherwise(of_range)
    firsts = sorted(map(tuple, rows.groupBy(of_range.alias("r")).agg(F.max(key)).collect()), key=lambda x: x[0])
    if not firsts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    range_before = F.lit(None).cast("int")
    if known := {k: v for k, v in before.items() if k is not None}:
        range_before = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[key]
    if None in before:
        range_before = F.when(key.isNull(), before[None]).otherwise(range_before)
    own = F.struct(of_range.alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(range_before.alias("range"), F.lit(True).alias("copy"))
    dealt = rows.select("*", F.explode(F.when(range_before.isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("_deal"))
    order = Window.partitionBy("_deal.range").orderBy("_deal.copy", key.desc_nulls_last(), *columns)
    followed = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where(~F.col("_deal.copy")).drop("_deal")


def compare_edited(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and measure how alike they stay.

    The edited text has its last third (rounded down, in code points) replaced by
    as many from the start of the next document by descending id, or by all of it
    if it is shorter.  Returns ``id_column``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    A null text counts as empty; an empty text has an empty fingerprint; repeated rows
    stay; other columns are left out.
    """
    rows = documents.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    marked = with_next(rows.withColumn("mark", order_minhash(F.col("text"))), id_column, ["text", "mark"])
    cut = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut), F.substring("next_text", F.lit(1), cut))
    both = marked.select(id_column, F.char_length("text").cast("long").alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
    both = both.select("*", order_minhash(F.col("edited")).alias("edited_mark"))
    return both.select(
        id_column, "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"), as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )
