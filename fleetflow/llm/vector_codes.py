"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Distances are shared between vectors by a trie over the distinct parts: parts in
lexicographic order are the trie's leaves in depth-first order, and every common
prefix adds its component's distances to those of its parent once for all leaves below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetflow.llm.batches import arrow_type
from fleetflow.llm.shared_folder import write_and_read

SCALE = 256
LEAVES = 4096  # leaves whose distances are held at once
LARGEST = 1 << 26  # components up to this size keep every squared distance inside 64 bits


def whole_vector(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equal ones) and its squared distance, for parts that are distinct and sorted."""
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for low in range(0, len(parts), LEAVES):
        leaves = parts[low : low + LEAVES]
        opens = np.zeros(len(leaves), bool)  # a leaf that opens a new node at this depth
        opens[0] = True
        node = np.zeros(len(leaves), np.int64)
        distances = np.zeros((1, len(entries)), np.int64)
        for depth in range(parts.shape[1]):
            opens[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            first = np.flatnonzero(opens)
            distances = distances[node[first]] + (leaves[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(opens) - 1
        best = distances.argmin(1)
        codes[low : low + LEAVES], errors[low : low + LEAVES] = best[node], distances[np.arange(len(best)), best][node]
    return codes, errors


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the number of each row's own one, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    opens = np.ones(len(parts), bool)
    opens[1:] = (ordered[1:] != ordered[:-1]).any(1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(opens) - 1
    return ordered[opens], place, np.diff(np.append(np.flatnonzero(opens), len(parts)))


def _components(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components of the vectors, one row each."""
    grid = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(grid) and np.abs(grid).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return grid.astype(np.int64).reshape(-1, width)


def _refine(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move each used entry to the mean of its parts, rounded down; only sums leave the tasks."""
    n_parts, n_entries, part = books.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts * n_entries, part + 1), np.int64)
        for batch in batches:
            rows = _components(batch.column(0), n_parts * part)
            for number in range(n_parts):
                leaves, _, times = _distinct(rows[:, number * part : (number + 1) * part])
                codes, _ = nearest_entries(leaves, books[number])
                np.add.at(totals, codes + number * n_entries, np.column_stack([times, leaves * times[:, None]]))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[used].T)], names)

    names = ["entry", "times", *(f"sum_{i}" for i in range(part))]
    sums = vectors.mapInArrow(assign, ", ".join(f"{n} bigint" for n in names))
    moved = books.reshape(-1, part).copy()
    for entry, times, *total in sums.groupBy("entry").agg(*(F.sum(n) for n in names[1:])).collect():
        moved[entry] = [x // times for x in total]
    return moved.reshape(books.shape)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, place in the part) that they refer to.

    Components become floor(256 x).  Each part's codebook starts as the parts of
    the ``entries`` vectors with the smallest ids (of equal ids, the smaller
    vector; null ids last) and is moved to its parts' means ``rounds`` times.
    The result has the id, the group, ``code`` (two hex digits a part), ``error`` (squared
    distance between the vector and what its code stands for) and ``group_error`` (its sum over the
    group; null groups count as one).  Left out are vectors that are null, empty, of
    another length than the first, or hold null, NaN or infinite components.
    Repeated rows are coded each; other columns are left out.  A table without
    any vector gives no rows and empty codebooks.

    Every pass reads the vectors once, without a shuffle; codebooks and their sums
    have a fixed size.
    """
    vectors = rows.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), F.col(vector_column).alias("vector"))
    vectors = vectors.where(whole_vector(F.col("vector")))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    width = len(first[0][0]) if first else parts
    if width % parts or entries > 256:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts of up to 256 entries")
    start = [_components(pa.array([row[0]]), width)[0] for row in first if len(row[0]) == width]
    books = np.array(start, np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)
    vectors = vectors.where(F.size("vector") == width)
    for _ in range(rounds if first else 0):
        books = _refine(vectors.select("vector"), books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _components(batch.column(2), width)
            codes, error = np.empty((len(grid), parts), np.uint8), np.zeros(len(grid), np.int64)
            for number, cut in enumerate(np.split(grid, parts, axis=1) if len(grid) else []):
                leaves, place, _ = _distinct(cut)
                nearest, distance = nearest_entries(leaves, books[number])
                codes[:, number] = nearest[place]
                error += distance[place]
            text = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([*(c.cast(t) for c, t in zip(batch.columns, types)), text, pa.array(error)], names)

    names, types = ["id", "group", "code", "error"], [arrow_type(vectors, "id"), arrow_type(vectors, "group")]
    kinds = [vectors.schema[c].dataType.simpleString() for c in names[:2]]
    coded = write_and_read(vectors.mapInArrow(encode, f"id {kinds[0]}, `group` {kinds[1]}, code string, error bigint"))
    sums = coded.groupBy(F.col("group").alias("other")).agg(F.sum("error").alias("group_error"))
    return (
        coded.join(sums, F.col("group").eqNullSafe(F.col("other")), "left")
        .select(F.col("id").alias(id_column), F.col("group").alias(group_column), "code", "error", "group_error"),
        books,
    )
