"""Groups of documents whose sets of word shingles overlap by a given share.

Each distinct shingle set keeps its smallest hashes as a sketch.  Inverted lists
of the kept hashes bring alike sets together; the overlap of two sketches
estimates the overlap of the sets and splits the lists into clusters; inside a
cluster the full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetflow.llm.batches import arrow_type, text_chunks
from fleetflow.llm.components import connected_components
from fleetflow.llm.shared_folder import cut_lineage
from fleetflow.llm.words import STEP, mix, shingles, words_of

KEPT_HASHES = 32
BLOCK_ROWS = 512
COLUMNS_AT_ONCE = 4096


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, in order inside each text, and where each text's begin.

    A text with fewer words than ``size`` has all its words as one shingle.
    """
    words = words_of(texts, lower=True)
    keys, at = shingles(words.key, words.text, size)
    text = words.text[at]
    counts = np.bincount(words.text, minlength=len(texts))
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [hash_run(words.key[ends[i] - counts[i] : ends[i]]) for i in short.tolist()]
    keys, text = np.concatenate([keys, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[first], text[first]
    return keys, np.searchsorted(text, np.arange(len(texts) + 1))


def hash_run(keys: np.ndarray) -> int:
    """One hash of a short run of words, in order."""
    total = np.full(1, len(keys), np.uint64)
    for key in keys:
        total = mix(total * STEP + key)
    return int(total[0])


def _sets_frame(documents: DataFrame, size: int, kept: int | None) -> DataFrame:
    """(id, n_shingles, set_key, hashes) of each document; ``kept`` limits the hashes to the smallest."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            keys, bounds = shingle_sets(texts, size)
            counts = np.diff(bounds)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(i)))]) for i in (1, 2)]
            digests = [(s[bounds[1:]] - s[bounds[:-1]]).tobytes() for s in sums]
            set_keys = [digests[0][i : i + 8] + digests[1][i : i + 8] for i in range(0, 8 * len(ids), 8)]
            taken = counts if kept is None else np.minimum(counts, kept)
            offsets = np.concatenate([[0], np.cumsum(taken)])
            at = np.repeat(bounds[:-1] - offsets[:-1], taken) + np.arange(offsets[-1])
            hashes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[at].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, key_type), pa.array(counts, pa.int64()), pa.array(set_keys, pa.binary()), hashes], names)

    names, key_type = ["id", "n_shingles", "set_key", "hashes"], arrow_type(documents, "id")
    return documents.select("id", "text").mapInArrow(read, f"id {documents.schema['id'].dataType.simpleString()}, n_shingles bigint, set_key binary, hashes array<bigint>")


def linked_rows(ids: list, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Edges that connect the sets which overlap by ``percent`` of their union, one less than there are members."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        if 100 * shared >= percent * (sizes.sum() - shared):
            yield ids[0], ids[1]
        return
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    numbers = np.cumsum(times > 1) - 1
    common = times[column] > 1
    row, column = row[common], numbers[column[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    shared = np.rint(shared).astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    waiting = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if waiting[root]:
            waiting[root] = False
            edge = np.array([root])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
                waiting[edge] = False
                yield from ((ids[root], ids[i]) for i in edge.tolist())


def link_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between the rows (group, id, hashes) of a group that overlap by ``percent``.

    Groups over ``BLOCK_ROWS`` rows are cut into blocks, and every two blocks meet in
    a task of their own; only connecting edges leave it, not all pairs.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    key = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    dealt = rows.join(sizes, "group").withColumn("blocks", blocks).withColumn("own", own)
    dealt = dealt.select("group", "own", "id", "hashes", F.explode(others).alias("other")).select(key.alias("key"), "id", "hashes")
    kind = rows.schema["id"].dataType.simpleString()

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _groups(batches):
            edges = list(linked_rows(*found, percent))
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(side, id_type) for side in zip(*edges)], ["a", "b"])

    id_type = arrow_type(rows, "id")
    return dealt.repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, f"a {kind}, b {kind}")


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids, sets) of each run of rows with one key."""
    last, ids, sets = None, [], []
    for batch in batches:
        column = batch.column("hashes")
        values, offsets = column.values.to_numpy(), column.offsets.to_pylist()
        for key, name, a, b in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), offsets, offsets[1:]):
            if key != last:
                if len(ids) > 1:
                    yield ids, sets
                last, ids, sets = key, [], []
            ids.append(name)
            sets.append(values[a:b].copy())
    if len(ids) > 1:
        yield ids, sets


def _shared_lists(classes: DataFrame, kept: int, least_shared: int) -> DataFrame:
    """Inverted lists (group: hash, id, hashes) that every two alike sketches meet in.

    Alike sketches share at least ``least_shared`` hashes, or four fifths of a
    smaller set, so they share one among the rarest of each; hashes beyond those
    need no list.
    """
    postings = classes.select("id", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    frequent = postings.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    shared = postings.join(frequent, "hash")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("times", "hash"))
    held = F.count("*").over(Window.partitionBy("id"))
    least = F.least(F.lit(least_shared), F.ceil(F.col("n") * 0.8))
    ranked = shared.select("*", rank.alias("rank"), held.alias("held"))
    chosen = ranked.where(F.col("rank") <= F.col("n") - least + 1 - (F.col("n") - F.col("held")))
    return chosen.select("id", F.col("hash").alias("group")).join(classes.select("id", "hashes"), "id")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    kept_hashes: int = KEPT_HASHES,
) -> DataFrame:
    """Put documents into groups linked by shingle sets that share ``percent`` (80 or more) of their union.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether it is the document's own).  Equal sets are compared once.  Null
    and empty texts have no shingles and no links, nor have rows without an id,
    which are kept; rows of one id count as one document; other columns are left out.

    Every two sets whose sketches share three eighths of their hashes are compared in
    full.  With 32 hashes, a pair that overlaps by 80 % is missed with a chance of at most
    three in a hundred million.  Work grows with the square of a group's size only among
    different texts that are alike, and is split over tasks.
    """
    if percent < 80:
        raise ValueError("sketches are read for an overlap of 80 % or more")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = cut_lineage(_sets_frame(rows, shingle_words, kept_hashes))
    classes = cut_lineage(
        sets.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.min_by("hashes", "id").alias("hashes"))
    )
    least_shared = kept_hashes * 3 // 8
    alike = link_groups(_shared_lists(classes, kept_hashes, least_shared), 100 * least_shared // (2 * kept_hashes - least_shared))
    clusters = connected_components(alike).withColumnRenamed("node", "id")
    members = rows.join(clusters, "id")
    full = _sets_frame(members, shingle_words, None).join(clusters, "id").select(F.col("component").alias("group"), "id", "hashes")
    links = connected_components(link_groups(full, percent))
    named = classes.join(links, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    joined = sets.drop("hashes").join(named, "set_key", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
