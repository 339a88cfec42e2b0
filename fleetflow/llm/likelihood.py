"""Score documents by a language model and by word counts learnt from the corpus itself."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fleetflow.llm.batches import arrow_type, text_chunks
from fleetflow.llm.shared_folder import cut_lineage
from fleetflow.llm.gated_model import CLASSES, SLOTS, GatedModel
from fleetflow.llm.words import STEP, mix, words_of

TOKENS_A_MODEL = 2_000_000
SLICES = 64
FREQUENT_WORDS = 1 << 18
KEYS_AT_ONCE = 1_000_000
CHUNK_CHARS = 3_000_000
CELLS = 1 << 20
TOKENS_AT_ONCE = 1_500_000
END = np.uint64(CLASSES)  # key of the end of a text, in class 0


def is_held_out(key: object) -> bool:
    """Whether a document is kept from learning: crc32 of its id as text leaves 2 when divided by 7."""
    return key is not None and zlib.crc32(str(key).encode()) % 7 == 2


def token_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and text ends in order, and where each text ends.

    The low bits of a key are the word's class, taken from its last two bytes; the
    others are a hash of the word.
    """
    words = words_of(texts, lower=True)
    last, second = words.joined[words.end - 1], np.where(words.end - words.start > 1, words.joined[words.end - 2], 0)
    classes = mix(last.astype(np.uint64) * np.uint64(256) + second.astype(np.uint64) + STEP) % np.uint64(CLASSES)
    keys = np.full(len(words.key) + len(texts), END)
    keys[np.arange(len(words.key)) + words.text] = words.key // np.uint64(CLASSES) * np.uint64(CLASSES) + classes
    return keys.view(np.int64), np.cumsum(np.bincount(words.text, minlength=len(texts)) + 1)


def token_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids, keys, ends) of many texts at a time, as a model reads texts side by side; see ``token_keys``."""
    ids: list = []
    keys: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    for more, texts in text_chunks(batches, CHUNK_CHARS):
        found, ends = token_keys(texts)
        ids += more
        keys.append(found)
        lengths.append(np.diff(ends, prepend=0))
        if sum(map(len, keys)) >= TOKENS_AT_ONCE:
            yield ids, np.concatenate(keys), np.cumsum(np.concatenate(lengths))
            ids, keys, lengths = [], [], []
    if ids:
        yield ids, np.concatenate(keys), np.cumsum(np.concatenate(lengths))


def count_words(rows: DataFrame) -> DataFrame:
    """(key, times) of every word in the documents that are not held out."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["key", "times"])

        for ids, texts in text_chunks(batches, CHUNK_CHARS):
            if learnt := [t for i, t in zip(ids, texts) if not is_held_out(i)]:
                waiting.append(token_keys(learnt)[0])
            if sum(map(len, waiting)) > 4 * KEYS_AT_ONCE:
                yield summed()
                waiting = []
        if waiting:
            yield summed()

    return rows.mapInArrow(count, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("times"))


class Vocabulary:
    """Counts of frequent words, the slots of the most frequent of each class, and the mass of the others."""

    def __init__(self, keys: np.ndarray, times: np.ndarray, class_times: np.ndarray, class_words: np.ndarray):
        rank_order = np.lexsort((keys, -times, keys % CLASSES))
        classes = keys[rank_order] % CLASSES
        place = np.arange(len(keys)) - np.searchsorted(classes, classes)
        slots = np.zeros(len(keys), np.int64)
        slots[rank_order] = np.where(place < SLOTS - 1, place + 1, 0)
        order = np.argsort(keys)
        self.keys, self.times, self.slots = keys[order], times[order], slots[order]
        cells = self.keys // CLASSES % CELLS
        by_times = np.argsort(self.times, kind="stable")
        self.first = np.zeros(CELLS, np.int32)  # place of each cell's most frequent word
        self.first[cells[by_times]] = by_times
        self.crowded = np.bincount(cells, minlength=CELLS) > 1
        own = self.slots > 0
        others = class_times - np.bincount(self.keys[own] % CLASSES, self.times[own], minlength=CLASSES)
        words = class_words - np.bincount(self.keys[own] % CLASSES, minlength=CLASSES)
        self.other_total = others + words + 1  # one more for a word never seen
        self.slot_times = np.zeros(CLASSES * SLOTS)
        self.slot_times[(self.keys % CLASSES * SLOTS + self.slots)[own]] = self.times[own]
        self.slot_times[::SLOTS] = others

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each word, and its count: 0 where the word is not among the frequent ones."""
        if not len(self.keys):
            return keys % CLASSES * SLOTS, np.zeros(len(keys), np.int64)
        cells = keys // CLASSES % CELLS
        at = self.first[cells]
        known = self.keys[at] == keys
        rest = np.flatnonzero(~known & self.crowded[cells])
        at[rest] = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
        known[rest] = self.keys[at[rest]] == keys[rest]
        return keys % CLASSES * SLOTS + np.where(known, self.slots[at], 0), np.where(known, self.times[at], 0)


def _least_times(counts: DataFrame, most: int) -> int:
    """The count from which on there are at most ``most`` words."""
    words = 0
    least = 1
    for times, of_them in sorted(map(tuple, counts.groupBy("times").count().collect()), reverse=True):
        words += of_them
        if words > most:
            return times + 1
        least = times
    return least


def train_model(rows: DataFrame, vocabulary: Vocabulary, tokens: int) -> GatedModel:
    """A model trained on all of the ``tokens`` in documents that are not held out.

    Each partition trains a copy of one new model, and the copies' parameters are
    averaged by their tokens.  Partitions are put together where they would hold too
    few tokens to learn from.  The averages are taken in slices inside tasks, so one
    model's parameters are all that is collected.
    """
    new = GatedModel.new(vocabulary.slot_times)
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, new))

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, new = shared.value
        slots, lengths = [], []
        for ids, texts in text_chunks(batches, CHUNK_CHARS):
            if learnt := [t for i, t in zip(ids, texts) if not is_held_out(i)]:
                keys, ends = token_keys(learnt)
                slots.append(vocabulary.look_up(keys)[0].astype(np.int16))
                lengths.append(np.diff(ends, prepend=0))
        if slots:
            model, read = new.filled(new.flat()), np.concatenate(slots)
            model.train(read, np.cumsum(np.concatenate(lengths)))
            parts = [part.tobytes() for part in np.array_split(model.flat() * np.float64(len(read)), SLICES)]
            columns = [pa.array(range(SLICES)), pa.array([TaskContext.get().partitionId()] * SLICES), pa.array([len(read)] * SLICES), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "model", "tokens", "weighted"])

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        read: dict[int, int] = {}
        for batch in batches:
            for number, times, part in zip(*[batch.column(n).to_pylist() for n in ("slice", "tokens", "weighted")]):
                sums[number] = sums.get(number, 0) + np.frombuffer(part)
                read[number] = read.get(number, 0) + times
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array([(sums[n] / read[n]).tobytes() for n in sums], pa.binary())], ["slice", "mean"])

    trained = rows.coalesce(max(1, tokens // TOKENS_A_MODEL)).mapInArrow(train, "slice bigint, model bigint, tokens bigint, weighted binary")
    means = trained.repartition("slice").sortWithinPartitions("slice", "model").mapInArrow(average, "slice bigint, mean binary").collect()
    return new.filled(np.concatenate([np.frombuffer(row["mean"]) for row in sorted(means)])) if means else new


def score_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Log10 probability of every whole text by a gated recurrent model, beside a word-count score.

    Word counts and the recurrent part are learnt from all documents that are not held out.
    The recurrent part predicts frequent words one by one and the other words' class, inside
    which counts decide; it depends a little on how the rows are partitioned.  Counts of up to ``frequent_words`` words go along with the tasks; those of all
    other words are joined.

    Returns ``id_column``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens with a count), ``train_tokens``, ``base_score`` (sum of log10((count + 1) /
    (tokens + words + 1))) and ``score``.  A null or empty text is its end alone; a
    row without an id is learnt from; repeated rows are scored each; other columns are left out.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = cut_lineage(count_words(rows))
    classes = F.pmod(F.col("key"), F.lit(CLASSES))
    by_class = np.zeros((2, CLASSES))
    for number, times, words in counts.groupBy(classes).agg(F.sum("times"), F.count("*")).collect():
        by_class[:, number] = times, words
    frequent = counts.where(F.col("times") >= _least_times(counts, frequent_words)).toPandas()
    vocabulary = Vocabulary(frequent["key"].to_numpy(np.int64), frequent["times"].to_numpy(np.int64), *by_class)
    tokens, words = by_class.sum(axis=1)

    model = train_model(rows, vocabulary, int(tokens))
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        row = TaskContext.get().partitionId() << 40
        for ids, keys, ends in token_groups(batches):
            slots, times = vocabulary.look_up(keys)
            text = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
            other = slots % SLOTS == 0
            logs = np.log10(times + 1)
            per_text = lambda values: np.bincount(text, values, minlength=len(ids))
            scored = model.score(slots, ends) / np.log(10) + per_text(np.where(other, logs - np.log10(vocabulary.other_total)[slots // SLOTS], 0))
            rare = times == 0
            offsets = np.concatenate([[0], np.cumsum(per_text(rare))]).astype(np.int32)
            columns = [
                pa.array(range(row, row + len(ids))), pa.array(ids, id_type), pa.array([is_held_out(i) for i in ids]), pa.array(np.diff(ends, prepend=0)),
                pa.array(per_text(~rare).astype(np.int64)), pa.array(per_text(logs)), pa.array(scored), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[rare])),
            ]
            row += len(ids)
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "id", "held_out", "n_tokens", "known", "logs", "scored", "rare"]
    id_type, kind = arrow_type(rows, "id"), rows.schema["id"].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(
        score, f"row bigint, id {kind}, held_out boolean, n_tokens bigint, known bigint, logs double, scored double, rare array<bigint>"))
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("uses")).join(counts, "key")
    more = rare.groupBy("row").agg(F.sum("uses").alias("more_known"), F.sum(F.col("uses") * F.log10(F.col("times") + 1)).alias("more_logs"))
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (F.col("scored") + more_logs).alias("score"),
    )
