"""Quality rules: text measures, and a likelihood ratio between trusted text and the whole corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetflow.llm.batches import arrow_type, text_chunks
from fleetflow.llm.shared_folder import write_and_read
from fleetflow.llm.words import IS_SPACE, STEP, Words, hash_spans, mix, shingles, words_of

BUCKETS = 1 << 16
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Kinds of bytes whose runs make the pieces of n-grams; all bytes of non-ASCII characters count as small letters.
SMALL, CAPITAL, DIGIT, SIGN = range(4)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[list(range(97, 123)) + list(range(128, 256))] = SMALL
KINDS[65:91], KINDS[48:58] = CAPITAL, DIGIT


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of letters, capitals, digits and signs, and pairs of neighbours, with their texts' numbers."""
    kind = KINDS[words.joined]
    space = IS_SPACE[words.joined]
    edge = np.flatnonzero((np.diff(kind, prepend=255) != 0) | np.diff(space, prepend=True))
    ends = np.append(edge[1:], len(kind))
    real = ~space[edge]
    start, end = edge[real], ends[real]
    text = np.searchsorted(words.breaks, start)
    keys = hash_spans(words.joined, start, end)
    same = np.flatnonzero(text[1:] == text[:-1])
    pairs = mix(keys[same] * STEP + keys[same + 1])
    return (np.concatenate([keys, pairs]) >> np.uint64(48)).astype(np.int64), np.concatenate([text, text[same]])


def measure(texts: list[str], words: Words) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    n = len(texts)
    letters = np.concatenate([[0], np.cumsum(words.joined & 0xC0 != 0x80)])
    per_text = lambda at, weights=None: np.bincount(at, weights, minlength=n).astype(np.int64)
    keys, at = shingles(words.key, words.text, WINDOW)
    _, group, times = np.unique(mix(keys + words.text[at].astype(np.uint64) * STEP), return_inverse=True, return_counts=True)
    twice = at[times[group] > 1]
    cover = np.zeros(len(words.key) + 1, np.int64)
    cover[twice] += 1
    np.subtract.at(cover, twice + WINDOW, 1)
    duplicate_lines = []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        duplicate_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": per_text(words.text),
        "word_chars": per_text(words.text, letters[words.end] - letters[words.start]),
        "n_symbols": per_text(np.searchsorted(words.breaks, np.flatnonzero(SYMBOLS[words.joined]))),
        "n_dup_lines": np.array(duplicate_lines, np.int64),
        "n_repeat_words": per_text(words.text[np.cumsum(cover)[:-1] > 0]),
    }


def _count_ngrams(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """n-gram counts of (all, trusted) documents; each task sends one row per bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for trusted, texts in text_chunks(batches):
            buckets, text = ngram_buckets(words_of(texts))
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[np.array(trusted, bool)[text]], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in total)], ["bucket", "everywhere", "trusted"])

    parts = documents.mapInArrow(count, "bucket bigint, everywhere bigint, trusted bigint")
    out = np.zeros((2, BUCKETS), np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("everywhere"), F.sum("trusted")).collect():
        out[:, row[0]] = row[1:]
    return out[0], out[1]


def ratio_weights(everywhere: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """log(P(n-gram | trusted) / P(n-gram | corpus)) of each bucket, both with one count added."""
    return np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((everywhere + 1) / (everywhere.sum() + BUCKETS))


def best_threshold(rated: DataFrame) -> float:
    """The cut with the fewest labelled texts on the wrong side, in shares of each label; the middle of its gap.

    ``rated`` has ``score`` and ``quality`` of any number of texts.  Equal scores are counted together and
    dealt to tasks in ranges; a task counts on from the sums of the ranges before its own.
    """
    good, bad = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    counts = rated.groupBy("score").agg(good.alias("good"), bad.alias("bad"))
    counts = write_and_read(counts.repartitionByRange("score").withColumn("range", F.spark_partition_id()))
    all_good, all_bad = counts.agg(F.sum("good"), F.sum("bad")).first()
    if not all_good or not all_bad:
        return -np.inf
    ranges = counts.groupBy("range").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.max("score").alias("last"))
    order, inside = Window.orderBy("range"), Window.partitionBy("range").orderBy("score")  # one row per range; its scores
    below = lambda name, window: F.sum(name).over(window) - F.col(name)
    starts = ranges.select(
        "range", below("good", order).alias("good_before"), below("bad", order).alias("bad_before"), F.lag("last").over(order).alias("last_before"))
    lost = F.col("good_before") + below("good", inside)
    kept_out = F.col("bad_before") + below("bad", inside)
    cuts = counts.join(F.broadcast(starts), "range").select(
        (lost.cast("double") / all_good - kept_out.cast("double") / all_bad).alias("cost"), "score",
        F.coalesce(F.lag("score").over(inside), "last_before").alias("previous"))
    best = cuts.agg(F.min(F.struct("cost", "score", "previous")).alias("cut")).first().cut
    return best.score if best.previous is None else (best.previous + best.score) / 2


def rate_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Measures, score and verdict for every whole text.

    ``score`` is the mean, over a text's hashed n-grams, of the log ratio between
    their probability in trusted text and in the whole corpus; ``kept`` is false
    below a threshold set on labelled texts, for texts under 20 words, and where
    over 30 % of the words lie in repeated windows of eight words
    (``base_failed``).  ``labels`` has ``id_column`` and ``quality`` (1: trusted, 0: not); every
    labelled text counts.  Without both labels, only the plain rules
    decide.  A null text counts as empty; rows with a null or repeated id are
    rated each; other columns are left out.
    """
    rows = documents.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    labelled = labels.where(F.col("quality").isin(0, 1) & F.col(id_column).isNotNull())
    labelled = labelled.groupBy(F.col(id_column).alias("key")).agg(F.min("quality").alias("quality"))
    marked = rows.join(labelled.hint("shuffle_hash"), "key", "left")  # labels may grow with the corpus: none are broadcast
    everywhere, trusted = _count_ngrams(marked.select(F.coalesce(F.col("quality") == 1, F.lit(False)), "text"))
    weights = ratio_weights(everywhere, trusted)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            words = words_of(texts)
            buckets, text = ngram_buckets(words)
            totals = np.bincount(text, weights[buckets], minlength=len(texts))
            score = totals / np.maximum(np.bincount(text, minlength=len(texts)), 1)
            columns = [pa.array(keys, key_type), *map(pa.array, measure(texts, words).values()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    key_type = arrow_type(rows, "key")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", score double"
    rated = write_and_read(rows.mapInArrow(rate, schema))  # numbers only: the threshold and the verdicts read them
    threshold = best_threshold(rated.join(labelled, "key").select("score", "quality"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        rated
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .withColumnRenamed("key", id_column)
    )
