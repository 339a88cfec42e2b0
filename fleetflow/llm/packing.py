"""Tokenise documents and pack their pieces into training sequences of fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetflow.llm.batches import arrow_type, text_chunks
from fleetflow.llm.piece_cache import PieceCache

SEQUENCE_TOKENS = 2048
OPEN_BINS = 256
WORDS_AT_ONCE = 2000
CACHED_PARTS = 200_000


def _plain_pattern(settings: dict) -> regex.Pattern | None:
    """What cuts a lower-cased ASCII word into the parts that are merged, if these tokenizer settings say so by one pattern."""
    normalizer, cutter = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    lowers = {"type": "Lowercase"} in normalizer.get("normalizers", [])
    known = {"NFC", "Replace", "Lowercase"} >= {n["type"] for n in normalizer.get("normalizers", [])}
    steps = cutter.get("pretokenizers", [])
    if not (lowers and known and [s["type"] for s in steps] == ["Split", "ByteLevel"]):
        return None
    split, by_bytes = steps
    keeps_found = split["behavior"] == "Removed" and split["invert"] and not by_bytes["add_prefix_space"] and not by_bytes["use_regex"]
    return regex.compile(split["pattern"]["Regex"]) if keeps_found and "Regex" in split["pattern"] else None


@lru_cache(maxsize=2)
def _word_cache(tokenizer_json: str) -> PieceCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    encode = lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    border = encode("\0")
    pattern, model = _plain_pattern(json.loads(tokenizer_json)), tokenizer.model

    @lru_cache(maxsize=CACHED_PARTS)
    def merge(part: str) -> list[int]:
        return [token.id for token in model.tokenize(part)]

    def encode_texts(words: list[str]) -> list[list[int]]:
        """Many words are encoded as one text, with a zero character between them."""
        found: list[list[int]] = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start : start + WORDS_AT_ONCE]
            ids = encode(" \0 ".join(part))
            cuts = [-1, *np.flatnonzero(np.array(ids) == border[0]).tolist(), len(ids)]
            whole = len(border) == 1 and len(cuts) == len(part) + 1  # no word holds a zero itself
            found += [ids[a + 1 : b] for a, b in zip(cuts, cuts[1:])] if whole else map(encode, part)
        return found

    def encode_words(words: list[bytes]) -> list[list[int]]:
        """Ids of each word; words of printable ASCII go straight to the merges, whose parts many words share."""
        texts = [w.decode() for w in words]
        plain = [pattern is not None and t.isascii() and t.isprintable() for t in texts]
        others = iter(encode_texts([t for t, is_plain in zip(texts, plain) if not is_plain]))
        return [
            [i for part in pattern.findall(text.lower()) for i in merge(part)] if is_plain else next(others)
            for text, is_plain in zip(texts, plain)
        ]

    return PieceCache(encode_words)


def document_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token ids of each document and a closing ``end_id``, cut into pieces of at most ``length`` tokens.

    Returns ``id_column``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty text
    is the closing id alone; other columns are left out.  The tokenizer must
    treat white space as a border, so that each distinct word is encoded once per
    task.
    """
    tokenizer_json = Path(tokenizer_path).read_text()
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    key_type = arrow_type(rows, id_column)
    names = [id_column, "piece", "start", "length", "ids"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(tokenizer_json)
        for keys, texts in text_chunks(batches):
            words = [t.encode("utf-8", "replace").split() for t in texts]
            ids, counts = cache.encode([w for of_text in words for w in of_text])
            ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([len(w) for w in words])].tolist()
            out: list[list] = [[], [], [], [], []]
            for key, a, b in zip(keys, [0, *ends], ends):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), length)):
                    part = whole[start : start + length]
                    for column, value in zip(out, (key, piece, start, len(part), part.tobytes())):
                        column.append(value)
            kinds = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)

    key = f"`{id_column}` {rows.schema[0].dataType.simpleString()}"
    return rows.mapInArrow(cut, f"{key}, piece int, start bigint, length bigint, ids binary")


class OpenBins:
    """A fixed number of open bins, found by free space in a bitset."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free_spaces = 0  # bit f is set while an open bin has f free
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Bin and offset for an item: the open bin it fills best, else a new one; the fullest closes first."""
        fitting = self.free_spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        if space > size:
            self.by_space[space - size].append(number)
            self.free_spaces |= 1 << (space - size)
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.free_spaces ^= 1 << space
        return number


def pack_pieces(pieces: DataFrame, order_by: list[str], length: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, by online best-fit.

    ``pieces`` needs a column ``length`` from 1 to ``length``; ``order_by`` names
    its key.  Tasks pack side by side, each in an order that depends on the key
    alone, so a repeated task gives the same sequences; a task leaves at most
    ``open_bins`` sequences that later pieces could have filled.  Pieces
    of full length pass through as sequences of their own.  Existing columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spread = F.xxhash64(*order_by)
    dealt = pieces.repartition(spread).sortWithinPartitions(spread, *order_by)
    schema = StructType([*dealt.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(length, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(size) for size in batch.column("length").to_pylist()]
            places = [pa.array([first + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], schema.names)

    return dealt.mapInArrow(pack, schema)
