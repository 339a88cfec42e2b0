"""Byte-level BPE encoding and decoding of document texts."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetflow.llm.batches import arrow_type, text_chunks
from fleetflow.llm.piece_cache import PieceCache
from fleetflow.llm.pretokens import split_texts

FEW_PARTS = 48
NO_RANK = 1 << 40


def read_ranks(blob: bytes) -> dict[bytes, int]:
    """Rank of each token's bytes, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, blob.splitlines())}


class PairMerger:
    """Merges many pre-tokens side by side.

    Every round joins, in each piece that still has one, the adjacent pair of
    lowest rank, leftmost first.  A piece of n bytes is done after n - 1 rounds at
    most; pieces over ``FEW_PARTS`` bytes go through a heap instead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        joins = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = rank
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[k] for k in self.pairs.tolist()] + [NO_RANK], np.int64)

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joined token, or NO_RANK."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == keys if len(self.pairs) else np.zeros(len(keys), bool)
        return self.joined[np.where(known, at, len(self.pairs))]

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; a piece that is a token itself is that token."""
        out: list[list[int]] = [[]] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = [rank]
            elif len(piece) > FEW_PARTS:
                out[i] = merge_with_heap(piece, self.ranks)
            else:
                by_length.setdefault(len(piece), []).append(i)
        for length, rows in by_length.items():
            ids, sizes = self._merge_equal(b"".join([pieces[i] for i in rows]), length)
            for i, row, size in zip(rows, ids.tolist(), sizes.tolist()):
                out[i] = row[:size]
        return out

    def _merge_equal(self, joined: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ids, and how many of each row count, for pieces of one length."""
        ids = self.of_byte[np.frombuffer(joined, np.uint8)].reshape(-1, length)
        scores = self.rank_pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, length - 1)
        done_ids, sizes = np.zeros_like(ids), np.full(len(ids), length)
        rows, width = np.arange(len(ids)), length
        while len(rows):
            at = scores.argmin(axis=1)
            best = scores[np.arange(len(rows)), at]
            goes_on = best < NO_RANK
            over = rows[~goes_on]
            done_ids[over, :width], sizes[over] = ids[~goes_on], width
            rows, ids, scores, at, best = rows[goes_on], ids[goes_on], scores[goes_on], at[goes_on], best[goes_on]
            width -= 1
            every = np.arange(len(rows))
            ids[every, at] = best
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(-1, width)
            if width == 1:
                done_ids[rows, :1], sizes[rows] = ids, 1
                break
            scores = scores[np.arange(width) != at[:, None]].reshape(-1, width - 1)
            left, right = every[at > 0], every[at < width - 1]
            scores[left, at[left] - 1] = self.rank_pairs(ids[left, at[left] - 1], ids[left, at[left]])
            scores[right, at[right]] = self.rank_pairs(ids[right, at[right]], ids[right, at[right] + 1])
        return done_ids, sizes


def merge_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one pre-token of any length."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at an index; end 0: joined away
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        right = end[left]
        if not right or right >= n or end[right] != stop:
            continue
        end[left], end[right] = stop, 0
        if stop < n:
            before[stop] = left
            if (r := ranks.get(piece[left : end[stop]])) is not None:
                heapq.heappush(heap, (r, left, end[stop]))
        if left and (r := ranks.get(piece[before[left] : stop])) is not None:
            heapq.heappush(heap, (r, before[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class ByteVocabulary:
    """Ranks, merges and byte sizes of a vocabulary, with a cache of encoded pre-tokens."""

    def __init__(self, blob: bytes):
        self.ranks = read_ranks(blob)
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.token_sizes = np.zeros(max(self.token_bytes, default=0) + 1, np.uint32)
        self.token_sizes[list(self.token_bytes)] = [len(t) for t in self.token_bytes.values()]
        self.cache = PieceCache(PairMerger(self.ranks).merge)


@lru_cache(maxsize=2)
def vocabulary_of(blob: bytes) -> ByteVocabulary:
    return ByteVocabulary(blob)


def encode_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text; special tokens are ordinary text.

    Returns ``id_column``, ``ids`` (binary: little-endian unsigned 32-bit token
    ids) and ``offsets`` (binary, same layout: the byte of the UTF-8 text at which
    each token starts).  A null or empty text has no tokens; repeated rows are
    encoded each; columns other than the two named are left out.  ``ranks_path``
    is read where this function is called and sent along with the tasks.
    """
    blob = Path(ranks_path).read_bytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(blob)
        for keys, texts in text_chunks(batches):
            pieces, per_text = split_texts(texts)
            ids, counts = vocabulary.cache.encode(pieces)
            ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(per_text)].tolist()
            sizes = vocabulary.token_sizes[ids].astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            bounds = list(zip([0, *ends], ends))
            out_ids = [ids[a:b].tobytes() for a, b in bounds]
            offsets = [(starts[a:b] - starts[a]).astype(np.uint32).tobytes() if b > a else b"" for a, b in bounds]
            yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(out_ids, pa.binary()), pa.array(offsets, pa.binary())], names)

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    names, key_type = [id_column, "ids", "offsets"], arrow_type(rows, id_column)
    return rows.mapInArrow(encode, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, ids binary, offsets binary")


def decode_documents(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: ``id_column`` and ``decoded`` (binary), with all other columns kept.

    Null ids decode to no bytes.  A slice of the ids decodes to the bytes between
    the slice's offsets.
    """
    blob = Path(ranks_path).read_bytes()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary_of(blob).token_bytes
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", np.uint32).tolist())) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    rows = encoded.select(*[c for c in encoded.columns if c != "decoded"])
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", BinaryType())]))
