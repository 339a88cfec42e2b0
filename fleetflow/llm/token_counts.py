"""Count the tokens that texts have under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetflow.llm.batches import arrow_type, text_chunks

WORD_START = "▁"
TRIE_NODES = 500_000
CACHED_WORDS = 1_000_000


def read_pieces(model: bytes) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece model.

    A model without probabilities lists its pieces by rank, from which Zipf's law
    gives them.
    """
    from sentencepiece import SentencePieceProcessor

    reader = SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(reader.get_piece_size()) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))]
    scores = {reader.id_to_piece(i): reader.get_score(i) for i in plain}
    if scores and all(score == int(score) for score in scores.values()):
        scores = {piece: -math.log(2 - score) for piece, score in scores.items()}
    return scores


class TokenTrie:
    """A trie of pre-tokens that holds, at each node, the best score of its prefix and the tokens that reach it.

    A prefix shared by many pre-tokens is scored once.  A character outside the vocabulary counts
    one token for each of its bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.outside = min(scores.values(), default=0.0) - 1
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Tokens in the likeliest segmentation of a pre-token."""
        if len(self.children) > TRIE_NODES:
            self.clear()
        path = [0]
        for end, character in enumerate(word, 1):
            node = self.children[path[-1]].get(character)
            if node is None:
                node = self._add(word, end, path)
            path.append(node)
        return self.tokens[path[-1]]

    def _add(self, word: str, end: int, path: list[int]) -> int:
        best, tokens = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None and self.best[path[start]] + score > best:
                best, tokens = self.best[path[start]] + score, self.tokens[path[start]] + 1
        if word[end - 1] not in self.scores:
            size = len(word[end - 1].encode("utf-8", "replace"))
            if self.best[path[-1]] + size * self.outside > best:
                best, tokens = self.best[path[-1]] + size * self.outside, self.tokens[path[-1]] + size
        node = len(self.children)
        self.children[path[-1]][word[end - 1]] = node
        self.children.append({})
        self.best.append(best)
        self.tokens.append(tokens)
        return node


@lru_cache(maxsize=2)
def _counter(model: bytes) -> tuple[TokenTrie, dict[bytes, int]]:
    return TokenTrie(read_pieces(model)), {}


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of every whole text under a SentencePiece vocabulary read as a unigram model.

    Each distinct word is scored once per task.  A null or empty text has no tokens;
    repeated rows are counted each; columns other than the two named are left out.
    """
    model = Path(model_path).read_bytes()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = _counter(model)
        for ids, texts in text_chunks(batches):
            words = [text.encode("utf-8", "replace").split() for text in texts]
            flat = [w for of_text in words for w in of_text]
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in sorted(set(flat).difference(known)):
                known[word] = trie.count(WORD_START + word.decode())
            totals = np.concatenate([[0], np.cumsum(np.fromiter(map(known.__getitem__, flat), np.int64, len(flat)))])
            sizes = np.array([len(w) for w in words], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(sizes), pa.array(totals[ends] - totals[ends - sizes])], names)

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    names, id_type = [id_column, "n_words", "n_tokens"], arrow_type(rows, id_column)
    return rows.mapInArrow(count, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_words bigint, n_tokens bigint")
