"""Encoding, packing and counting tokens against the tokenizer libraries and brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fleetflow.llm import byte_bpe, packing, token_counts
from tests.llm.rows import by_id, documents, odd_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_library_and_decode_back(spark):
    path = file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    token = {rank: piece for piece, rank in ranks.items()}
    found = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark), path), path))
    for number, text in enumerate(odd_texts()):
        row, text = found[number], text or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        starts = np.frombuffer(row.offsets, "<u4").tolist()
        assert all(text.encode()[at:].startswith(token[i]) for at, i in zip(starts, ids))


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark):
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    pieces = packing.document_pieces(documents(spark), file("word_bpe_49k.json"), length=64)
    rows = packing.pack_pieces(pieces, ["doc_id", "piece"], length=64, open_bins=4).collect()
    texts = odd_texts()
    for number, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == list(range(0, len(ids), 64))
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [at for at, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]] and sum(n for _, n in inside) <= 64


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = packing.OpenBins(10, 1)
    assert [bins.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]


def test_trie_counts_equal_the_best_segmentation(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -9.0, "c": -1.0, "bca": -2.0}
    trie = token_counts.TokenTrie(scores)

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        options = [(best(word[n:]), scores[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in scores]
        return max((score + own, count + 1) for (score, count), own in options)

    for word in ("a", "ab", "abc", "abca", "abcabca", "ccab", "bcabca"):
        assert trie.count(word) == best(word)[1]
    assert trie.count("é") == 2 and math.isfinite(trie.outside)
    found = by_id(token_counts.count_tokens(documents(spark), file("piece_bpe_32k.model")))
    assert found[6].n_tokens == found[7].n_tokens == 0 < found[9].n_tokens


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert byte_bpe.encode_documents(none, file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack_pieces(packing.document_pieces(none, file("word_bpe_49k.json")), ["doc_id", "piece"]).count() == 0
    assert token_counts.count_tokens(none, file("piece_bpe_32k.model")).count() == 0
