"""Byte-level BPE: text to token ids and back, with a rank file of a public tokenizer.

A text is split by a pattern into pre-tokens.  A minimal perfect hash finds the pre-tokens that
are vocabulary entries as they stand.  The others start as single bytes in a linked list, whose
neighbours are merged in the order of their ranks, which a heap yields.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame

from ledgerflow.llm.rows import per_text

#: How GPT-2-style vocabularies split text: contractions, words, numbers, signs, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The characters with Unicode's White_Space property, as a character class.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A pre-token never runs from other characters into white space, so a text can be cut there.
WORDS = rf"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+"
#: Words, and pre-tokens, whose ids a task remembers before it starts to remember anew.
REMEMBERED = 300_000
#: Longer ones are not remembered: text without spaces can be one word for each paragraph.
LONGEST = 64

_MASK = (1 << 64) - 1


def _slot(code: int, seed: int, size: int) -> int:
    mixed = ((code ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & _MASK
    return (mixed >> 32) % size


class PerfectHash:
    """Maps each of n distinct keys to its own slot among n, and any other key to none.

    Keys fall into small groups by their hash.  Each group, the largest first, gets the first
    seed that sends all its keys to free slots; a group of one gets a free slot outright.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.seeds = [0] * (self.size // 2 + 1)
        self.keys: list[bytes | None] = [None] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            code = xxhash.xxh64_intdigest(key)
            groups.setdefault(code % len(self.seeds), []).append((code, key))
        ordered = sorted(groups.items(), key=lambda item: -len(item[1]))
        for number, members in ordered:
            if len(members) == 1:
                continue
            seed = 1
            while True:
                slots = {_slot(code, seed, self.size) for code, _ in members}
                if len(slots) == len(members) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[number] = seed
            for code, key in members:
                self.keys[_slot(code, seed, self.size)] = key
        free = (slot for slot in range(self.size) if self.keys[slot] is None)
        for number, members in ordered:
            if len(members) == 1:
                slot = next(free)
                self.seeds[number] = -slot - 1
                self.keys[slot] = members[0][1]

    def find(self, key: bytes) -> int:
        """The key's slot, or -1."""
        if not self.size:
            return -1
        code = xxhash.xxh64_intdigest(key)
        seed = self.seeds[code % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else _slot(code, seed, self.size)
        return slot if self.keys[slot] == key else -1


class Vocabulary:
    """Token bytes with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.rank_at = [ranks[key] for key in self.whole.keys]
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.all_bytes = np.frombuffer(b"".join(tokens.values()), "u1")
        self.length = np.zeros(max(tokens, default=0) + 1, "i8")
        self.length[list(tokens)] = [len(token) for token in tokens.values()]
        self.start = np.cumsum(self.length) - self.length

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Reads a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        slot = self.whole.find(piece)
        return [self.rank_at[slot]] if slot >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merges neighbouring parts, the lowest rank first and the leftmost of equals."""
        rank_of, size = self.ranks.get, len(piece)
        end = list(range(1, size + 1))  # where the part that starts here ends
        before = list(range(-1, size))  # where the part before it starts
        joined = [rank_of(piece[i : i + 2], -1) for i in range(size)]  # rank of it and the next part as one; -1: none
        joined[-1] = -1
        heap = [rank * size + i for i, rank in enumerate(joined) if rank >= 0]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if joined[start] != rank:
                continue  # one of its two parts has changed since
            middle = end[start]
            stop = end[start] = end[middle]
            joined[middle] = joined[start] = -1
            if stop < size:
                before[stop] = start
                rank = joined[start] = rank_of(piece[start : end[stop]], -1)
                if rank >= 0:
                    heappush(heap, rank * size + start)
            if start:
                left = before[start]
                rank = joined[left] = rank_of(piece[left:stop], -1)
                if rank >= 0:
                    heappush(heap, rank * size + left)
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start : end[start]]])
            start = end[start]
        return ids

    def encoder(self) -> Callable[[bytes], bytes]:
        """A function from a text's UTF-8 bytes to its ids as little-endian 32-bit integers."""
        words, split = re.compile(WORDS).findall, regex.compile(SPLIT).findall
        known: dict[str, bytes] = {}

        @lru_cache(REMEMBERED)
        def encode_piece(piece: str) -> bytes:
            ids = self.encode_piece(piece.encode())
            return pack(f"<{len(ids)}I", *ids)

        def encode(text: bytes) -> bytes:
            found = words(text.decode("utf-8", "replace"))
            if len(known) > REMEMBERED:
                known.clear()
            new = set(found).difference(known)
            for word in new:
                known[word] = b"".join(map(encode_piece if len(word) <= LONGEST else encode_piece.__wrapped__, split(word)))
            ids = b"".join(map(known.__getitem__, found))
            for word in new:
                if len(word) > LONGEST:
                    del known[word]
            return ids

        return encode

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes, from ids as the encoder gives them."""
        tokens = np.frombuffer(ids, "<u4")
        length = self.length[tokens]
        shift = self.start[tokens] - (np.cumsum(length) - length)
        return self.all_bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``token_ids``, an array of integers.

    A null or empty text has an empty array.  The vocabulary, whose size is fixed by its file,
    is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make() -> Callable[[bytes], tuple]:
        to_ids = shared.value.encoder()
        return lambda text: (np.frombuffer(to_ids(text), "<u4").astype("i4"),)

    return per_text(docs, make, "token_ids array<int>", id_col, text_col)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids again, and gives the digests of both.

    One row for each row of ``docs``: its id, ``n_tokens``, ``ids_sha256`` of the ids as
    little-endian 32-bit integers and ``decoded_sha256`` of the decoded bytes, in lowercase
    hex.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make() -> Callable[[bytes], tuple]:
        to_ids, to_text = shared.value.encoder(), shared.value.decode

        def digests(text: bytes) -> tuple:
            ids = to_ids(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(to_text(ids)).hexdigest()

        return digests

    return per_text(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)
