"""Byte-level BPE encoding and decoding by a rank file.

A text is cut into pre-tokens. One that is itself in the vocabulary is found
by a minimal perfect hash; any other is merged pair by pair, lowest rank
first, with a heap over linked bytes. Workers remember the ids of pieces they
have seen, up to a fixed number.

Defined results: a null text encodes like an empty one, to no ids; ids never
depend on other rows; other columns are kept, and an input column named like
an added one is replaced.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# Pieces of text whose ids a worker remembers.
REMEMBERED = 600_000
# Texts encoded before their ids are sent on.
BATCH_ROWS = 500
# A space before a visible character always starts a new pre-token.
_INNER_SPACE = regex.compile(r" (?=\S)")
_OTHER_SPACE = regex.compile(r" (?!\S)")


class PerfectHash:
    """Minimal perfect hash from the byte strings of a vocabulary to their ids.

    Keys fall into buckets; the fullest buckets first choose a seed that sends
    all their keys to free slots. There are as many slots as keys, and a slot
    keeps its key, so foreign strings are told apart.
    """

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.size = max(1, len(vocabulary))
        buckets: list[list[bytes]] = [[] for _ in range(self.size)]
        for key in vocabulary:
            buckets[self._slot(key, 0)].append(key)
        self.seeds = [0] * self.size
        self.keys: list[bytes | None] = [None] * self.size
        self.ids = [-1] * self.size
        order = sorted(range(self.size), key=lambda b: -len(buckets[b]))
        free = iter(range(self.size))
        for bucket in order:
            keys = buckets[bucket]
            if not keys:
                break
            if len(keys) == 1:
                slots = [next(slot for slot in free if self.keys[slot] is None)]
                self.seeds[bucket] = -1 - slots[0]
            else:
                seed = 1
                while True:
                    slots = [self._slot(key, seed) for key in keys]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[bucket] = seed
            for key, slot in zip(keys, slots):
                self.keys[slot] = key
                self.ids[slot] = vocabulary[key]

    def _slot(self, key: bytes, seed: int) -> int:
        return xxhash.xxh64_intdigest(key, seed) % self.size

    def get(self, key: bytes) -> int:
        """The id of ``key``, or -1."""
        seed = self.seeds[self._slot(key, 0)]
        slot = -1 - seed if seed < 0 else self._slot(key, seed)
        return self.ids[slot] if self.keys[slot] == key else -1


class Merges:
    """The pairs of tokens that merge, by the rank of what they make."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = [ranks.get(bytes([value]), -1) for value in range(256)]
        self.span = max(ranks.values(), default=-1) + 1
        self.pairs = {ranks[token[:cut]] * self.span + ranks[token[cut:]]: rank
                      for token, rank in ranks.items() for cut in range(1, len(token))
                      if token[:cut] in ranks and token[cut:] in ranks}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary as a whole.

        The heap holds rank and place of each pair that can merge, in one
        number; an entry whose pair has changed since is passed over.
        """
        ids = list(map(self.bytes.__getitem__, piece))
        if -1 in ids:
            raise ValueError("the rank file lacks a single byte that the text holds")
        find, span, size = self.pairs.get, self.span, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [find(left * span + right) for left, right in zip(ids, ids[1:])]
        heap = [rank * size + at for at, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = divmod(heapq.heappop(heap), size)
            other = after[at]
            if ids[at] < 0 or other >= size or find(ids[at] * span + ids[other]) != rank:
                continue
            ids[at], ids[other] = rank, -1
            after[at] = beyond = after[other]
            if beyond < size:
                before[beyond] = at
                if (new := find(rank * span + ids[beyond])) is not None:
                    heapq.heappush(heap, new * size + at)
            if (prior := before[at]) >= 0 and (new := find(ids[prior] * span + rank)) is not None:
                heapq.heappush(heap, new * size + prior)
        return [value for value in ids if value >= 0]


class Vocabulary:
    """Tokens by rank, with the perfect hash and the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.pattern = pattern
        self._encoder: Encoder | None = None
        self.whole = PerfectHash(ranks)
        self.merges = Merges(ranks)
        self.tokens = [b""] * self.merges.span
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encoder(self) -> Encoder:
        """The encoder of this process; what it remembers serves all its tasks."""
        if self._encoder is None:
            self._encoder = Encoder(self)
        return self._encoder


class Encoder(dict):
    """Ids of pieces that follow a space, as int32 bytes, computed when first asked for.

    It refers to parts of the vocabulary only, so that both leave a worker's
    memory as soon as Spark drops the vocabulary there.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.find, self.merge = vocabulary.whole.get, vocabulary.merges.merge
        self.split = regex.compile(vocabulary.pattern).findall

    def piece(self, text: str) -> bytes:
        """Ids of a text that starts with a pre-token and ends with one."""
        return b"".join(self.token(part.encode()) for part in self.split(text))

    def token(self, token: bytes) -> bytes:
        """Ids of one pre-token."""
        whole = self.find(token)
        return array("i", self.merge(token) if whole < 0 else (whole,)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = self.token(b" " + piece.encode())
        elif piece[:-1].isalpha() and piece[-1] in ".,;:!?":
            ids = self[piece[:-1]] + self.token(piece[-1].encode())
        else:
            ids = self.piece(" " + piece)
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode_bytes(self, text: str | None) -> bytes:
        """Ids of a text, as int32 bytes."""
        if not text:
            return b""
        pieces = _INNER_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return self.piece(pieces[0]) + b"".join(map(self.__getitem__, pieces[1:]))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), np.int32)


def read_vocabulary(path: str, pattern: str) -> Vocabulary:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines if line.strip())}
    return Vocabulary(ranks, pattern)


def share_vocabulary(docs: DataFrame, path: str, pattern: str) -> Broadcast:
    """The vocabulary for every executor; its size is that of the rank file."""
    return docs.sparkSession.sparkContext.broadcast(read_vocabulary(path, pattern))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that long texts do not fill a worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _offsets(values: list[bytes], width: int) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, values)]) // width, pa.int32())


def _encoded(batches: Iterator[pa.RecordBatch], place: int,
             vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches with the ids of the text column at ``place``."""
    encode_text = vocabulary.encoder().encode_bytes
    for part in _parts(batches):
        found = [encode_text(text.as_py()) for text in part.column(place)]
        values = pa.array(np.frombuffer(b"".join(found), np.int32))
        yield part.append_column("ids", pa.ListArray.from_arrays(_offsets(found, 4), values))


def _decoded(batches: Iterator[pa.RecordBatch], place: int,
             vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches with the bytes that the ids column at ``place`` stands for."""
    token = vocabulary.tokens.__getitem__
    for part in _parts(batches):
        texts = [b"" if ids.values is None else
                 b"".join(map(token, ids.values.to_numpy(zero_copy_only=False).tolist()))
                 for ids in part.column(place)]
        yield part.append_column("decoded", pa.array(texts, pa.binary()))


_IDS = StructField("ids", ArrayType(IntegerType()))
_DECODED = StructField("decoded", BinaryType())


def encode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``."""
    kept = docs.drop("ids")
    place = kept.columns.index("text")
    return kept.mapInArrow(lambda batches: _encoded(batches, place, vocabulary.value),
                           StructType([*kept.schema, _IDS]))


def decode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``ids`` stand for (null: none)."""
    kept = docs.drop("decoded")
    place = kept.columns.index("ids")
    return kept.mapInArrow(lambda batches: _decoded(batches, place, vocabulary.value),
                           StructType([*kept.schema, _DECODED]))


def round_trip(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, made from the ids in the same worker.

    One worker for both steps holds the vocabulary once for each task.
    """
    kept = docs.drop("ids", "decoded")
    place, ids = kept.columns.index("text"), len(kept.columns)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, place, vocabulary.value), ids, vocabulary.value)

    return kept.mapInArrow(both, StructType([*kept.schema, _IDS, _DECODED]))
