"""Byte-level BPE tokens of texts, and texts of tokens.

A text is split into pre-tokens (words with their leading space, numbers, signs,
white space), each encoded by itself. Most pre-tokens are in the vocabulary as they
are: a minimal perfect hash holds every token in exactly one slot without gaps, so
that one look at one slot settles it. Only the others are put together from
bytes: a linked list of pieces, from whose neighbouring pairs a heap yields the one
of lowest rank to merge next.

The different pre-tokens of a batch are looked up once. Ids and bytes travel as
Arrow arrays, so no Python object is made per token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
# A single space between other characters always starts a pre-token.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
SLICE = 1 << 21
MAX_RECENT = 500_000
KEYS_PER_BUCKET = 4


class PerfectHash:
    """A minimal perfect hash of different byte strings: each has a slot of its own
    in ``0 .. n - 1``.

    Keys are dealt to buckets by one hash. Bucket by bucket, largest first, a
    displacement is searched that puts all its keys into free slots; the last
    buckets hold one key each and store a free slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), max(1, len(keys) // KEYS_PER_BUCKET)
        self.shifts = np.zeros(self.buckets, np.int64)
        hashes = self.hashes(keys)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        members = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        ends = np.cumsum(sizes)
        free = np.ones(self.n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            own = hashes[members[ends[b] - sizes[b]:ends[b]]]
            if len(own) < 2:
                break
            start = 0
            while True:  # try displacements, many at a time
                slots = self.displaced(own[None, :], np.arange(start, start + 64)[:, None])
                fits = free[slots].all(axis=1)
                for i in np.flatnonzero(fits):
                    if len(set(slots[i].tolist())) == len(own):
                        break
                else:
                    start += 64
                    continue
                self.shifts[b] = start + i
                free[slots[i]] = False
                break
        single = np.flatnonzero(sizes == 1)
        self.shifts[single] = -1 - np.flatnonzero(free)[:len(single)]

    @staticmethod
    def hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def displaced(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(20)) % np.uint64(self.n)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of every key; a string that is no key gets some slot as well."""
        hashes = self.hashes(keys)
        shift = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self.displaced(hashes, np.maximum(shift, 0)))


class Vocabulary:
    """The tokens of a rank file, found by bytes or by id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.recent: dict[bytes, list[int]] = {}
        self.hash = PerfectHash(list(ranks))
        self.keys = np.empty(len(ranks), object)
        self.ids = np.zeros(len(ranks), np.int32)
        at = self.hash.slots(list(ranks))
        self.keys[at] = list(ranks)
        self.ids[at] = list(ranks.values())
        by_id = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, pa.binary())

    def lookup(self, pieces: list[bytes]) -> list[Sequence[int]]:
        """Token ids of every pre-token."""
        at = self.hash.slots(pieces)
        wanted = np.empty(len(pieces), object)
        wanted[:] = pieces
        found = (self.keys[at] == wanted).tolist()
        return [[i] if hit else self.merge(p) for p, i, hit in zip(pieces, self.ids[at].tolist(), found)]

    def merge(self, piece: bytes) -> Sequence[int]:
        """``merged``, remembered for short pre-tokens, which recur from batch to batch."""
        ids = self.recent.get(piece)
        if ids is None:
            ids = tuple(merged(piece, self.ranks))  # unlike lists, no work for the garbage collector
            if len(piece) <= 32:
                if len(self.recent) >= MAX_RECENT:
                    self.recent.clear()
                self.recent[piece] = ids
        return ids


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a pre-token, from its bytes up: of all neighbours that form a
    token, those of lowest rank merge first, the leftmost before others."""
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))  # a part's end is the next part's start; 0 once it is merged away
    before = list(range(-1, n))
    pairs = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, left, middle, right = heappop(pairs)
        if end[left] != middle or end[middle] != right:
            continue  # one of the two has merged since
        end[left], end[middle], before[right] = right, 0, left
        if right < n and (rank := rank_of(piece[left:end[right]])) is not None:
            heappush(pairs, (rank, left, right, end[right]))
        if left and (rank := rank_of(piece[before[left]:right])) is not None:
            heappush(pairs, (rank, before[left], left, right))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """A text in slices of about ``size`` characters that never cut a pre-token."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Token ids of every text, as a list array."""
    done, ends, total = [], [0], 0
    pieces, waiting = [], 0

    def flush() -> None:
        nonlocal pieces, waiting
        column = pa.array(pieces, pa.string()).dictionary_encode()
        found = vocabulary.lookup([p.encode() for p in column.dictionary.to_pylist()])
        tokens = pa.array(found, pa.list_(pa.int32())).take(column.indices)
        done.append(tokens.flatten())
        starts = tokens.offsets.to_numpy()
        for i, n_pieces in marks:
            ends[i + 1] = total + int(starts[n_pieces])
        pieces, waiting = [], 0
        marks.clear()

    marks: list[tuple[int, int]] = []
    for i, text in enumerate(texts):
        ends.append(0)
        for part in slices(text.as_py() or ""):
            pieces += SPLIT.findall(part)
            waiting += len(part)
            if waiting >= SLICE:
                flush()
                total = sum(map(len, done))
        marks.append((i, len(pieces)))
    flush()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(done))


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each list of token ids stands for. Tokens lie one after the
    other in Arrow's memory, so whole texts are cut from it at their ends."""
    tokens = vocabulary.tokens.take(ids.values)
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    _, starts, data = tokens.buffers()
    starts = np.frombuffer(starts, np.int32) if starts else np.zeros(1, np.int32)
    ends = starts[ids.offsets.to_numpy()] if len(tokens) else np.zeros(len(ids) + 1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data or pa.py_buffer(b"")])


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text, whole: special tokens are ordinary text, and null and
    empty texts have none."""
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, vocabulary)
    # Spark would otherwise run it again for each use of its result.
    return of.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes of a text's token ids. No id may be null or unknown."""
    @F.arrow_udf("binary")
    def of(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, vocabulary)
    return of(ids)
