"""Near-duplicate documents by SimHash, found through Golay-code keys.

Each text becomes a 64-bit SimHash of its word shingles. Two texts are linked
when their fingerprints differ in at most four bits, and linked texts form
groups. Comparing all pairs is out of the question, so every fingerprint gets
about a hundred keys, chosen so that two linked fingerprints always share one:

* The binary Golay code of length 23 is perfect: every 23-bit word lies within
  three bits of exactly one codeword. Two words that differ in at most two bits
  have a word between them, one bit from each, and that word's codeword is
  within four bits of both. So the codewords within four bits (one, or six for
  words at distance three from their own) are keys that the two words share.
* The fingerprint is read as two 23-bit segments and an 18-bit rest. With four
  errors in all, these cases cover every way they can fall:

  - both segments have at most two and the rest at most two: the segments share
    a codeword each, and one third of the rest is equal;
  - the rest has three or four: one segment is equal, the other shares a codeword;
  - one segment has three or four, the other none: that one and one half of the
    rest are equal;
  - one segment has three, the other one: the other shares a codeword, and the
    rest is equal.

  Every key holds 30 bits or more, so that unrelated texts seldom share one even
  among billions.

Shared keys only propose a link; the bit distance decides it. Texts with the
same fingerprint are reduced to one row before any keys are made, so a text
copied a million times costs one row. Under each key only as many links are kept
as it takes to hold its linked fingerprints together, so a large group of near
copies costs about one link for each of its fingerprints and key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mosaico.llm.text import cut_lineage
from mosaico.operators.graph import connected_components

MAX_DISTANCE = 4  # what the Golay keys guarantee
CROWD = 2_000  # fingerprints under one key that are compared with each other
SEGMENT = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())],
                      dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # bounded memory for very long texts
        block = hashes[at:at + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit number.

    Letters A-Z are lower-cased; a text of fewer than ``shingle`` words is one
    shingle; a null text or one without words gives 0.
    """
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts],
                                  dtype=np.uint64).view(np.int64))
    return of(text)


@cache
def nearby_errors() -> tuple[np.ndarray, np.ndarray]:
    """For every syndrome of the Golay code, the error patterns of at most four
    bits that have it: a table of six columns, and how many are in use."""
    patterns = np.array([sum(1 << i for i in bits) for n in range(5)
                         for bits in combinations(range(SEGMENT), n)], dtype=np.int64)
    table = np.zeros((1 << 11, 6), dtype=np.int64)
    used = np.zeros(1 << 11, dtype=np.int64)
    # Patterns come by weight: a pattern of four bits is only added next to one of three.
    weight = np.bitwise_count(patterns)
    lightest = np.full(1 << 11, 9)
    for p, s, w in zip(patterns.tolist(), syndrome(patterns).tolist(), weight.tolist()):
        lightest[s] = min(lightest[s], w)
        table[s, used[s]] = p
        used[s] += 1
    return table, used


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, read as polynomials, by the generator."""
    rest = words.copy()
    for bit in range(SEGMENT - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords within four bits of 23-bit words: an
    array of six columns, and a mask of those in use."""
    table, used = nearby_errors()
    s = syndrome(words)
    return (words[:, None] ^ table[s]) >> 11, np.arange(6) < used[s][:, None]


def fuzzy_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; two within four bits of each other share one."""
    fp = fingerprints.view(np.uint64)
    a = (fp & 0x7FFFFF).astype(np.int64)
    b = (fp >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.int64)
    rest = (fp >> np.uint64(46)).astype(np.int64)
    (ia, ua), (ib, ub) = codeword_indices(a), codeword_indices(b)
    both = (ia[:, :, None] << 12 | ib[:, None, :]).reshape(len(fp), 36)
    both_in_use = (ua[:, :, None] & ub[:, None, :]).reshape(len(fp), 36)
    always = np.ones((len(fp), 1), bool)
    found = [(both << 6 | (rest >> shift & 0x3F)[:, None], both_in_use) for shift in (0, 6, 12)]
    for exact, near, in_use, other, other_in_use in ((a, ia, ua, ib, ub), (b, ib, ub, ia, ua)):
        found += [((exact << 9 | half)[:, None], always) for half in (rest & 0x1FF, rest >> 9)]
        found += [(exact[:, None] << 12 | other, other_in_use), (near << 18 | rest[:, None], in_use)]
    keys = [kind << 44 | k for kind, (k, _) in enumerate(found)]
    valid = [in_use for _, in_use in found]
    every, use = np.concatenate(keys, axis=1), np.concatenate(valid, axis=1)
    return [k[u] for k, u in zip(every, use)]


def spanning_links(fingerprints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that join what all such pairs join, at
    most one for each fingerprint.

    This is Prim's shortest spanning tree. Short links come first, and among
    those the one with the smallest end, so that fingerprints that meet under
    many keys are mostly given the same links under each.
    """
    left = np.unique(fingerprints).view(np.uint64)
    at, left = left[0], left[1:]
    shortest, via = np.full(len(left), np.inf), np.zeros(len(left), np.uint64)
    links = []
    while len(left):
        bits = np.bitwise_count(left ^ at)
        length = np.where(bits <= max_distance, bits + np.minimum(left, at) / 2.0**65, np.inf)
        via = np.where(length < shortest, at, via)
        shortest = np.minimum(length, shortest)
        i = shortest.argmin()
        at = left[i]
        if shortest[i] < np.inf:
            links.append(tuple(sorted((int(via[i].view(np.int64)), int(at.view(np.int64))))))
        left, shortest, via = (np.delete(x, i) for x in (left, shortest, via))
    return links


def links_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` for fingerprints of any density: two of them are within
    ``max_distance`` bits when some value lies half-way, so each is listed under
    all values around it, and those under one value are linked to one of them."""
    near, far = max_distance // 2, (max_distance + 1) // 2
    changes = np.array([sum(1 << i for i in bits) for n in range(far + 1)
                        for bits in combinations(range(64), n)], dtype=np.uint64).view(np.int64)

    @F.pandas_udf("array<bigint>")
    def around(fp: pd.Series) -> pd.Series:
        return pd.Series([x ^ changes for x in fp.to_numpy(dtype=np.int64)])

    listed = fingerprints.select("fingerprint", F.explode(around("fingerprint")).alias("value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value")))
    hubs = (listed.groupBy("value")
            .agg(F.min(F.when(distance <= near, F.col("fingerprint"))).alias("a"), F.count("*").alias("n"))
            .where((F.col("n") > 1) & F.col("a").isNotNull()).drop("n"))
    return (listed.join(hubs, "value").where(F.col("a") != F.col("fingerprint"))
            .select(F.least("a", "fingerprint").alias("a"), F.greatest("a", "fingerprint").alias("b"))
            .distinct())


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
               crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between the distinct values in column ``fingerprint``.

    Each link spans at most ``max_distance`` (up to 4) bits, and the links join
    exactly what all such pairs would join. Their number grows with the
    fingerprints, not with the pairs: a key gives fewer links than it has
    fingerprints, and those under a key with more than ``crowd`` of them are
    linked by ``links_by_midpoint`` instead.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find links within {MAX_DISTANCE} bits, not {max_distance}")

    @F.pandas_udf("array<bigint>")
    def keys(fp: pd.Series) -> pd.Series:
        return pd.Series(fuzzy_keys(fp.to_numpy(dtype=np.int64)))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(g, max_distance)] for g in groups])

    # A fingerprint is a few bytes and gives about a hundred keys, so rows are dealt to
    # as many tasks as a shuffle has before the keys are made.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut_lineage(fingerprints.repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode(keys("fingerprint")).alias("key")))
    crowded = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("n"))
                          .where(F.col("n") > crowd).select("key"))
    shared = (keyed.join(crowded, "key", "left_anti")
              .groupBy("key").agg(F.collect_list("fingerprint").alias("group"))
              .where(F.size("group") > 1))
    linked = shared.select(F.explode(links("group")).alias("link")).select("link.a", "link.b")
    dense = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    return linked.unionByName(links_by_midpoint(dense, max_distance)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (signed 64 bits)
    and ``component_id``, the smallest id among all texts reachable over links.

    Other columns of ``docs`` are not read, whatever their names. Texts without
    words have fingerprint 0 and link like any other. Rows that repeat an id are
    each answered; a null id gets a component like any other row and is never
    the smallest unless its component has no other id. An empty table gives an
    empty result.
    """
    prints = cut_lineage(docs.select(
        F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = cut_lineage(near_links(distinct, max_distance))
    ends = links.select(F.explode(F.array("a", "b")).alias("fingerprint"),
                        F.struct("a", "b").alias("link"))
    labels = connected_components(ends.select("fingerprint").distinct(), ends, ["fingerprint"])
    labels = labels.select("fingerprint", F.col("label.fingerprint").alias("group"))
    grouped = distinct.join(labels, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
