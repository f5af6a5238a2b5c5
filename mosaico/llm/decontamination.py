"""Documents that hold passages of a benchmark.

A passage is looked for in windows of its own length:

1. A window can only resemble an item if the two share most shingles (five words),
   and a shared shingle says where the window starts. So windows are laid where
   a run of shared shingles begins; text that shares none with the benchmark
   goes no further and is never shuffled. Shingles that several items hold count
   only if they are among the item's rarer half, of which a similar window holds
   some too. A phrase that thousands of items share thus lays no window for each.
2. Windows and items get a 64-bit SimHash of their shingles. Item fingerprints
   are indexed by 32 blocks of two bits. Fingerprints that differ in at most
   31 bits agree in one block, so looking up all blocks misses none of them. Texts
   of the required similarity differ in about ten bits.
3. What the lookup finds is measured exactly: shared shingles over all
   shingles, each weighted by how often it occurs.

A benchmark too large to broadcast is searched for in blocks of items, one after the
other. Each block is one more pass over the documents' shingles, which are then kept,
so the cost grows with the documents times the blocks and no text is ever shuffled
once for each of its shingles.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mosaico.llm.text import cut_lineage, single_spaced

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 32
RADIUS = BLOCKS - 1
MAX_BROADCAST_SHINGLES = 1_000_000


def with_shingles(df: DataFrame, text: str, name: str, shingle: int = SHINGLE) -> DataFrame:
    """``df`` with its text column replaced by ``name``: hashes of the lower-cased
    text's word shingles, in order, repeats included; an empty array for fewer
    words than a shingle, or null."""
    words = F.split(F.ltrim(single_spaced(F.lower(F.coalesce(text, F.lit(""))))), " ")
    # The words are a column of their own: inside the function below they would
    # be cut out of the text again for every shingle.
    starts = F.sequence(F.lit(0), F.size("_words") - shingle)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(shingle)]))
    return (df.withColumn("_words", words)
            .withColumn(name, F.when(F.size("_words") >= shingle, hashes)
                        .otherwise(F.array().cast("array<bigint>")))
            .drop("_words", text))


def simhash(hashes: Column) -> Column:
    """64 bits, each set where more than half of the hashes have it."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def with_bit(bits: Column, n: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, n) == 1))
        return bits.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", one, n))
                              .otherwise(zero))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, with_bit)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of hashes: smaller counts over
    larger counts, summed over all hashes."""
    times = lambda of, h: F.size(F.filter(of, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda s, h: s + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def telling_shingles(items: DataFrame) -> DataFrame:
    """The shingles that lay windows: ``item_key``, ``length`` (the item's shingles),
    ``offset``, ``shingle``, and ``previous``, the one before if it lays windows too."""
    shingles = items.select("item_key", F.size("wanted").alias("length"),
                            F.posexplode("wanted").alias("offset", "shingle"))
    holders = (shingles.select("shingle", "item_key").distinct()
               .groupBy("shingle").agg(F.count("*").alias("holders")))
    item = Window.partitionBy("item_key")
    rarity = F.row_number().over(item.orderBy("holders", "shingle", "offset"))
    kept = (shingles.join(holders, "shingle").withColumn("rarity", rarity)
            .where((F.col("holders") == 1) | (2 * F.col("rarity") <= F.col("length") + 1)))
    before = F.lag(F.struct("offset", "shingle")).over(item.orderBy("offset"))
    return kept.withColumn("before", before).select(
        "item_key", "length", "offset", "shingle",
        F.when(F.col("before.offset") == F.col("offset") - 1, F.col("before.shingle")).alias("previous"))


def similar_windows(hashed: DataFrame, starts: DataFrame, items: DataFrame, similarity: float,
                    radius: int) -> DataFrame:
    """Windows of the texts in ``hashed`` that resemble an item: ``id``, ``item``,
    ``first_word``, ``similarity`` and ``differing_bits``. ``starts`` (see
    ``telling_shingles``) and ``items`` are broadcast."""
    begins_run = ~F.coalesce(F.get("hashes", F.col("at") - 1) == F.col("previous"), F.lit(False))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    # The outer form, as Spark would otherwise test for empty arrays before the
    # words are a column, and cut them out of the text once for every shingle.
    windows = (hashed.select("id", "text_key", "hashes", F.posexplode_outer("hashes").alias("at", "shingle"))
               .join(F.broadcast(starts), "shingle").where(begins_run)
               .select("id", "text_key", "item_key", start.alias("first_word"),
                       F.slice("hashes", start + 1, F.col("length")).alias("window"))
               .dropDuplicates(["id", "text_key", "item_key", "first_word"]))
    windows = windows.withColumn("print", simhash(F.col("window")))

    def blocks(fingerprint: str) -> Column:
        return F.posexplode(F.array(*[
            F.shiftrightunsigned(fingerprint, 2 * i).bitwiseAND(F.lit(3)) for i in range(BLOCKS)]))

    bits = F.bit_count(F.col("print").bitwiseXOR(F.col("wanted_print")))
    indexed = F.broadcast(items).select("*", blocks("wanted_print").alias("block", "value"))
    return (windows.select("*", blocks("print").alias("block", "value"))
            .join(indexed, ["item_key", "block", "value"])
            .where(bits <= radius)
            .dropDuplicates(["id", "text_key", "item_key", "first_word"])
            .withColumn("similarity", weighted_similarity(F.col("window"), F.col("wanted")))
            .where(F.col("similarity") >= similarity)
            .select("id", "item", "first_word", "similarity", bits.alias("differing_bits")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               similarity: float = SIMILARITY, radius: int = RADIUS,
               block_shingles: int = MAX_BROADCAST_SHINGLES) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``,
    ``item_col``, ``first_word`` (where the best window starts, from 0),
    ``similarity`` and ``differing_bits``.

    Items of fewer than five words hold no shingle and are not looked for. Null
    texts match nothing. Rows that repeat an id count as one document; a null id
    is an id. Other columns are not read. Empty tables give an empty result.

    Items are broadcast in blocks of about ``block_shingles`` shingles.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"{BLOCKS} blocks find fingerprints within {RADIUS} bits, not {radius}")
    items = cut_lineage(
        with_shingles(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("_text")),
                      "_text", "wanted")
        .where(F.size("wanted") > 0).distinct()
        .withColumn("wanted_print", simhash(F.col("wanted")))
        .withColumn("item_key", F.xxhash64("item", "wanted")))
    starts = cut_lineage(telling_shingles(items))
    hashed = with_shingles(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")),
                           "_text", "hashes")
    # Texts that share an id keep their windows apart. The key is made before the
    # shingles become rows, once for each text.
    hashed = hashed.withColumn("text_key", F.xxhash64("hashes"))
    n_shingles = items.agg(F.coalesce(F.sum(F.size("wanted")), F.lit(0))).first()[0]
    n_blocks = max(1, -(-n_shingles // block_shingles))
    if n_blocks == 1:
        found = similar_windows(hashed, starts, items, similarity, radius)
    else:
        hashed = cut_lineage(hashed)
        in_block = lambda df, i: df.where(F.pmod("item_key", F.lit(n_blocks)) == i)
        found = reduce(DataFrame.unionByName, [
            cut_lineage(similar_windows(hashed, in_block(starts, i), in_block(items, i), similarity, radius))
            for i in range(n_blocks)])
    best = F.max(F.struct("similarity", (-F.col("differing_bits")).alias("bits"),
                          (-F.col("first_word")).alias("at")))
    return (found.groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col),
                    (-F.col("best.at")).alias("first_word"), "best.similarity",
                    (-F.col("best.bits")).alias("differing_bits")))
