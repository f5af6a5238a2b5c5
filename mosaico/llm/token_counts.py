"""Token totals by source, language and tokenizer, kept current by deltas.

Totals are never recounted. Every change to the corpus is a signed row: an
insert adds a document's tokens, a delete takes them away, a revised text takes
the old count away and adds the new one. A batch of signed rows is summed per
source, language and tokenizer version, and the sums are committed under the
batch's name. The total is the sum over all batches.

A batch can be committed any number of times and counts once: every attempt
writes its own folder, whose sums appear as one file or not at all, and readers
take one attempt of each batch.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, docs bigint, tokens bigint, batch string, attempt string"
# The split pattern that the byte-level vocabularies were made with.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Tokens of a text under the rank file ``vocabulary``, which every executor
    has at that path. Null texts have none; special tokens are ordinary text."""
    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(vocabulary)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")
    return of(text)


def signed_changes(before: DataFrame, after: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What turns counted documents ``before`` into ``after`` (both ``id_col``,
    ``source``, ``lang``, ``tokenizer``, ``tokens``): one row of sign -1 for each
    that went or changed, one of sign +1 for each that came or changed."""
    columns = [id_col, *GROUP, "tokens"]
    gone = before.select(columns).exceptAll(after.select(columns)).withColumn("sign", F.lit(-1))
    new = after.select(columns).exceptAll(before.select(columns)).withColumn("sign", F.lit(1))
    return gone.unionByName(new)


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add signed rows (``source``, ``lang``, ``tokenizer``, ``tokens``, ``sign``)
    to the totals below ``store`` as ``batch``. Null groups are groups; an
    empty batch changes nothing."""
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*GROUP).agg(F.sum("sign").cast("bigint").alias("docs"),
                                       F.sum(F.col("tokens") * F.col("sign")).alias("tokens"))
    (sums.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt)).coalesce(1)
     .write.parquet(f"{store.rstrip('/')}/attempt-{attempt}/sums.parquet"))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed
    batches; groups that came to nothing are left out."""
    sums = spark.read.schema(SUMS).parquet(f"{store.rstrip('/')}/attempt-*/sums.parquet")
    one = sums.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (sums.join(one, ["batch", "attempt"]).groupBy(*GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where((F.col("docs") != 0) | (F.col("tokens") != 0)))
