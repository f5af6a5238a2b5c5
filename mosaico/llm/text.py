"""What every text operator here calls a word, and small shared steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.session import shared_root

# A word is a run of characters other than these. ``bytes.split()`` cuts UTF-8
# text at exactly the same places.
WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def single_spaced(text: Column) -> Column:
    """The words of a text with one space before each; null stays null.

    Plain replacements cost a fraction of a regular expression that matches
    every word; the only expression here matches runs of spaces, which are rare.
    """
    spaced = F.concat(F.lit(" "), text)
    for white in WHITE[1:]:
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return F.rtrim(F.regexp_replace(spaced, " {2,}", " "))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the landed corpus."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps
    reread it and a lost executor repeats none of the work before it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores in front, so that no column of ``df`` has them."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out
