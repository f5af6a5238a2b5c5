"""Recurring lines across documents, found with a log-template tree.

Boilerplate often differs in a field or two (a date, a name, a page number), so
comparing whole lines misses it. As in log parsing, lines go down a tree of
fixed depth: first by their number of tokens, then by their leading tokens with
digits masked. Each token of a line is weighed by how many documents of the leaf
have it at that place. The most frequent tokens that make up ``CONSTANT_SHARE`` of
the line are its constants, with all others as frequent as the rarest of them; the
rest are variable fields. Lines with the same constants share a template. Frequency
is compared within a line only, so neither the size of the corpus nor other
templates in the leaf turn the values of a field into constants.

In a short line any word may be the content: sentences that differ in one word are no
boilerplate. So a line with fewer than ``MIN_CONSTANTS`` constants may vary only in
tokens with digits, and all its other tokens are constants.

Digits are masked in lines that consist mostly of tokens without any. In others,
like the rows of a table, numbers are the content and compared as they are.

A template found in many documents is dropped from all of them but the one with
the smallest id, so that a text repeated as a whole survives once.

Only hashes are shuffled until the texts are put together again. A leaf or a
template may hold any share of the lines: both are only ever counted, in sums
that Spark combines before it shuffles. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mosaico.llm.text import cut_lineage, free_names

LEADING = 3
MIN_DOCS = 5
CONSTANT_SHARE = 0.8
MIN_CONSTANTS = 8
SALTS = 16


def leaf_of(line: Column) -> Column:
    """Hash of the path down the tree: token count, then leading tokens."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    lead = F.regexp_replace(F.substring_index(line, " ", LEADING), "[0-9]+", "0")
    return F.xxhash64(spaces, lead)


def masked_tokens(line: Column) -> Column:
    """The tokens of a line, with digits masked if most tokens have none."""
    tokens = F.split(line, " ", -1)
    masked = F.split(F.regexp_replace(line, "[0-9]+", "0"), " ", -1)
    numbers = F.size(F.filter(masked, lambda t: F.contains(t, F.lit("0"))))
    return F.when(2 * numbers < F.size(tokens), masked).otherwise(tokens)


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_docs: int = MIN_DOCS, constant_share: float = CONSTANT_SHARE) -> DataFrame:
    """The lines to drop: ``id`` and ``line`` (the line's hash)."""
    lines = docs.select(F.col(id_col).alias("id"), F.explode(
        F.array_distinct(F.split(F.col(text_col), "\n", -1))).alias("text"))
    lines = lines.where(F.trim("text") != "").select(
        "id", "text", leaf_of(F.col("text")).alias("leaf"), F.xxhash64("text").alias("line"))
    seen = cut_lineage(lines.drop("text"))

    counts = seen.groupBy("leaf", "line").agg(F.count("*").alias("docs"))
    busy = (counts.groupBy("leaf").agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).select("leaf"))
    # One text for each different line of a busy leaf. The lines of a leaf are spread
    # over several tasks, as one may hold any share of them.
    busy = cut_lineage(busy).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    texts = (lines.withColumn("salt", F.pmod("line", F.lit(SALTS)).cast("int")).join(busy, ["leaf", "salt"])
             .groupBy("leaf", "line").agg(F.count("*").alias("docs"), F.first("text").alias("text")))
    # How many tokens have to be constant; the product may lie just above a whole number.
    needed = F.greatest(F.ceil(F.col("n") * constant_share - 1e-9), F.lit(1)).cast("int")
    fixed = lambda token: (F.col("needed") < MIN_CONSTANTS) & ~token.rlike("[0-9]")
    tokens = cut_lineage(
        texts.select("leaf", "line", "docs", masked_tokens(F.col("text")).alias("tokens"))
        .withColumn("n", F.size("tokens")).withColumn("needed", needed)
        .select("leaf", "line", "docs", "needed", F.size(F.filter("tokens", fixed)).alias("n_fixed"),
                F.posexplode("tokens").alias("at", "token"))
        .select("leaf", "line", "docs", "needed", "n_fixed", fixed(F.col("token")).alias("fixed"),
                F.xxhash64("at", "token").alias("token")))
    frequent = (tokens.groupBy("leaf", "token").agg(F.sum("docs").alias("times"))
                .where(F.col("times") >= min_docs))
    constants = F.filter("found", lambda x: x["fixed"] | (x["times"] >= F.get("found", F.col("needed") - 1)["times"]))
    templates = (tokens.drop("docs").join(frequent, ["leaf", "token"])
                 .groupBy("leaf", "line", "needed", "n_fixed")
                 .agg(F.sort_array(F.collect_list(F.struct("times", "token", "fixed")), asc=False).alias("found"))
                 .where((F.size("found") >= F.col("needed"))
                        & (F.size(F.filter("found", lambda x: x["fixed"])) == F.col("n_fixed")))
                 .select("line", F.xxhash64("leaf", constants).alias("template")))
    placed = cut_lineage(seen.select("id", "line").join(templates, "line"))
    recurring = (placed.groupBy("template", "id").agg(F.lit(1).alias("one"))
                 .groupBy("template").agg(F.count("*").alias("docs"), F.min("id").alias("keeper"))
                 .where(F.col("docs") >= min_docs)
                 .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")  # a template may be in any share of the documents
    return (placed.withColumn("salt", salt).join(recurring, ["template", "salt"]).where(F.col("id") != F.col("keeper"))
            .select("id", "line").distinct())


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_docs: int = MIN_DOCS, constant_share: float = CONSTANT_SHARE) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``, and
    ``lines_dropped``, how many went (it replaces a column of that name).

    Lines end at ``\\n``; the others keep their order and form. Blank lines are
    never dropped. A null text stays null; a text that loses every line becomes
    empty and its row stays. Rows that repeat an id lose the same lines and count
    as one document; a row with a null id loses none. An empty table stays empty.
    """
    held, of = free_names(docs, "drops", "drops_of")
    drops = (recurring_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_docs,
                             constant_share)
             .groupBy("id").agg(F.collect_list("line").alias(held))
             .withColumnRenamed("id", of))
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains(held, F.xxhash64(x)))
    hit = F.col(held).isNotNull()
    columns = [c for c in docs.columns if c != "lines_dropped"]
    return (docs.join(drops, F.col(id_col) == F.col(of), "left")
            .select(*[F.when(hit, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c)
                      if c == text_col else F.col(c) for c in columns],
                    F.when(hit, F.size(lines) - F.size(kept)).otherwise(0).alias("lines_dropped")))
