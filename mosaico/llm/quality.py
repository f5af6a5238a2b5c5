"""Quality rules as a short-circuit cascade.

A text is rejected by the first rule that objects, so the order of the rules
decides how much work a rejected text costs, and nothing else: a text is kept
exactly when no rule objects. ``order_rules`` runs every rule on a sample of
the texts, measures its time and how many texts it rejects, and puts the rules
with most rejections per second first. Measurements that several rules share
are made once per text, and only when a rule asks for them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER, UPPER = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_LETTERS = bytes(c for c in range(128) if c not in WHITE + LOWER + UPPER)


class Text:
    """Measurements of one text, each made when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, WHITE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.raw.split(b"\n") if x and not x.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(bytes.__eq__, self.words[1:], self.words))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more in the
        text, the first occurrence included."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        h = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + h[i:i + n]
        in_order = np.sort(windows)
        repeated = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(repeated):
            return 0
        steps = np.zeros(self.n_words + 1, np.int64)
        starts = np.flatnonzero(np.isin(windows, repeated))
        steps[starts] += 1
        steps[starts + WINDOW] -= 1
        return int((np.cumsum(steps) > 0).sum())

    @cached_property
    def n_letter_words(self) -> int:
        """Words that hold a letter (any character beyond ASCII counts as one)."""
        return len(self.raw.translate(None, NOT_LETTERS).split())

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among the letters A-Z and a-z."""
        upper = len(self.raw) - len(self.raw.translate(None, UPPER))
        lower = len(self.raw) - len(self.raw.translate(None, LOWER))
        return upper / max(1, upper + lower)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


# Too little text to judge, or text that mostly repeats itself.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
# Symbol noise, tables and menus, repeated lines and words, shouting, glued or cut words.
RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("few_letter_words", lambda t: 10 * t.n_letter_words < 7 * t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.dup_line_bytes > 3 * len(t.raw)),
    Rule("stutter", lambda t: 10 * t.n_stutters > 3 * t.n_words),
    Rule("capitals", lambda t: t.upper_share > 0.5),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                fraction: float = 0.01, seed: int = 7) -> tuple[Rule, ...]:
    """``rules``, most rejections per second first, measured on about
    ``fraction`` of the rows. Rules that reject nothing there come last, the
    cheapest of them first. Without a sampled row the given order stays."""
    names = [r.name for r in rules]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in batch["_text"]:
                for i, rule in enumerate(rules):
                    t = time.perf_counter()
                    rejected[i] += rule.rejects(Text(text))
                    spent[i] += time.perf_counter() - t
        yield pd.DataFrame({"rule": names, "seconds": spent, "rejected": rejected})

    found = (docs.select(F.col(text_col).alias("_text")).sample(fraction, seed)
             .mapInPandas(measure, "rule string, seconds double, rejected bigint")
             .groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")))
    cost = {r["rule"]: (-r["n"] / r["s"], r["s"]) for r in found.collect() if r["s"] > 0}
    return tuple(sorted(rules, key=lambda r: cost.get(r.name, (0.0, 0.0))))


def judge(text: Column, rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """A struct: ``rejected_by``, the first of ``rules`` that objects to the text
    (null: none, the text is kept), and the asked ``measures``, which are
    integer attributes of ``Text``. A null text is an empty one."""
    fields = "".join(f", {m} bigint" for m in measures)

    @F.pandas_udf(f"rejected_by string{fields}")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            t = Text(text)
            verdict = next((r.name for r in rules if r.rejects(t)), None)
            rows.append((verdict, *(getattr(t, m) for m in measures)))
        return pd.DataFrame(rows, columns=["rejected_by", *measures])
    return of(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES,
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns as
    they were; only a column named ``_verdict`` must not be among them."""
    ordered = order_rules(docs, rules, text_col)
    return (docs.withColumn("_verdict", judge(F.col(text_col), ordered))
            .where(F.col("_verdict.rejected_by").isNull()).drop("_verdict"))
