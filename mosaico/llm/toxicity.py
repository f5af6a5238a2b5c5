"""Toxicity of texts from document labels, by multiple-instance learning.

Labels say whether a document is toxic, not where. A document is treated as a
bag of sentences: each sentence gets a probability from a linear model over its
words, and the document is toxic if any sentence is (noisy-or):

    P(document) = 1 - product over sentences of (1 - P(sentence))

The model is fitted to document labels through that formula, so the blame ends
up on the sentences that carry it, and scoring a text also locates them.

A harmless sentence still has a small probability, and thousands of them would add up
to a toxic document. So a score joins only the sentences above ``FLOOR``. Texts with
none are ranked by the formula over all sentences, below every text that has one.

Features of a word are the word itself and its first four and five letters,
which tie inflected forms together. The model holds the features whose share of
the toxic texts in the training sample exceeds their share of the others most
clearly, measured in standard errors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
MAX_FEATURES = 2000
MIN_Z = 3.0
SAMPLE_ROWS = 4000
CACHED_WORDS = 500_000
FLOOR = 0.05


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "~" for n in PREFIXES if len(word) >= n)]


def sample_labelled(labelled: DataFrame, id_col: str, label_col: str,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` rows, half of each label where there are enough: those
    whose id hashes lowest, so that the choice repeats."""
    halves = [labelled.where(F.col(label_col) == label)
              .orderBy(F.xxhash64(id_col), id_col).limit(rows // 2) for label in (0, 1)]
    return halves[0].unionByName(halves[1])


class ToxicityModel:
    """Weights of word features, and the bias of every sentence."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._words: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        found = self._words.get(word)
        if found is None:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            found = sum(self.weights.get(f, 0.0) for f in word_features(word))
            self._words[word] = found
        return found

    def sentences(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Spans (start, end) of the sentences with a word, and their probabilities."""
        spans, logits, weight = [], [], self.word_weight
        for m in SENTENCE.finditer(text or ""):
            words = TOKEN.findall(m[0].lower())
            if words:
                spans.append(m.span())
                logits.append(sum(map(weight, words)))
        return spans, sigmoid(np.array(logits, dtype=float) + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def noisy_or(p: np.ndarray) -> float:
    return float(1 - np.prod(1 - p))


def document_score(p: np.ndarray) -> float:
    """A text's toxicity from the probabilities of its sentences, however many."""
    telling = p[p >= FLOOR]
    return noisy_or(telling) if len(telling) else FLOOR * noisy_or(p)


def telling_features(clean: Counter[str], toxic: Counter[str], n_clean: int,
                     n_toxic: int) -> list[str]:
    """Features that mark toxic texts, from the number of texts that hold each."""
    if not n_clean or not n_toxic:
        return []
    names = sorted(toxic)
    t, c = (np.array([x[f] for f in names], float) for x in (toxic, clean))
    share = (t + c + 1) / (n_toxic + n_clean + 2)
    z = (t / n_toxic - c / n_clean) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    best = np.argsort(-z, kind="stable")[:MAX_FEATURES]
    return [names[i] for i in best if z[i] >= MIN_Z]


def fit(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 15,
        rate: float = 0.05, l2: float = 1e-5, seed: int = 0) -> ToxicityModel:
    """Fit the sentence model to document labels by Adam on the noisy-or loss.

    With no text, or only one label, the model scores every text near the share
    of that label: there is nothing to learn.
    """
    y = np.array(labels, float)
    seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    docs = []
    for text, label in zip(texts, labels):
        bag = [TOKEN.findall(s.lower()) for s in SENTENCE.findall(text or "")]
        docs.append([Counter(f for w in words for f in word_features(w)) for words in bag if words])
        seen[label > 0].update({f for sentence in docs[-1] for f in sentence})
    index = {f: i for i, f in enumerate(telling_features(*seen, int((y == 0).sum()),
                                                         int((y > 0).sum())))}
    # One entry for each feature of each sentence, in the order of documents.
    columns, counts, lengths, bags = [], [], [], []
    for doc in docs:
        bags.append(len(doc))
        for sentence in doc:
            known = [(index[f], n) for f, n in sentence.items() if f in index]
            lengths.append(len(known))
            columns.extend(i for i, _ in known)
            counts.extend(n for _, n in known)
    columns, counts = np.array(columns, np.int64), np.array(counts, float)
    entry_at, sentence_at = np.cumsum([0, *lengths]), np.cumsum([0, *bags])

    theta = np.zeros(len(index) + 1)
    theta[-1] = -4.0  # most sentences are harmless
    m, v, step = np.zeros_like(theta), np.zeros_like(theta), 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(np.diff(sentence_at)))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            if not len(batch):
                continue
            s = np.concatenate([np.arange(sentence_at[d], sentence_at[d + 1]) for d in batch])
            doc = np.repeat(np.arange(len(batch)), np.diff(sentence_at)[batch])
            size = np.diff(entry_at)[s]
            row = np.repeat(np.arange(len(s)), size)
            entry = np.arange(len(row)) + np.repeat(entry_at[s] - np.cumsum(size) + size, size)
            col, n = columns[entry], counts[entry]
            p = sigmoid(np.bincount(row, theta[col] * n, len(s)) + theta[-1])
            clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(batch)))
            toxic = np.maximum(1 - clean, 1e-6)
            blame = np.where(y[batch] > 0, -clean / toxic, 1.0)  # d loss / d log(1 - p), negated
            g = blame[doc] * p
            grad = np.bincount(col, g[row] * n, len(theta)) / len(batch)
            grad[-1] = g.sum() / len(batch)
            grad[:-1] += l2 * theta[:-1]
            step += 1
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
            theta -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel({f: float(theta[i]) for f, i in index.items() if abs(theta[i]) > 1e-3},
                         float(theta[-1]))


def fit_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of at most ``rows`` labelled ids; null labels are left out.

    The ids are chosen from the labels alone. Being so few, they are sent to the
    texts, and no text is shuffled to find its label.
    """
    chosen = sample_labelled(labels.select(id_col, label_col), id_col, label_col, rows)
    got = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
           .orderBy(F.xxhash64(id_col), id_col).select("text", F.col(label_col).alias("label")).collect())
    return fit([r["text"] for r in got], [r["label"] for r in got])


def score(text: Column, model: ToxicityModel, locate: float = 0.5) -> Column:
    """A struct: ``score`` of the whole text (0 to 1; 0 without words, null
    texts included) and ``toxic_sentences``, the start, end and score of every
    sentence that scores at least ``locate``."""
    @F.pandas_udf("score double, toxic_sentences array<struct<start:int,end:int,score:double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans, p = model.sentences(text)
            found = [{"start": spans[i][0], "end": spans[i][1], "score": float(p[i])}
                     for i in np.flatnonzero(p >= locate)]
            rows.append((document_score(p), found))
        return pd.DataFrame(rows, columns=["score", "toxic_sentences"])
    return of(text)
