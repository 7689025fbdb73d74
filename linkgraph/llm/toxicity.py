"""Toxic text by learning from toxic examples and unlabelled text only, in numpy.

The classifier adds up weights of hashed words and word beginnings of a whole text.
Weights are never negative and each one costs a little, so ordinary words come to
weigh nothing and a long clean text doesn't gather evidence by its length.
Unlabelled text is mostly clean but holds toxic documents too, so counting it as
clean would teach the wrong thing.  The risk is corrected by the class prior,
the share of toxic documents: the loss of unlabelled text as clean, less the part
that its toxic documents contribute as estimated from the examples.  That
difference cannot truly be negative, so where it turns negative, a sign of
overfitting, the step goes back up instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import texts_of

BITS = 18
#: Bytes of a word's beginning, a feature besides the word.
BEGINNING = 4
#: Bytes of text hashed at a time.
AT_ONCE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([c if chr(c).isalpha() and c < 128 or c >= 128 else 0 for c in range(256)], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


_UP = _powers(int(_FACTOR), AT_ONCE + 1)
_DOWN = _powers(pow(int(_FACTOR), -1, 1 << 64), AT_ONCE + 1)


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93 + 2 * kind)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def word_slots(text: str | None) -> np.ndarray:
    """Feature numbers of the words in a text and of their beginnings, each once."""
    data = (text or "").lower().encode()
    parts, at = [np.empty(0, np.int64)], 0
    while at < len(data):
        end = at + AT_ONCE
        if end < len(data):  # cut after the last space, if there is one
            end = data.rfind(b" ", at + 1, end) + 1 or end
        letters = _LETTER[np.frombuffer(data[at:end], np.uint8)]
        edges = np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _UP[: len(letters)])])
        begun = np.minimum(first + BEGINNING, last)
        parts.append(_slots((sums[last] - sums[first]) * _DOWN[first], 0))
        parts.append(_slots((sums[begun] - sums[first]) * _DOWN[first], 1))
        at = end
    return np.unique(np.concatenate(parts))


class PriorCorrectedClassifier:
    """A linear classifier trained with the non-negative positive-unlabelled risk."""

    def __init__(self, prior: float) -> None:
        if not 0 < prior < 1:
            raise ValueError("prior must lie between 0 and 1")
        self.prior = prior
        self.weights = np.zeros(1 << BITS)
        self.bias = float(np.log(prior / (1 - prior)))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; NULL counts as empty."""
        z = self.weights[word_slots(text)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def fit(
        self, toxic: list[str], unlabelled: list[str], rounds: int = 40, rate: float = 0.05, sparing: float = 0.0005, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        p, u = ([word_slots(x) for x in texts] for texts in (toxic, unlabelled))
        mean, square, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        groups = max(1, len(u) // 1500)  # large ones, as the corrected risk of a few texts is mostly noise
        for _ in range(rounds):
            for own_u in np.array_split(rng.permutation(len(u)), groups):
                own_p = rng.choice(len(p), min(len(p), 750), replace=False)
                rows = [p[i] for i in own_p] + [u[i] for i in own_u]
                slots, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
                z = np.clip(np.bincount(doc, self.weights[slots], len(rows)) + self.bias, -30, 30)
                chance = 1 / (1 + np.exp(-z))
                as_clean = np.logaddexp(0, z)
                n = len(own_p)
                unseen = as_clean[n:].mean() - self.prior * as_clean[:n].mean()
                slope = np.empty(len(rows))
                if unseen >= 0:
                    slope[:n] = self.prior * (chance[:n] - 1 - chance[:n]) / n
                    slope[n:] = chance[n:] / len(own_u)
                else:
                    slope[:n] = self.prior * chance[:n] / n
                    slope[n:] = -chance[n:] / len(own_u)
                found = np.bincount(slots, slope[doc], len(self.weights)) + sparing
                step += 1
                mean += 0.1 * (found - mean)
                square += 0.01 * (found * found - square)
                self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
                np.maximum(self.weights, 0, out=self.weights)
                self.bias -= rate * slope.sum()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, toxic: int = 3000, unlabelled: int = 6000
) -> PriorCorrectedClassifier:
    """A classifier from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    It learns from the texts of at most ``toxic`` documents with label 1 and of
    at most ``unlabelled`` documents of any kind, those with the smallest hashes
    of their IDs.  ``prior`` is the share of toxic documents; by default that
    among the labelled ones.  Without a toxic example every text scores the prior.
    """
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    if prior is None:
        share = marked.agg(F.avg("toxic").alias("share")).first()["share"]
        prior = min(max(share or 0.0, 0.01), 0.5)
    classifier = PriorCorrectedClassifier(prior)
    examples = texts_of(docs, marked.where("toxic = 1"), toxic)
    others = texts_of(docs, docs.where("doc_id is not null"), unlabelled)
    if examples and others:
        classifier.fit(examples, others)
    return classifier


def toxicity_score(classifier: PriorCorrectedClassifier, text: str = "text") -> Column:
    """A column with the probability that each whole text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([classifier.score(x) for x in texts], dtype="float64")

    return score(F.col(text))
