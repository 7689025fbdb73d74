"""Text quality by a small byte-level convolutional network, in numpy.

A text is read as bytes.  Each byte has a few fixed channels: its kind (lower
or upper case, digit, space, line break, mark, byte of a longer character), and
whether the eight bytes before it repeat what stood a word or so earlier.  To these
come ``LEARNED`` values of its own for every byte, which tell letters apart.  Learned
filters look at chunks of ``WIDTH`` bytes that overlap by all but ``STRIDE``,
over the whole document.  Each filter's strongest answer and its mean answer are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.common import texts_of

WIDTH, STRIDE, FILTERS, LEARNED = 16, 4, 16, 4
#: A repeat is looked for at up to this distance in bytes.
REACH = 32
#: Bytes that go through the network at a time; chunks overlap across the cuts.
AT_ONCE = 1 << 18


def _channels() -> np.ndarray:
    code = np.arange(256)
    char = [chr(c) if c < 128 else "" for c in code]
    kinds = [
        [c.islower() for c in char],
        [c.isupper() for c in char],
        [c.isdigit() for c in char],
        [c == " " for c in char],
        [c in "\n\r" and c != "" for c in char],
        [c in ".,;:'\"?-" and c != "" for c in char],
        [c != "" and c.isprintable() and not c.isalnum() and c not in " .,;:'\"?-" for c in char],
    ]
    return np.array(kinds, np.float32).T.copy()


KINDS = _channels()


def read_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``data``, padded with spaces to one chunk at least, and which ``STRIDE`` of them follow a repeat."""
    n = max(WIDTH, -(-len(data) // STRIDE) * STRIDE)
    codes = np.frombuffer(data.ljust(n), np.uint8)
    padded = np.concatenate([np.arange(REACH + 8, dtype=np.uint8), codes])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    eights = np.ascontiguousarray(eights).view(np.uint64).ravel()
    here = eights[REACH + STRIDE :: STRIDE][: n // STRIDE]
    again = np.zeros(n // STRIDE, bool)
    for back in range(1, REACH + 1):
        again |= here == eights[REACH + STRIDE - back :: STRIDE][: n // STRIDE]
    return codes, again


def scrambled(text: str, rng: np.random.Generator) -> str:
    """The text with every lower-case letter a-z replaced by a random one."""
    codes = np.frombuffer(text.encode(), np.uint8).copy()
    letters = (codes >= ord("a")) & (codes <= ord("z"))
    codes[letters] = rng.integers(ord("a"), ord("z") + 1, np.count_nonzero(letters))
    return codes.tobytes().decode()


class ByteNetwork:
    """The network's weights, with scoring and training."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.steps = WIDTH // STRIDE
        self.inputs = STRIDE * (KINDS.shape[1] + LEARNED) + 1
        self.filters = rng.normal(0, 0.2, (self.inputs, self.steps * FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
        self.out_bias = np.zeros(1, np.float32)
        self.letters = rng.normal(0, 0.2, (256, LEARNED)).astype(np.float32)

    def _answers(self, x: np.ndarray) -> np.ndarray:
        """Every filter's answer to every chunk."""
        parts = (x @ self.filters).reshape(len(x), self.steps, FILTERS)
        n = len(x) - self.steps + 1
        total = self.bias + sum(parts[k : k + n, k] for k in range(self.steps))
        return np.maximum(total, 0, out=total)

    def _parts(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bytes, inputs and answers of the text, ``AT_ONCE`` bytes at a time."""
        values = np.concatenate([KINDS, self.letters], axis=1)
        for start in range(0, max(len(data), 1), AT_ONCE):
            codes, again = read_bytes(data[start : start + AT_ONCE + WIDTH - STRIDE])
            x = np.column_stack([values[codes].reshape(len(again), -1), again.astype(np.float32)])
            yield codes, x, self._answers(x)

    def _pooled(self, data: bytes) -> np.ndarray:
        top, total, chunks = np.zeros(FILTERS, np.float32), np.zeros(FILTERS), 0
        for _, _, answers in self._parts(data):
            top = np.maximum(top, answers.max(0))
            total += answers.sum(0)
            chunks += len(answers)
        return np.concatenate([top, total / chunks]).astype(np.float32)

    def score(self, text: str | None) -> float:
        """Probability that the text is good; NULL counts as empty."""
        z = float(self._pooled((text or "").encode()) @ self.out + self.out_bias[0])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def fit(self, texts: list[bytes], good: np.ndarray, rounds: int = 6, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the logistic loss, one text at a time in groups of 16; both labels weigh alike."""
        rng = np.random.default_rng(seed)
        share = float(np.clip(np.mean(good), 0.01, 0.99))
        weights = [self.filters, self.bias, self.out, self.out_bias, self.letters]
        means = [np.zeros_like(w) for w in weights]
        squares = [np.zeros_like(w) for w in weights]
        step = 0
        for turn in range(rounds):
            order = rng.permutation(len(texts))
            for group in np.array_split(order, max(1, len(order) // 16)):
                slopes = [np.zeros_like(w) for w in weights]
                for i in group:
                    self._add_slopes(texts[i], float(good[i]), 0.5 / (share if good[i] else 1 - share) / len(group), slopes)
                step += 1
                now = rate * (1 - turn / rounds)
                for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)

    def _add_slopes(self, data: bytes, good: float, weight: float, slopes: list[np.ndarray]) -> None:
        # A long text is read a second time, so that only a part of it is held.
        held = list(self._parts(data)) if len(data) <= AT_ONCE else None
        top, best = np.zeros(FILTERS, np.float32), np.full(FILTERS, -1)
        total, n = np.zeros(FILTERS), 0
        for k, (_, _, answers) in enumerate(held or self._parts(data)):
            highest = answers.max(0)
            best[highest > top] = k
            top = np.maximum(top, highest)
            total += answers.sum(0)
            n += len(answers)
        pooled = np.concatenate([top, total / n]).astype(np.float32)
        z = float(np.clip(pooled @ self.out + self.out_bias[0], -30, 30))
        error = np.float32(weight * (1 / (1 + np.exp(-z)) - good))
        slopes[2] += error * pooled
        slopes[3] += error
        for k, (codes, x, answers) in enumerate(held or self._parts(data)):
            back = (answers > 0) * (error * self.out[FILTERS:] / np.float32(n))
            own = np.flatnonzero(best == k)
            back[answers[:, own].argmax(0), own] += error * self.out[own]
            slopes[1] += back.sum(0)
            inner = np.zeros_like(x)
            for step in range(self.steps):
                columns = slice(step * FILTERS, (step + 1) * FILTERS)
                slopes[0][:, columns] += x[step : step + len(back)].T @ back
                inner[step : step + len(back)] += back @ self.filters[:, columns].T
            by_byte = inner[:, :-1].reshape(len(codes), -1)[:, KINDS.shape[1] :]
            slopes[4] += np.column_stack([np.bincount(codes, values, 256) for values in by_byte.T]).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 1000, seed: int = 0) -> ByteNetwork:
    """A network trained on ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``most`` documents of each label are used, those with the smallest
    hashes of their IDs.  Every fourth good one is also shown with its letters scrambled, as a
    bad one, since labelled texts seldom teach what no writer would type.  Rows without a
    label or an ID are ignored; where a label has no document, every text scores 0.5 or more.
    """
    network = ByteNetwork(seed)
    bad, good = (texts_of(docs, labels.where(F.col("quality") == label), most) for label in (0, 1))
    if bad and good:
        rng = np.random.default_rng(seed)
        bad += [scrambled(x, rng) for x in good[::4]]
        marks = np.repeat([0, 1], [len(bad), len(good)])
        network.fit([x.encode() for x in bad + good], marks, seed=seed)
    else:
        network.out[:] = 0
    return network


def quality_score(network: ByteNetwork, text: str = "text") -> Column:
    """A column with the probability that each whole text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((network.score(x.as_py()) for x in texts), pa.float64())

    return score(F.col(text))
