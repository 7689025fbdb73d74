"""The byte network: slopes against differences, long texts in parts, and scrambled letters."""

import numpy as np

from linkgraph.llm import quality


def loss(network, data, good):
    z = float(network._pooled(data) @ network.out + network.out_bias[0])
    return np.logaddexp(0, z) - good * z


def test_slopes_equal_differences(monkeypatch):
    data = b"Some words, 12 of them, repeat: some words, 12 of them. " * 3
    for at_once in (quality.AT_ONCE, 64):  # whole, and in parts
        monkeypatch.setattr(quality, "AT_ONCE", at_once)
        network = quality.ByteNetwork(3)
        weights = [network.filters, network.bias, network.out, network.out_bias, network.letters]
        for w in weights:
            w += np.float32(0.05)
        slopes = [np.zeros_like(w) for w in weights]
        network._add_slopes(data, 1.0, 1.0, slopes)
        rng = np.random.default_rng(0)
        for w, slope in zip(weights, slopes, strict=True):
            direction = rng.normal(size=w.shape).astype(np.float32)
            before = w.copy()
            w += 1e-3 * direction
            up = loss(network, data, 1.0)
            w[...] = before - 1e-3 * direction
            down = loss(network, data, 1.0)
            w[...] = before
            assert np.isclose((up - down) / 2e-3, (slope * direction).sum(), rtol=0.05, atol=5e-3)


def test_scrambled_letters_score_lower():
    """Made-up sentences as good texts, and the same with random letters as bad ones."""
    rng = np.random.default_rng(1)
    words = "the of and to in is was that for with as on are this be at one have from or had by not but what some we can out other".split()
    texts = [" ".join(rng.choice(words, 80)).capitalize() + "." for _ in range(200)]
    bad = [quality.scrambled(x, rng) for x in texts]
    network = quality.ByteNetwork()
    network.fit([x.encode() for x in texts[:150] + bad[:150]], np.repeat([1, 0], 150))
    assert np.mean([network.score(x) > 0.5 for x in texts[150:]]) > 0.9
    assert np.mean([network.score(x) < 0.5 for x in bad[150:]]) > 0.9
    for text in (None, "", "x", "é" * 300_000):
        assert 0 <= network.score(text) <= 1
