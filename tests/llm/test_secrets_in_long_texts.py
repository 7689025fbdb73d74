"""Secrets against a plain search.  All credentials here are made up for the test."""

import random
import re

from linkgraph.llm.secrets import redact_secrets, scan_secrets, spans_text

RNG = random.Random(23)
PATTERNS = [
    ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[tT][oO][kK][eE][nN])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def invented(n):
    """``n`` pieces of text, with values that are too short among the secrets, and letters of several bytes."""
    pick = lambda letters, k: "".join(RNG.choices(letters, k=k))
    kinds = [
        lambda: f"PassWord: '{pick('abcXYZ019', RNG.randint(5, 12))}'",
        lambda: "token=" + pick("ghk45_", RNG.randint(6, 30)),
        lambda: "AKIA" + pick("ABC789", RNG.randint(9, 16)),
        lambda: pick("0123456789abcdef", RNG.randint(29, 40)),
        lambda: "é 😀 no secret",
    ]
    return " ü\n".join(RNG.choice(kinds)() for _ in range(n))


def plain(text):
    found = []
    for order, (name, pattern, least) in enumerate(PATTERNS):
        found += [(m.start(), order, m.end(), name) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(found)


def test_spans_and_clean_texts_equal_a_plain_search(spark):
    texts = [invented(n) for n in (1, 5, 255, 256, 257, 5000)] + ["", None]
    rows = [(k, t, "one owner", "r", "extra") for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows, "doc_id long, text string, owner string, repository string, spans string")
    scanned = scan_secrets(table).withColumn("shown", spans_text("spans")).collect()
    assert sorted(r.doc_id for r in scanned) == sorted(2 * list(range(len(texts))))
    for row in scanned:
        based = [(s.start, s.kind, s.end) for s in row.spans if s.kind < 3]
        assert based == [m[:3] for m in plain(texts[row.doc_id] or "")]
    spans = {r.doc_id: r.spans for r in scanned}
    clean = redact_secrets(table, "owner", "repository")
    assert clean.columns == table.columns and clean.count() == 2 * len(texts)
    for row in clean.collect():
        text, at, expected = texts[row.doc_id], 0, ""
        for s in spans[row.doc_id]:
            if s.start >= at:
                expected += text[at : s.start] + "[secret]"
            at = max(at, s.end)
        assert row.text == (None if text is None else expected + text[at:])
