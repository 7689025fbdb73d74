"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from linkgraph.llm import chat, queries, token_files
from linkgraph.llm.decontamination import drop_leaks, find_leaks
from linkgraph.llm.packing import pack_documents, plan_sequences
from linkgraph.llm.passages import compact_windows, shared_passages
from linkgraph.llm.quality import quality_score, train_quality
from linkgraph.llm.secrets import redact_secrets, scan_secrets, spans_text
from linkgraph.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from linkgraph.llm.tokens import encoder, ids_as_bytes
from linkgraph.llm.toxicity import toxicity_score, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _gone long, row string"
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefgilmnorstu", k=RNG.randint(2, 8))) for _ in range(600)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


SHARED, ITEM = prose(70), prose(40)
#: Odd rows: NULL and empty texts, blanks, a very long text, copies, an edited copy, repeated rows.
TEXTS = [None, "", " \n\t ", "Über  ça?\n\n\n\tfin", prose(30_000), prose(80), prose(2), "x"]
TEXTS += [TEXTS[5], TEXTS[5] + " end", prose(60) + " " + SHARED + " " + prose(9), SHARED + "\n" + prose(80), "Y " + ITEM.upper() + " z"]
ROWS = [(3 * i + 1, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None, i, "r") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).persist()


@pytest.fixture(scope="module")
def repeated(spark):
    """The rows twice, and two without an ID."""
    return spark.createDataFrame([*ROWS, *ROWS, (None, "a b", None, None, 1, 1, None), (None, None, None, None, 1, 1, None)], SCHEMA)


def test_word_by_word_ids_equal_whole_texts():
    """Also where a text names a special token."""
    of, plain = encoder(queries.tokenizer_path()), Tokenizer.from_file(queries.tokenizer_path())
    texts = ["".join(RNG.choices("ab \n\t'sé1.  ,", k=RNG.randint(0, 12))) for _ in range(3000)] + TEXTS
    texts += ["a <|endoftext|> b", "<|endoftext|>", "end.<|endoftext|>\nNext", "<|endoftext |>", "a  <|endoftext|><|endoftext|>"]
    for text in texts:
        assert of.encode(text) == ids_as_bytes(plain.encode(text or "", add_special_tokens=False).ids)
    assert of.encode("<|endoftext|>") == ids_as_bytes([plain.token_to_id("<|endoftext|>")])


@pytest.mark.parametrize("capacity", [7, 100, 1024])
def test_plan_places_every_piece_once_without_gaps(capacity):
    counts = Counter(RNG.randint(1, capacity) for _ in range(3000))
    sequences = {}
    for length, first, last, start, offset in plan_sequences(counts, capacity):
        for k in range(last - first + 1):
            sequences.setdefault(start + k, []).append((offset, length))
        counts[length] -= last - first + 1
    assert not any(counts.values())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity


def test_packed_pieces_rebuild_documents(repeated):
    path = queries.tokenizer_path()
    packed = pack_documents(repeated, path, keep_ids=True).toPandas()
    of = encoder(path)
    expected = Counter(zlib.crc32(of.encode(r.text) + ids_as_bytes([2])) for r in repeated.collect())
    whole = packed[packed.doc_id == 13].drop_duplicates("piece").sort_values("piece")
    assert b"".join(whole.ids) == of.encode(TEXTS[4]) + ids_as_bytes([2])
    single = Counter(packed[packed.groupby("doc_id", dropna=False).piece.transform("max") == 0].ids_crc32)
    assert single == Counter({k: n for k, n in expected.items() if k != zlib.crc32(b"".join(whole.ids))})
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_token_files_round_trip(spark, docs, repeated, scratch):
    path, of, start = queries.tokenizer_path(), encoder(queries.tokenizer_path()), 0
    token_files.write_tokens(docs, f"{scratch}/a", path)
    for row, (doc, text, *_) in zip(token_files.read_tokens(spark, f"{scratch}/a").orderBy("doc_id").collect(), ROWS, strict=True):
        ids = of.encode(text) + ids_as_bytes([0])
        assert (row.doc_id, row.start, row.n_tokens, row.ids, row.ids_crc32) == (doc, start, len(ids) // 4, ids, zlib.crc32(ids))
        start += row.n_tokens
    token_files.write_tokens(repeated, f"{scratch}/b", path)
    assert token_files.read_tokens(spark, f"{scratch}/b").count() == 2 * len(ROWS) + 2


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs, repeated):
    codes = {doc: brute_fingerprint(text) for doc, text, *_ in ROWS}
    group = {doc: doc for doc in codes}
    for _ in codes:
        group = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2) for a in codes}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {doc: (codes[doc], group[doc]) for doc in codes}
    left = {r.doc_id for r in drop_near_duplicates(repeated).collect()}
    assert left - {None} == set(group.values())


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_index_finds_what_comparing_all_fingerprints_finds(spark, distance):
    """Thousands of random fingerprints, a third of them a few bits from another, and a cluster around one."""
    rng = np.random.default_rng(distance)
    codes = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 1000), dtype=np.uint64), axis=0)
    around = codes[0] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    codes = np.unique(np.concatenate([codes, codes[:1000] ^ flips, codes[1000:2000] ^ (np.uint64(1) << rng.integers(0, 64, 1000, dtype=np.uint64)), around]))
    near = np.array([np.bitwise_count(codes ^ x) <= distance for x in codes])

    def classes(links):
        root = np.arange(len(codes))
        while True:
            new = root.copy()
            for a, b in links:
                new[a] = new[b] = min(new[a], new[b])
            if (new == root).all():
                return root.tolist()
            root = new

    rows = [(int(code), k) for k, code in enumerate(codes.view(np.int64))]
    found = near_links(spark.createDataFrame(rows, "code long, node long"), distance).collect()
    assert classes([tuple(r) for r in found]) == classes(np.argwhere(np.triu(near, 1)).tolist())


def test_passages_of_many_documents_do_not_depend_on_how_they_are_read(spark):
    texts = [f"{prose(20 + i)} {SHARED} {prose(15)}" for i in range(40)] + [f"{SHARED} {prose(30)} {SHARED}", prose(200)]
    rows = [(7 * i + 2, text) for i, text in enumerate(texts)]
    RNG.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (shared_passages(table.repartition(n)).collect() for n in (1, 20))
    assert sorted((r.doc_id, r.class_id) for r in one) == [(7 * i + 2, 2) for i in range(41)]
    assert sorted(one) == sorted(many)
    place = {r.doc_id: r.passages for r in one}
    assert all(abs(place[7 * i + 2][0].first_word - 20 - i) <= 12 for i in range(40))
    assert len(place[7 * 40 + 2]) == 2


def test_passages_are_told_apart_where_many_texts_share_a_phrase(spark):
    """Each passage has two owners; all hold one phrase, and exact passages have just 50 words."""
    phrase, rows = prose(34), []
    for k in range(120):
        passage = f"{prose(8)} {phrase} {prose(8)}"
        rows += [(2 * k + i, f"{prose(49 + i)} left{i} {passage} right{i} {prose(50)}") for i in (0, 1)]
    found = {r.doc_id: r for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: r.class_id for d, r in found.items()} == {k: k - k % 2 for k in range(240)}
    assert all([tuple(p) for p in r.passages] == [(50 + d % 2, 99 + d % 2)] for d, r in found.items())


def test_a_shared_header_or_footer_hides_no_near_passage(spark):
    header, footer, words = prose(12), prose(60), prose(80).split()
    near = " ".join(words[:40] + ["other"] + words[41:])
    rows = [(1, f"{header} {prose(99)} left1 {' '.join(words)} right1 {prose(70)}"), (2, f"{header} {prose(99)} left2 {near} right2 {prose(70)}")]
    rows += [(d + 2, f"{text} {footer}") for d, text in rows]
    one, two = (
        {r.doc_id: [tuple(p) for p in r.passages] for r in shared_passages(spark.createDataFrame(part, "doc_id long, text string")).collect()}
        for part in (rows[:2], rows[2:])
    )
    assert one == {1: [(112, 191)], 2: [(112, 191)]}
    assert {d: len(p) for d, p in two.items()} == {3: 2, 4: 2}


def test_passages_with_a_word_added_or_left_out_are_found(spark):
    rows = []
    for k in range(60):
        words = prose(50 + k % 11 + k % 2 * 2).split()
        middle = len(words) // 2
        changed = words[:middle] + ["other"] * (1 - k % 2) + words[middle + k % 2 :]
        rows += [(2 * k, f"{prose(60)} {' '.join(words)} {prose(60)}"), (2 * k + 1, f"{prose(90)} {' '.join(changed)} {prose(20)}")]
    found = {r.doc_id: r.class_id for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: k - k % 2 for k in range(120)}


def test_no_passage_with_a_replaced_word_is_missed(spark):
    rows = []
    for k in range(150):
        words = prose(50 + k % 11).split()
        changed = words[:25] + ["other"] + words[26:]
        rows += [(2 * k, f"{prose(60)} {' '.join(words)} {prose(60)}"), (2 * k + 1, f"{prose(90)} {' '.join(changed)} {prose(20)}")]
    found = {r.doc_id: r.class_id for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: k - k % 2 for k in range(300)}


def test_leaks_and_shared_passages(spark, docs, repeated):
    items = spark.createDataFrame([(7, ITEM), (8, prose(30)), (9, None), (10, "")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(37, 7, 1, 1.0)]
    assert drop_leaks(repeated, items).count() == 2 * len(ROWS)
    found = {r.doc_id: r for r in shared_passages(docs).collect()}
    assert set(found) == {16, 25, 28, 31, 34}
    assert found[31].class_id == found[34].class_id == 31
    (first, last), = found[34].passages
    assert 0 <= first <= 10 and 60 <= last <= 69 and found[34].n_words == last - first + 1
    assert {r.doc_id for r in shared_passages(repeated).collect()} == set(found)


def test_compact_windows_against_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        values = rng.integers(1, 9, int(rng.integers(0, 40))).astype(np.uint64) << np.uint64(30)
        span, v, expected = int(rng.integers(1, 9)), values.tolist(), []
        for c in range(len(v)):
            left = next((i + 1 for i in range(c - 1, -1, -1) if v[i] <= v[c]), 0)
            right = next((i - 1 for i in range(c + 1, len(v)) if v[i] < v[c]), len(v) - 1)
            if right - left + 1 >= span:
                expected.append((left, c, right))
        assert list(zip(*map(list, compact_windows(values, span)), strict=True)) == expected


def test_secrets_by_owner(spark):
    """All credentials here are made up for the test."""
    copied, own = "token=exampleExample12", 'é Secret : "Zq81kd93jfAA"'
    bare = "k9Xw2mQ7vL4pT8sR1nB6"
    rows = [(i, copied, f"o{i}", "r") for i in range(4)] + [(9, own + " AKIAABCDEFGH1234 " + bare, "o9", "r"), (10, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    got = {r.doc_id: r for r in scan_secrets(table).withColumn("shown", spans_text("spans")).collect()}
    assert got[9].shown == "assign:2:24,access:26:42,owned:43:63"
    assert got[0].shown == "assign:0:22" and not got[0].spans[0].live and got[10].spans == []
    clean = {r.doc_id: r.text for r in redact_secrets(table, "owner", "repository").collect()}
    assert clean == {**{i: copied for i in range(4)}, 9: 'é [secret]" [secret] [secret]', 10: None}


def test_fingerprint_query(spark, docs, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_fingerprints(spark, scratch).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    for k, (row, text) in enumerate(zip(got, texts, strict=True)):
        n = len(text) // 4
        edited = text[: len(text) - n] + texts[(k + 1) % len(texts)][:n]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert abs(got[4].near_edited - 0.6) < 0.15 and got[4].near_next < 0.05
    assert got[5].fingerprint == got[8].fingerprint and got[8].near_next > 0.9


def test_classifiers_on_held_out_rows(spark):
    """Made-up junk has marks after every word; made-up toxic text holds one of three invented insults."""
    rows = []
    for i in range(600):
        words = prose(RNG.randint(20, 200)).split()
        if i % 3 == 0:
            words.insert(RNG.randrange(len(words)), RNG.choice(["grubzik", "vorplat", "snildak"]))
        rows.append((i, " ".join(w + "***" for w in words) if i % 2 else " ".join(words), int(i % 2 == 0), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    train, test = table.where("doc_id < 450"), table.where("doc_id >= 450")
    for label, score in (
        ("quality", quality_score(train_quality(train, train))),
        ("toxic", toxicity_score(train_toxicity(train, train))),
    ):
        right = test.where((score >= 0.5).cast("int") == test[label]).count()
        assert right >= 140, label
    none = table.limit(0)
    assert table.where(quality_score(train_quality(none, none)) < 0.5).count() == 0
    assert table.where(toxicity_score(train_toxicity(none, none)) >= 0.5).count() == 0


def test_chat_repair(spark):
    """All turns are made up for the test."""
    rng = random.Random(1)
    for _ in range(200):  # a conversation that crosses shards costs as much as in one piece
        codes = tuple(rng.randrange(4) for _ in range(rng.randint(2, 9)))
        cut = rng.randint(1, len(codes) - 1)
        parts = [{"whole": 1, "shard": i, "part": 0, "costs": sum(chat.costs_across(x), [])} for i, x in enumerate((codes[:cut], codes[cut:]))]
        ends = chat.edge_roles(parts)
        assert chat.repair(codes[:cut], *ends[0, 0])[0] + chat.repair(codes[cut:], *ends[1, 0])[0] == chat.repair(codes)[0]
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "gpt", None), (2, 0, "assistant", "yo"), (None, None, None, None)]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    whole = {c: "".join(r.rendered for r in got if r.conv_id == c) for c in (1, 2)}
    assert whole[1] == "<|im_start|>user\nhi\n\nthere<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert whole[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"


def test_empty_tables(spark, scratch):
    none, path = spark.createDataFrame([], SCHEMA), queries.tokenizer_path()
    items = none.selectExpr("doc_id as item_id", "text")
    token_files.write_tokens(none, scratch, path)
    chats = none.selectExpr("doc_id as conv_id", "n_chars as turn", "lang as role", "text")
    results = [pack_documents(none, path), token_files.read_tokens(spark, scratch), near_duplicates(none), find_leaks(none, items)]
    results += [shared_passages(none), scan_secrets(none, "source", "lang"), chat.format_chats(chats)]
    assert [r.count() for r in results] == [0] * 7
