"""The whole pipeline on documents made up for the test, with columns whose names other steps use."""

import random
import re
from collections import defaultdict

import corpus_pipeline
from linkgraph.llm.queries import tokenizer_path
from tokenizers import Tokenizer

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefgilmnorstu", k=RNG.randint(2, 8))) for _ in range(500)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n)).capitalize() + "."


def test_bad_copied_and_leaked_documents_go_and_live_secrets_are_hidden(spark, scratch):
    item, secret = prose(40), "password = Zq81kd93jfAA7x"  # a made-up credential
    texts = {i: prose(RNG.randint(30, 300)) for i in range(400)}
    bad = {i: " ".join(w + "$#" for w in prose(90).split()) for i in range(400, 700)}
    texts |= bad | {700: texts[3], 701: texts[3], 702: f"{prose(50)} {item} {prose(50)}", 703: f"{prose(80)} {secret} {prose(80)}"}
    texts |= {704: prose(3000)}
    rows = [(i, t, "en", f"s{i % 5}", len(t), "x", "y", i) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _repository string, _gone string, size int"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    marks = [(i, int(i not in bad), 0) for i in texts]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    before = corpus_pipeline.hide_secrets(spark, docs, scratch)
    assert before.columns == docs.columns and before.where("_repository = 'x'").count() == len(rows)

    pieces = defaultdict(list)
    packed = corpus_pipeline.run(spark, scratch).collect()
    for r in packed:
        pieces[r.doc_id].append((r.piece, r.ids))
    assert set(pieces) == set(range(400)) | {703, 704}
    decode = Tokenizer.from_file(tokenizer_path()).decode
    ids = {d: b"".join(x for _, x in sorted(p)) for d, p in pieces.items()}
    text = {d: decode([int.from_bytes(x[k : k + 4], "little") for k in range(0, len(x) - 4, 4)]) for d, x in ids.items()}
    assert all(text[d] == texts[d] for d in (3, 17, 704))
    assert "Zq81kd93jfAA7x" not in text[703] and re.search("secret", text[703])
    used = defaultdict(int)
    for r in packed:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024
