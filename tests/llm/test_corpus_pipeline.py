"""Documents without an id, or with one that others have too, on their way through the stages."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, hide_secrets, keep_good, mix, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed, words=60):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)


def texts(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_only_copies_are_dropped_whatever_the_ids(spark):
    a, b, c, d, e = map(made_up_text, range(5))
    rows = [(None, a, "x"), (None, b, "x"), (None, b, "y"), (7, c, "x"), (7, d, "x"), (7, d, "x"), (8, d + " more", "x"),
            (9, e, "x"), (None, e + " more", "x"), (None, None, "x"), (None, "", "x")]
    got = texts(drop_near_duplicates(spark, table(spark, rows), ""))
    assert got == Counter([(None, a), (None, b), (7, c), (7, d), (9, e), (None, None), (None, "")])


def test_each_row_has_its_own_quality(spark, tmp_path):
    good = [made_up_text(i) for i in range(40)]
    # Invented spam.
    bad = [f"### {i} $$$ !!! BUY {i} ### $$$ " * 8 for i in range(40)]
    rows = [(i, t, "x") for i, t in enumerate(good[:30] + bad[:30])]
    rows += [(None, t, "x") for t in good[30:] + bad[30:]] + [(100, good[0] + " end", "x"), (100, bad[0] + " end", "x")]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    got = texts(keep_good(spark, table(spark, rows), str(tmp_path)))
    assert got == Counter((i, t) for i, t, _ in rows if not t.startswith("###"))


def test_rows_of_one_id_are_mixed_on_their_own(spark):
    rows = [(None, made_up_text(i, 20), "abc"[i % 3]) for i in range(600)]
    got = mix(spark, table(spark, rows), "").collect()
    words = Counter(r.source for r in got)
    assert len({r.text for r in got if r.source == "c"}) > 1
    # By weights 5, 2 and 1 of 900 documents, at most 400 of each source.
    for source, wanted in {"a": 400, "b": 1000 / 3, "c": 500 / 3}.items():
        assert abs(words[source] - wanted) <= 1


def test_copies_lie_apart(spark):
    rows = [(i, made_up_text(i, 20), "abc"[min(i % 10, 2)]) for i in range(600)]
    got = [r.doc_id for r in mix(spark, table(spark, rows), "").coalesce(1).collect()]
    assert max(Counter(got).values()) == 2
    assert not any(a == b for a, b in zip(got, got[1:]))


def test_secrets_are_hidden_and_other_texts_stay(spark):
    # An invented password.
    rows = [(1, "set password = Zx81kqPw77Lm now", "x"), (2, "nothing here", "x"), (None, None, "x"), (3, "", "x")]
    got = {r.doc_id: r for r in hide_secrets(spark, table(spark, rows), "").collect()}
    assert len(got) == 4 and "Zx81kqPw77Lm" not in got[1].text and got[1].text.endswith(" now")
    assert got[1].n_chars == len(got[1].text) and got[2].text == "nothing here" and not got[3].text and not got[None].text


def test_from_documents_to_sequences(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, made_up_text(i), "abc"[i % 3]) for i in range(60)]
    rows += [(100 + i, text + " more", source) for i, text, source in rows[:9]]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, texts = run(spark, str(tmp_path)).collect(), dict((i, t) for i, t, _ in rows)
    assert {p.doc_id for p in pieces} <= set(range(60)) and len({p.doc_id for p in pieces}) > 50
    for p in pieces:
        ids = [*tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids, 0]
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length]
