"""All stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_bad_and_repeated_text_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(4)
    words = [w for w in "the of and to in is it that for on with river stone window morning letter garden".split()]

    def text(n):
        return " ".join(rng.choice(words) + rng.choice("abcdefgh") * (rng.random() < 0.5) for _ in range(n)) + "."

    shared = text(60)
    docs = {i: text(120) for i in range(8)} | {20: "too short", 21: None, 22: "", 30: text(80) + "\n" + shared,
                                               31: text(80) + "\n" + shared}
    docs[10] = docs[0].replace("the", "The", 1)     # a near copy
    rows = [(i, t, "en", "src", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(8), 30, 31}
    assert sum(r.length for r in packed if r.doc_id == 31) < sum(r.length for r in packed if r.doc_id == 30) * 0.75
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places, places[1:]))
