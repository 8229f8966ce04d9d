"""All stages of the corpus pipeline over a small folder of made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    item, passage = text(20), text(60)
    texts = [text(80) for _ in range(12)]
    texts += [texts[0], f"{text(40)} {item} {text(40)}"]  # a copy and a leak
    texts += [f"{text(70)} {passage}", f"{passage} {text(70)}", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "x", "x") for i, t in enumerate(texts)]
    documents = "doc_id long, text string, lang string, source string, n_chars int, target string, size string"
    for name, data, schema in (
        ("documents", rows, documents),
        ("labels", [(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {12, 13} & set(kept) and set(kept) <= set(range(16))
    assert [i for i in (14, 15) if i in kept and passage in kept[i].text] in ([], [14])
    assert all(r.taken > 0 and r["size"] == len(r.text.split()) for r in kept.values())
    taken = sum(r.taken for r in kept.values())
    assert len(kept) >= 10 and taken > sum(len(r.text.split()) for r in kept.values())
