"""The whole way from documents to packed sequences, on small made-up texts."""

import random

import corpus_pipeline
from labflow.llm.tables import read_table


def test_pipeline(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(3, 9)))
             for _ in range(3000)]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    passage, item = prose(60), prose(40)
    texts = {i: prose(80) for i in range(60)}
    texts[61] = texts[7]  # a copy
    texts[62], texts[63] = prose(30) + " " + passage, passage + " " + prose(30)
    texts[64] = item + " " + prose(20)  # mostly a benchmark item
    texts[65] = None
    for i in range(100, 160):  # made-up marks stand for toxic words
        texts[i] = prose(40) + (" grumblefoo snarlbaz " * 4 if i % 2 else "")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(100, 150)],
                          "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    docs, seen = read_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i in texts if i < 100 or i % 2 == 0}
    assert set(seen["toxicity"]) <= clean and len(clean - set(seen["toxicity"])) <= 1
    assert set(seen["toxicity"]) - set(seen["near-duplicates"]) == {61}
    assert passage in seen["repeated passages"][62]
    assert passage[10:-10] not in seen["repeated passages"][63]
    assert set(seen["repeated passages"]) - set(seen["benchmark decontamination"]) == {64}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(seen["benchmark decontamination"])
