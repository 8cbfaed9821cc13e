"""The corpus pipeline on a small made-up corpus with one planted case for each stage."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    text = [" ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(10)) for _ in range(words // 10)]
    return "\n".join(text)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(21)
    texts = {i: prose(rng, 120) for i in range(80)}
    passage, item = prose(rng, 60), prose(rng, 30).replace("\n", " ")
    texts |= {100: "# $ | < > % " * 40, 101: texts[1].replace("\n", " ") + " more", 102: f"{texts[2]}\n{passage}", 103: f"{passage}\n{texts[3][::-1]}",
              104: f"{prose(rng, 60)} {item} {prose(rng, 60)}", 105: None}
    rows = [(i, text, "en", "books" if i % 3 else "web", len(text or "")) for i, text in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    good, lines, single, clean = left.values()
    assert not {100, 105} & good.keys() and len(good) > 60 and {101, 1, 102, 103, 104} <= good.keys()
    assert sum(passage in text for text in lines.values()) == 1 and lines.keys() == good.keys()
    assert len({1, 101} & single.keys()) == 1
    assert single.keys() - clean.keys() == {104}
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= clean.keys() and {r.source for r in mixed} == {"books", "web"}
