import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, tmp_path):
    """Made-up documents: clean ones, copies, near copies, ones full of signs, and ones with a benchmark item."""
    dice = random.Random(1)
    line = lambda n: " ".join(f"w{dice.randrange(3000)}" for _ in range(n))
    clean = {i: line(80) + "\n" + line(60) for i in range(300)}
    docs, item = dict(clean), line(30)
    docs |= {1000 + i: clean[i] for i in range(40)}  # copies
    docs |= {2000 + i: clean[i].replace("\n", " new\nnew ") for i in range(40, 60)}  # near copies, no equal line
    docs |= {3000 + i: line(90).replace(" ", "### ") for i in range(80)}
    docs |= {4000 + i: f"{line(50)}\n{item} {line(5)}" for i in range(9)}
    rows = [(i, text, "en", "abc"[i % 3], len(text), "x") for i, text in docs.items()]
    rows += [(None, None, None, None, None, None), (5000, "", "", "", 0, ""), rows[5]]
    kind = "doc_id long, text string, lang string, source string, n_chars long, gone string"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 3000 <= i < 4000), 0) for i in docs if i % 2 == 0 and not 1000 <= i < 3000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for n, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        kept = spark.read.parquet(f"{tmp_path}/{n}")
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "gone"]
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and not set(ids) - {*clean, 5000, None}
    assert len(set(clean) - set(ids)) <= 6  # the quality sample may pass over a few
    out = pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).collect()
    words = {i: set(clean[i].split()) for i in ids if i in clean}
    assert all(set(r.text.split()) <= set().union(*(words[i] for i in r.doc_ids)) for r in out)
    total = sum(len(clean[i].split()) for i in words)
    assert abs(sum(len(r.text.split()) for r in out) - 1.5 * total) < 0.02 * total


def test_near_copies_from_four_fifths_on(spark):
    """Made-up documents, and copies with four other words: 176 of 216 shingles are in both, or 81 %."""
    dice = random.Random(2)
    texts = [[f"w{dice.randrange(3000)}" for _ in range(200)] for _ in range(40)]
    copies = [[f"new{i}" if i % 50 == 25 else w for i, w in enumerate(own)] for own in texts]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts + copies)], "doc_id long, text string")
    assert {r.doc_id for r in pipeline.keep_one_of_each_group(spark, docs, "").collect()} == set(range(40))


def test_no_rows(spark, tmp_path):
    for name, kind in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                       "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
