"""All stages of the pipeline on small tables that the test builds."""

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    item = text(40)
    texts = [text(200) for _ in range(60)]
    texts[10:20] = [f"{t} zork quarg zork" for t in texts[10:20]]  # invented insults
    texts[20:23] = [f"{t} {item}" for t in texts[20:23]]
    texts[30] = texts[31]
    texts[40] = None
    rows = [(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, int(10 <= i < 20)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert kept == set(range(60)) - set(range(10, 23)) - {31}


def test_null_and_repeated_ids(spark, scratch):
    rng = random.Random(2)
    a, b, c, d, item = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (3, b), (4, c), (4, c), (4, d), (None, item), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, a), (3, b), (4, c), (4, d), (5, item)], key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows[:7], key=str)
