"""The pipeline over a small corpus with known toxic, copied and leaked documents. The abusive word is made up."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_run(spark, scratch):
    draw = random.Random(12)
    text = lambda n=80: " ".join("".join(draw.choice("aeiounrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    item = text(14)
    docs = [(i, text(), "en", f"src{i % 3}") for i in range(200)]
    toxic = {i: f"{text(30)} snarfel {text(20)}" for i in range(200, 260)}
    docs += [(i, t, "en", "src1") for i, t in toxic.items()]
    docs += [(300 + i, docs[i][1].upper(), "en", "src2") for i in range(10)]
    docs += [(400 + i, f"{text(20)} {item} {text(9)}", "fr", "src1") for i in range(5)]
    docs += [(500, None, None, None), (501, "", "en", "src1"), (None, text(), "en", "src1"), docs[3]]
    spark.createDataFrame([(*d, 1) for d in docs], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in range(0, 260, 2)] + [(1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = kept.columns, []
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns
        kept = kept.checkpoint()
        ids.append([r.doc_id for r in kept.collect()])
    assert set(toxic).isdisjoint(ids[0]) and len(ids[0]) == len(docs) - len(toxic)
    assert len(ids[1]) == len(ids[0]) - 10 - 1 - 1  # copies, the repeated row, and one of two blank texts
    assert sorted(set(ids[1]) - set(ids[2]), key=str) == list(range(400, 405))
    final = run(spark, scratch)
    assert final.columns == [*columns, "slot", "shard"]
    assert {r.doc_id for r in final.collect()} <= set(ids[2]) and final.count() > 100


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert run(spark, scratch).count() == 0


def test_same_rows_go_when_cores_are_lost(spark, scratch):
    """Between a stage's search and the reading of its result, the files are dealt over fewer cores."""
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("aeiounrst") for _ in range(draw.randint(3, 8))) for _ in range(n))
    item = text(14)
    docs = [(i, text(60), "en", "src1", 1) for i in range(240)]
    docs += [(300 + i, docs[i][1].upper(), "en", "src1", 1) for i in range(0, 240, 8)]
    docs += [(600 + i, f"{text(20)} {item} {text(9)}", "en", "src1", 1) for i in range(30)]
    spark.createDataFrame(docs, COLUMNS).repartition(12, "doc_id").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    cores, stages = "spark.sql.leafNodeDefaultParallelism", dict(STAGES)
    kept = {}
    for name in ("near duplicates", "benchmark decontamination"):
        try:
            spark.conf.set(cores, 12)
            left = stages[name](spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
            spark.conf.set(cores, 1)
            kept[name] = sorted(r.doc_id for r in left.collect())
        finally:
            spark.conf.unset(cores)
    assert sorted(i % 300 for i in kept["near duplicates"] if i < 600) == list(range(240))
    assert kept["benchmark decontamination"] == [d[0] for d in docs if d[0] < 600]
