"""All stages of the corpus pipeline on documents made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from kirana.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rnd = random.Random(4)
    good = [f"{a}{b}{c}" for a in "kltmrs" for b in "aeiou" for c in "nrst"]
    bad = [f"buy{k}" for k in range(100)]
    text = lambda words, n: " ".join(rnd.choices(words, k=n))
    texts = {k: text(good, 80) for k in range(300)} | {k: text(bad, 80) for k in range(300, 400)}
    labels = [(k, int(k < 300), 0) for k in range(400)]
    item = text(good, 40)
    texts |= {500: texts[3], 501: texts[4] + " more", 502: text(good, 30) + " " + item + " " + text(good, 30),
              503: text(good, 50) + " write to ann@example.org today", 504: text(good, 40_000), 505: None, 506: "", 507: texts[3]}
    rows = [(k, t, None if k % 9 else "en", "web", None if t is None else len(t)) for k, t in texts.items()]
    rows += [rows[10]] * 2 + [r for r in rows if r[0] == 503]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    save(rows, SCHEMA, "documents")
    save(labels, "doc_id long, quality int, toxic int", "labels")
    save([(1, item), (2, None)], "item_id long, text string", "benchmark")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    held = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "test")
        held[name] = docs
    ids = lambda name: sorted(r.doc_id for r in held[name].select("doc_id").collect())
    assert not {*range(300, 400)} & {*ids("quality")} and {*range(300), 500, 501, 502, 503, 504} <= {*ids("quality")}
    assert {*ids("quality")} - {*ids("near duplicates")} == {500, 501, 507}
    assert {*ids("near duplicates")} - {*ids("benchmark items")} == {502}
    assert ids("personal data") == ids("benchmark items")
    assert ids("personal data").count(10) == 3 and ids("personal data").count(503) == 2
    masked = held["personal data"].filter("doc_id = 503").select("text", "n_chars").distinct().collect()
    assert len(masked) == 1 and masked[0].text.endswith("write to [EMAIL] today") and masked[0].n_chars == len(masked[0].text)
    clean = held["personal data"].filter("doc_id < 300")
    assert clean.exceptAll(spark.createDataFrame([r for r in rows if r[0] < 300], SCHEMA)).isEmpty()
    assert held["packing"].select("doc_id").distinct().count() == len({*ids("personal data")})
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first() == held["packing"].agg(F.sum("length")).first()
