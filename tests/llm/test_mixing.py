"""Mixing sources to target weights, on rows made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from kirana.llm.mixing import mix_sources, mixed_texts, source_targets

ROWS = [(k, "a", " w" * (k % 7)) for k in range(300)] + [(1000 + k, "b", f"x{k}  y\n") for k in range(40)]
ROWS += [(2000, None, None), (2001, None, "one two"), (2002, "blank", " \t"), (2003, "long", "word " * 30_000)]
ROWS += [(5, "a", " w" * 5)] * 3


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, size int, key int")


@pytest.mark.parametrize("slot", [10, 50_000])
def test_each_source_gives_its_target(spark, slot):
    mix = mix_sources(docs_of(spark, ROWS), F.when(F.col("source") == "long", 0).otherwise(1), 0.05, slot_documents=slot)
    rows = mix.collect()
    assert len(rows) == len(ROWS)
    words = {r[0]: len(re.findall(r"\w+", r[2] or "")) for r in ROWS}
    assert all(r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert sum(r.taken for r in mine) == round(mine[0].target)
        assert sum(0 < r.taken % r.size for r in mine if r.size) <= 1
    again = mix_sources(docs_of(spark, ROWS[::-1]).repartition(5), F.when(F.col("source") == "long", 0).otherwise(1), 0.05)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_what_a_small_source_lacks_goes_to_the_others(spark):
    table = spark.createDataFrame([("a", 100, 3), ("b", 10, 1), ("c", 1000, 1), ("d", 50, 0), ("e", 0, 9), ("f", 7, None)],
                                  "source string, source_size long, weight int")
    found = {r.source: r.target for r in source_targets(table, 1.0).collect()}
    assert found == {"a": 200, "b": 20, "c": 1167 - 220, "d": 0, "e": 0, "f": 0}
    assert {r.source: r.target for r in source_targets(table, 9.0).collect()}["c"] == 2000


def test_texts_are_cut_at_the_budget(spark):
    docs = docs_of(spark, [(1, "a", " p  q\nr "), (2, "a", "s t"), (3, "a", None)])
    mix = spark.createDataFrame([(1, 5), (2, 1), (3, 0)], "doc_id long, taken long")
    assert sorted(tuple(r) for r in mixed_texts(docs, mix).collect()) == [(1, 1, " p  q\nr "), (1, 2, " p  q\n"), (2, 1, "s ")]


def test_no_documents(spark):
    assert mix_sources(docs_of(spark, []), F.lit(1), 1.5).count() == 0
