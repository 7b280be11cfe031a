"""Operators made of column expressions, on rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from kirana.llm import license_notices as notices
from kirana.llm.chat import canonical_turns, format_conversations, format_turns, read_loss, read_turns
from kirana.llm.decontamination import find_contamination
from kirana.llm.licenses import NOTICE_BLOCK, scan_licenses
from kirana.llm.personal_data import find_personal_data, mask_personal_data
from kirana.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, words string, hits int"


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)


def test_layouts_become_turns(spark):
    # Chats made up for the test.
    records = [
        ({"prompt": "a", "completion": "b"}, "prompt", [("user", "a"), ("assistant", "b")]),
        ({"instruction": "a", "input": "c", "output": "b", "id": 7}, "instruction with input",
         [("user", "a\n\nc"), ("assistant", "b")]),
        ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": None}]}, "messages",
         [("system", "s"), ("user", "")]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}, "conversations",
         [("user", "q"), ("assistant", "r")]),
        ({"instruction": "a", "input": "", "output": "b", "system": "s"}, "instruction with input, system",
         [("system", "s"), ("user", "a"), ("assistant", "b")]),
        ({"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
         "messages with prompt", [("user", "a"), ("assistant", "b")]),
        ({"prompt": "p", "system": "s", "messages": [{"role": "assistant", "content": "b"}]},
         "messages with prompt, system", [("system", "s"), ("user", "p"), ("assistant", "b")]),
        ({"other": 1}, None, []),
    ]
    rows = spark.createDataFrame([(k, json.dumps(r[0])) for k, r in enumerate(records)], "id int, j string")
    found = canonical_turns(rows.withColumn("record", F.parse_json("j"))).orderBy("id").collect()
    assert [(r.layout, [tuple(t) for t in r.turns]) for r in found] == [r[1:] for r in records]


def test_texts_that_no_layout_reads_are_named(spark):
    # Chats made up for the test.
    records = [{"prompt": "a", "completion": "b", "note": "c", "id": 7}, {"question": "a", "answer": "b"}, [1], None]
    rows = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "id int, j string")
    found = canonical_turns(rows.withColumn("record", F.parse_json("j"))).orderBy("id").collect()
    assert [r.unread for r in found] == [["note"], ["answer", "question"], [], []]


def test_chats_are_read_back_exactly(spark):
    # Texts made up to look like the template's own marks.
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nno"), ("assistant", r"<\|x <\\| <|"), ("a\nb%0A", None),
            ("assistant", "é\n"), (None, "")]
    rows = spark.createDataFrame([(1, k, r, t, 0) for k, (r, t) in enumerate(said)],
                                 "conv_id long, turn int, role string, text string, layout int")
    chat = format_conversations(rows).select(
        read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).first()
    assert [tuple(t) for t in chat.turns] == [(r or "", t or "") for r, t in said]
    assert chat.loss == [said[1][1], said[3][1]]


def test_licences(spark):
    texts = [None, "", "MIT\nLicense mit license", "under the Apache License, Version 2.0; licensed", "cc by cc by-nc",
             "licensed under cc by nc 4.0", "mit " * 5000 + "license", "emit license"]
    found = scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (4, 2, 0, 2, "mit"), (8, 1, 2, 2, "apache"),
        (5, 2, 0, 2, "cc-by"), (7, 1, 2, 2, "cc-by"), (5001, 1, 4999, 4999, "mit"), (2, 0, None, None, "")]
    assert found[3].labels == "apache,apache-2.0" and found[5].labels == "cc-by,cc-by-nc"


def test_whole_licence_notices(spark):
    words = notices.MIT.split()
    # A notice with a tenth of its words replaced, one cut in half, and one after a long text; all made up for the test.
    changed = " ".join("other" if k % 10 == 3 else w for k, w in enumerate(words))
    texts = [notices.MIT, changed, " ".join(words[:len(words) // 2]), "and the word of " * 700 + notices.BSD + "x " * 900,
             notices.ISC, notices.APACHE, notices.GPL, notices.MPL, "software with this from that"]
    found = scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "mit", "", "bsd", "isc", "apache,apache-2.0", "gpl", "mpl-2.0", ""]
    assert found[0].score == 1 and 0.8 <= found[1].score < 1 and max(
        len(text.split()) for text in (notices.MIT, notices.BSD, notices.ISC)) <= NOTICE_BLOCK // 2


def test_personal_data(spark):
    # Identifiers made up for the test; the card number is a well-known test number.
    texts = [None, "", "é a.b@c.org_d@e.fr 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 and +1 (555) 010-9999",
             "x" * 50_000 + "@", "1" * 50_000]
    texts += [f"my account no {k}@y.org is new" for k in range(40)]
    texts += ["my account no AB-12345-Z here"]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    spans = lambda k: sorted((s.kind, s.start, s.end) for s in found[k].seeds)
    assert spans(0) == spans(1) == spans(4) == spans(5) == []
    assert spans(2) == [("email", 2, 11), ("email", 11, 18), ("ip", 19, 26), ("ip", 27, 34)]
    assert spans(3) == [("card", 0, 19), ("phone", 24, 41)]
    assert [tuple(s) for s in found[46].learned] == [(14, 24, "email")]
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[3].text == "[CARD] and [PHONE]" and masked[0].text is None and masked[3].words == "x"


def test_repeated_rows_are_masked_and_stay_as_many(spark):
    # Addresses made up for the test.
    rows = [(1, "a@b.org x"), (1, "a@b.org x"), (1, "to c@d.org"), (None, "e@f.org"), (None, None), (2, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = sorted((tuple(r) for r in mask_personal_data(docs).collect()), key=str)
    assert masked == sorted([(1, "[EMAIL] x"), (1, "[EMAIL] x"), (1, "to [EMAIL]"), (None, "[EMAIL]"), (None, None), (2, "none")], key=str)
    assert find_personal_data(docs).count() == len(rows)


def test_contaminated_documents(spark):
    item = " ".join(f"w{k}" for k in range(40))
    near = item.replace("w1 ", "other ")
    texts = [None, "", item, "before it " + near.upper() + ", after", " ".join(item.split()[:20]), "w1 w2 w3 " * 50]
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b"), (4, "")], "item_id long, text string")
    found = find_contamination(docs_of(spark, texts), items).orderBy("doc_id").collect()
    assert [r.contaminated for r in found] == [False, False, True, True, False, False]
    assert found[2].items == [1] and found[2].similarity == 1


def test_items_cut_off_at_the_edges_of_a_document(spark):
    words = [f"w{k}" for k in range(50)]
    other = [f"x{k}" for k in range(60)]
    texts = [words[1:] + other, other + words[:-1], words[1:], words[:-1], words[:30], words[:30] + other]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = find_contamination(docs_of(spark, map(" ".join, texts)), items).orderBy("doc_id").collect()
    assert [r.similarity for r in found] == [45 / 47, 45 / 47, 45 / 46, 45 / 46, 0, 0]


def test_every_window_of_the_least_similarity_is_found(spark):
    items = [[f"w{n}x{k}" for k in range(50)] for n in range(200)]
    cut = [["a"] * 9 + words[5:] + [f"end{n}"] * 9 if n % 2 else ["a"] * 9 + words[:-5] + [f"end{n}"] * 9
           for n, words in enumerate(items)]
    table = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(items)], "item_id long, text string")
    found = find_contamination(docs_of(spark, map(" ".join, cut)), table).orderBy("doc_id").collect()
    assert [(r.items, r.similarity) for r in found] == [([n], 41 / 51) for n in range(200)]


@pytest.mark.parametrize("url, path, rule", [
    ("http://A.Example.org/es/x?y", "/es/x", "example.org/es/"), ("x://org/en#t", "/en", "org/"),
    ("http://notorg/", "/", None), ("http://example.org", "", None), ("example.org/es/", "", None), (None, "", None)])
def test_longest_fitting_rule(spark, url, path, rule):
    entries = spark.createDataFrame([("org/", "allow", "rule"), ("example.org/es/", "block", "rule")],
                                    "entry string, verdict string, kind string")
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), entries).first()
    assert row.path == path and (row.fits.get("rule") and row.fits["rule"].entry) == rule


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert not any(x.count() for x in (scan_licenses(docs), find_personal_data(docs), find_contamination(docs, items)))
    turns = spark.createDataFrame([], "turns array<struct<role:string,text:string>>")
    assert format_turns(turns).count() == 0


def test_every_page_row_is_judged(spark):
    entries = spark.createDataFrame([("a.org/", "allow", "rule"), ("a.org/", "block", "site"), ("org/x", "block", "rule")],
                                    "entry string, verdict string, kind string")
    urls = ["http://a.org/x", "http://a.org/x", "http://a.org/x?q", "http://b.net/", "http://b.net/", None, None]
    rows = judge_urls(spark.createDataFrame([(1, u) for u in urls], "page_id long, url string"), entries).collect()
    assert sorted(r.host for r in rows) == ["", "", "a.org", "a.org", "a.org", "b.net", "b.net"]
    assert [(r.fits["rule"].entry, r.fits["site"].verdict) for r in rows if r.host == "a.org"] == [("a.org/", "block")] * 3


def test_a_long_list_of_sites_comes_from_a_table(spark):
    listed = spark.range(300_000).selectExpr("concat('s', id, '.example.org/', repeat('p', cast(id % 50 as int))) as entry",
                                             "'block' as verdict", "'site' as kind")
    pages = spark.range(0, 600_000, 1000).selectExpr(
        "id as page_id", "concat('http://www.s', id, '.example.org/', repeat('p', cast(id % 50 as int)), 'q') as url")
    found = judge_urls(pages, listed).collect()
    assert len(found) == 600 and all(("site" in r.fits) == (r.page_id < 300_000) for r in found)
