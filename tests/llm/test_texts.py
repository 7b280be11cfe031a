"""Operators on document texts against plain versions, on rows made up for the tests."""

import hashlib
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kirana.llm import storage
from kirana.llm.fingerprints import compare_edited, fingerprint_texts
from kirana.llm.near_dedup import candidate_pairs, family_blocks, family_links, near_duplicates, similar_sets
from kirana.llm.packing import pack
from kirana.llm.quality import score_quality
from kirana.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, size int, first string"


def made_up(spark, seed=1):
    """Copies, near copies, shared passages, a very long text, null, empty and blank ones, and extra columns."""
    rnd = random.Random(seed)
    words = [a + b for a in "kltmr" for b in ("a", "e", "io", "Ou", "é", "99")]
    base = [" ".join(rnd.choices(words, k=rnd.choice((2, 14, 60, 150)))) for _ in range(30)]
    texts = [None, "", " \n\t", "ka", "same " * 40, " ".join(rnd.choices(words, k=20_000))] + base + base[:8]
    for text in base[:20]:
        edited = text.split(" ")
        for _ in range(rnd.randint(1, 4)):
            edited[rnd.randrange(len(edited))] = "new"
        texts.append("\n".join(edited))
    texts += [a + " " + base[3] for a in base[20:]]
    rows = [(k * 7 - 5, t, k, "x") for k, t in enumerate(texts)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {r[0]: r[1] or "" for r in rows}


def words_of(text):
    return [w.decode() for w in text.encode().split()]


@pytest.mark.parametrize("group", [40, 600_000])
def test_passages_of_smaller_documents_are_removed(spark, group):
    docs, texts = made_up(spark)
    first = {}
    for doc in sorted(texts):
        words = words_of(texts[doc])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), doc)
    for row in remove_repeated_passages(docs, group_suffixes=group).collect():
        words = words_of(texts[row.doc_id])
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < row.doc_id:
                keep[k:k + 13] = [False] * 13
        assert row.kept_text == " ".join(w for w, k in zip(words, keep) if k)
        assert (row.n_words, row.n_removed) == (len(words), keep.count(False))


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80), (1, 60)])
def test_near_duplicates_equal_all_pairs(spark, shingle, percent):
    docs, texts = made_up(spark, seed=shingle)
    sets = {}
    for doc, text in texts.items():
        words = words_of(text.translate(str.maketrans("O", "o")))
        grams = {tuple(words[k:k + shingle]) for k in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        sets[doc] = grams
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle, percent).collect()}
    assert found == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_near_copies_meet_although_each_bucket_has_another_centre(spark):
    keys = list(range(5))
    rows = [(k, [key if key == k else -1 - k for key in keys], [7]) for k in keys] + [(90, keys, [7]), (91, keys, [7])]
    signed = spark.createDataFrame(rows, "doc_id long, left array<long>, right array<long>")
    assert sorted(map(tuple, candidate_pairs(signed).collect())) == [(k, m) for k in keys for m in (90, 91)]


@pytest.mark.parametrize("parts", [1, 2])
def test_repeated_rows_keep_a_passage_and_later_documents_lose_it(spark, parts):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "a " + text), (None, text), (None, None)], "doc_id long, text string")
    found = remove_repeated_passages(docs.repartition(parts)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in found) == [
        (0, 0, 0, ""), (0, 30, 0, text), (1, 30, 0, text), (1, 30, 0, text), (2, 31, 30, "a")]


def test_members_of_different_groups_are_compared_in_blocks(spark):
    near = [(1, k, 100, 99, 2, b"") for k in range(100, 400)]
    between = [(1, k, 100, 90, 12, b"") for k in range(400, 440)]
    far = [(1, k, 100, 88, 24, b"") for k in range(500, 540)]
    one_family = [(3, k, 100, 60, 80, b"") for k in range(600, 700)]
    apart = spark.createDataFrame(near + between + far + one_family + [(2, k, 100, 99, 2, b"") for k in range(50)],
                                  "centre long, member long, size int, common int, differ int, apart binary")
    group = {r[1]: 1 for r in near + between} | {k: 500 for k in range(500, 520)} | {r[1]: 600 for r in one_family}
    groups = spark.createDataFrame(list(group.items()), "id long, component long")
    blocks = defaultdict(set)
    for row in family_blocks(apart, groups, 85, most=2_000).collect():
        assert row.centre == 1 and row.member not in blocks[row.block]
        blocks[row.block].add(row.member)
    open_members = {r[1] for r in between + far}
    assert set().union(*blocks.values()) == open_members and max(map(len, blocks.values())) < len(open_members)
    met = {(a, b) for block in blocks.values() for a in block for b in block}
    assert met >= {(a[1], b) for a in far for b in open_members if group.get(a[1], a[1]) != group.get(b, b)}


def test_links_grow_with_a_family_of_near_copies_and_not_with_its_square(spark):
    rnd = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    first = (0, " ".join(words[:200] + [f"x{k}" for k in range(100)]))
    for n in (60, 120):
        copies = []
        for k in range(n):
            copy = list(words)
            copy[rnd.randrange(300)] = f"new{k}"
            copies.append((k + 1, " ".join(copy)))
        docs = spark.createDataFrame([first, *copies], "doc_id long, text string")
        pairs = docs.filter("doc_id > 0").selectExpr("0L centre", "doc_id member")
        links = similar_sets(docs, pairs, 5, 80).collect()
        assert len(links) <= n + 1 and {x for link in links for x in link} == set(range(1, n + 1))


def test_groups_far_from_their_centre_are_linked_once():
    rows = [(k, 100, 1 + k // 3, k >= 3, np.arange(k, 40 + k, dtype=np.uint64).tobytes()) for k in range(6)]
    table = pa.table(dict(zip(("member", "size", "component", "minor", "apart"), map(list, zip(*rows)))))
    found = family_links(table, 80).to_pylist()
    assert len(found) == 1 and {found[0]["a"] // 3, found[0]["b"] // 3} == {0, 1}


def test_packing_keeps_every_token_once(spark):
    from os import environ

    from tokenizers import Tokenizer
    model = Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs, texts = made_up(spark)
    special = "hi <|endoftext|> you  two\n\n"
    docs = docs.union(spark.createDataFrame([(9_999, special, 0, "x")], SCHEMA))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in pack(docs, length=64).collect():
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc, text in {**texts, 9_999: special}.items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[doc], key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in pieces) == struct.pack(f"<{len(ids)}I", *ids)
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in pieces)
    for number, pieces in by_sequence.items():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) == 64 or number == max(by_sequence)


def test_fingerprints_of_documents_and_their_edited_texts(spark):
    docs, texts = made_up(spark)
    order = sorted(texts, reverse=True)
    for row in compare_edited(docs).collect():
        text, after = texts[row.doc_id], texts[order[(order.index(row.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) or text != edited
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


def test_winnowing_finds_every_long_shared_passage():
    rnd = random.Random(3)
    for _ in range(50):
        noise = lambda n: "".join(rnd.choices("abcdé ", k=n))
        shared = noise(63)
        a, b = fingerprint_texts([noise(rnd.randint(0, 90)) + shared + noise(40), shared + noise(rnd.randint(0, 90))])
        assert set(a >> 32) & set(b >> 32)


def test_quality_is_learned(spark):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choices(["the", "river", "runs", "to", "sea", "slowly"], k=40))
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split())
    rows = [(k, bad() if k % 3 == 0 else good()) for k in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(200)] + [(500, 1, 0), (4, None, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.score for r in score_quality(docs, labels.filter("doc_id <> 4")).collect()}
    assert len(found) == 302 and 0 <= found[1000] == found[1001] <= 1
    assert sum((found[k] >= 0.7) == (k % 3 > 0) for k in range(200, 300)) >= 97


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (remove_repeated_passages(docs), near_duplicates(docs), pack(docs), compare_edited(docs),
                   score_quality(docs, labels)):
        assert result.agg(F.count("*")).first()[0] == 0


@pytest.mark.parametrize("most", [0, 10])
def test_documents_are_chosen_by_id(spark, monkeypatch, most):
    monkeypatch.setattr(storage, "MOST_IDS", most)
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, 0), (1, 1), (None, 2), (9, 3)], "doc_id long, text int")
    found = {how: sorted(map(tuple, storage.chosen(docs, ids, how).collect()), key=str) for how in ("left_semi", "left_anti")}
    assert found == {"left_semi": [(1, "a"), (1, "a")], "left_anti": [(2, None), (None, "c")]}
