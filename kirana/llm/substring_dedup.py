"""Remove passages that an earlier document already holds.

Every word of a text begins a suffix.  Two documents share a passage of ``window``
words exactly when two of their suffixes have a common prefix of that length, that
is, when they lie below one internal node at least ``window`` words deep in the
suffix tree of the corpus.  The tree is never built whole:

1. A census counts suffixes by a trait of their first ``window`` words, the longest word
   pair among them.  Neighbouring suffixes mostly share it and travel as one stretch of
   text, so a word is sent once or twice and not once for each suffix that it is in.
   Light traits share a group; a heavy one is split by all ``window`` words, until every
   group fits a task's memory.
2. Each group sorts its suffixes by a hash of their first ``window`` words and compares
   neighbours word by word.  Runs with as many common words are the internal nodes of the
   suffix tree at that depth.  Below a node, the smallest document keeps the passage and
   all others lose it.

Repeats inside one batch of rows are settled before the shuffle, so a passage held by
a third of all documents reaches its group once per batch, not once per document.

Null and empty texts, and texts shorter than the window, lose nothing.  Repeats
within one document stay, also between repeated rows.  Rows that share a doc_id must have
the same text.  Rows without a doc_id lose nothing and take nothing from others.  Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import (WORD_BASE, Words, chunks, mix, smallest, spans, split_words,
                              text_buffer)

#: Suffixes that one task can sort and compare in about 150 MB.
GROUP_SUFFIXES = 600_000

#: Texts of suffixes are most of what is shuffled, so they are packed tightly.
CODEC = pa.Codec("zstd", compression_level=6)

SUFFIXES = "grp int, docs binary, starts binary, sizes binary, words binary, removed binary"


def remove_repeated_passages(docs: DataFrame, window: int = 13,
                             group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text) with one row per document."""
    docs = docs.select("doc_id", "text")
    spans_found = repeated_spans(docs, window, group_suffixes)
    by_doc = spans_found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (docs.join(by_doc, "doc_id", "left")
            .mapInArrow(cut_passages, "doc_id long, n_words long, n_removed long, kept_text string"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the 13-word passages of documents with smaller ids, as digests."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_spans(docs: DataFrame, window: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Word ranges [first, last) of each document that a smaller document also holds."""
    docs, slots = docs.filter("doc_id is not null"), 1 << 14
    census = (docs.mapInArrow(partial(count_prefixes, window=window, slots=slots), "slot int, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).collect())
    group, width = plan_groups({r.slot: r.n for r in census}, slots, group_suffixes)
    suffixes = docs.mapInArrow(partial(spread_suffixes, window=window, group=group, width=width), SUFFIXES)

    def subtree(rows: pa.Table) -> pa.Table:
        return deep_nodes(rows, window)

    return suffixes.groupBy("grp").applyInArrow(subtree, "doc_id long, first int, last int")


def plan_groups(counts: dict[int, int], slots: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of every prefix slot.

    Slots are filled into groups of about ``most`` suffixes; one that exceeds a group by
    itself gets several, over which longer prefixes spread its suffixes.
    """
    group, width = np.zeros(slots, np.int32), np.ones(slots, np.int32)
    at, held = 0, 0
    for slot, n in sorted(counts.items()):
        if held and held + n > most:
            at, held = at + 1, 0
        group[slot] = at
        held += n
        if n > most:
            width[slot] = -(-n // most)
            at, held = at + int(width[slot]), 0
    return group, width


def batch_suffixes(batch: pa.RecordBatch, window: int):
    """A batch's words, its suffixes of ``window`` words or more, and which of them are settled.

    Rows are taken in order of doc_id, so of equal prefixes the first has the smallest
    document.  Suffixes whose prefix a smaller document of the batch has are settled.
    """
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    words = split_words(*text_buffer(batch.column("text").take(pa.array(order))))
    doc = words.text
    at = np.arange(max(0, len(words) - window + 1))
    at = at[doc[at] == doc[at + window - 1]] if len(at) else at
    hashes = words.hashes()
    prefix = mix(spans(hashes, at, at + window, WORD_BASE))
    by_prefix = np.argsort(prefix, kind="stable")
    begins = np.r_[True, np.diff(prefix[by_prefix]) != 0] if len(at) else np.zeros(0, bool)
    first = by_prefix[begins][np.cumsum(begins) - 1] if len(at) else by_prefix
    settled = np.zeros(len(at), bool)
    ids = ids[order]
    settled[by_prefix] = ids[doc[at[by_prefix]]] != ids[doc[at[first]]]
    return ids, words, doc, hashes, at, prefix, settled


def prefix_slots(words: Words, hashes: np.ndarray, at: np.ndarray, window: int, slots: int) -> np.ndarray:
    """Slot of each suffix: the longest word pair among its first words, ties by hash.

    Equal prefixes have equal slots.  Long pairs are rare, which keeps slots even.
    """
    if not len(at):
        return np.zeros(0, np.int64)
    if window == 1:
        return (hashes[at] % np.uint64(slots)).astype(np.int64)
    size = np.minimum(words.end - words.start, 31)
    long = (62 - size[1:] - size[:-1]).astype(np.uint64)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(6) | long << np.uint64(58)
    return (mix(smallest(pairs, window - 1)[at]) % np.uint64(slots)).astype(np.int64)


def count_prefixes(batches: Iterable[pa.RecordBatch], window: int, slots: int) -> Iterator[pa.RecordBatch]:
    """How many suffixes a partition would send for each slot."""
    total = np.zeros(slots, np.int64)
    for batch in (c for b in batches for c in chunks(b, "text")):
        _, words, _, hashes, at, _, settled = batch_suffixes(batch, window)
        total += np.bincount(prefix_slots(words, hashes, at, window, slots)[~settled], minlength=slots)
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])


def spread_suffixes(batches: Iterable[pa.RecordBatch], window: int, group: np.ndarray,
                    width: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per batch and group: stretches of text that hold the group's suffixes.

    One row, a different one for each batch, also carries the suffixes that the batch itself settled.
    """
    for batch in (c for b in batches for c in chunks(b, "text")):
        ids, words, doc, hashes, at, prefix, settled = batch_suffixes(batch, window)
        if not len(at):
            continue
        slot = prefix_slots(words, hashes, at, window, len(group))
        target = group[slot] + (prefix >> np.uint64(32)).astype(np.int64) % width[slot]
        removed = pack_runs(ids, words, doc, at[settled], window)
        at, target = at[~settled], target[~settled]
        begins = np.r_[True, (np.diff(at) != 1) | (np.diff(target) != 0)][:len(at)]
        head = np.flatnonzero(begins)
        tail = np.r_[head[1:], len(at)][:len(head)] - 1
        order = np.argsort(target[head], kind="stable")
        head, tail = head[order], tail[order]
        low, high = words.start[at[head]], words.end[at[tail] + window - 1]
        cuts = np.flatnonzero(np.r_[True, np.diff(target[head]) != 0][:len(head)])
        rows = []
        for a, b in zip(cuts, np.r_[cuts[1:], len(head)][:len(cuts)]):
            sizes = high[a:b] - low[a:b]
            ends = np.cumsum(sizes)
            take = np.arange(ends[-1]) + np.repeat(low[a:b] - ends + sizes, sizes)
            seen = doc[at[head[a:b]]]
            rows.append((int(target[head[a]]), ids[seen].tobytes(),
                         (at[head[a:b]] - words.first[seen]).astype(np.int32).tobytes(),
                         sizes.astype(np.int32).tobytes(), squeeze(words.data[take]), b""))
        if len(removed):
            rows = rows or [(int(group[slot[0]]), b"", b"", b"", squeeze(b""), b"")]
            lot = int(prefix.min() % np.uint64(len(rows)))
            rows[lot] = (*rows[lot][:5], removed)
        if rows:
            types = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["grp", "docs", "starts", "sizes", "words", "removed"])


def deep_nodes(table: pa.Table, window: int) -> pa.Table:
    """Suffixes of one group whose prefix of ``window`` words a smaller document shares."""
    unpack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    ids, starts, sizes = unpack("docs", np.int64), unpack("starts", np.int32), unpack("sizes", np.int32)
    text = np.frombuffer(b"".join(map(unsqueeze, table.column("words").to_pylist())), np.uint8)
    words = split_words(text, np.r_[0, np.cumsum(sizes, dtype=np.int64)])
    stretch, hashes = words.text, words.hashes()
    at = np.arange(max(0, len(words) - window + 1))
    at = at[stretch[at] == stretch[at + window - 1]]
    prefix = mix(spans(hashes, at, at + window, WORD_BASE))
    at = at[np.lexsort((ids[stretch[at]], prefix))]
    deep = np.ones(max(0, len(at) - 1), bool)
    for k in range(window):
        deep &= hashes[at[1:] + k] == hashes[at[:-1] + k]
    node = np.cumsum(np.r_[True, ~deep][:len(at)]) - 1
    first = np.flatnonzero(np.r_[True, ~deep][:len(at)])
    owner = ids[stretch[at]]
    lost = np.sort(at[owner != owner[first][node]]) if len(at) else at
    place = starts[stretch[lost]] + lost - words.first[stretch[lost]]
    found = runs(ids[stretch[lost]], place, window)
    settled = unpack("removed", np.int64).reshape(-1, 3)
    return pa.table({"doc_id": np.r_[found[:, 0], settled[:, 0]],
                     "first": np.r_[found[:, 1], settled[:, 1]].astype(np.int32),
                     "last": np.r_[found[:, 2], settled[:, 2]].astype(np.int32)})


def runs(ids: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Merge suffixes that follow one another into rows (document, first word, end)."""
    begins = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(place) != 1)][:len(ids)])
    ends = np.r_[begins[1:], len(ids)][:len(begins)] - 1
    return np.stack([ids[begins], place[begins], place[ends] + window], 1).astype(np.int64)


def pack_runs(ids: np.ndarray, words: Words, doc: np.ndarray, at: np.ndarray, window: int) -> bytes:
    return runs(ids[doc[at]], at - words.first[doc[at]], window).tobytes()


def squeeze(data) -> bytes:
    """Text as zstd, with its length in front."""
    data = bytes(data)
    return len(data).to_bytes(8, "little") + (CODEC.compress(data, asbytes=True) if data else b"")


def unsqueeze(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return CODEC.decompress(data[8:], size, asbytes=True) if size else b""


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and drop the words inside each document's spans."""
    for batch in (c for b in batches for c in chunks(b, "text", 16 << 20)):
        out = []
        for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            words = (text or "").encode().split()
            total = len(words)
            if found:
                keep = np.ones(total, bool)
                for span in found:
                    keep[span["first"]:span["last"]] = False
                words = list(compress(words, keep.tolist()))
            out.append((doc_id, total, total - len(words), b" ".join(words).decode()))
        names = ["doc_id", "n_words", "n_removed", "kept_text"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()])], names)
