"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash.  From each window of ``window``
neighbouring hashes the smallest is kept, the rightmost of equals, with its position.
Two texts that share a passage of ``gram + window - 1`` characters therefore always keep
a common hash, wherever the passage stands.

A fingerprint is a string with 16 hexadecimal digits for each kept gram: 8 of its hash
and 8 of its position in characters.  A text shorter than a gram has one gram, the whole
text; a null or empty text has an empty fingerprint.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import BYTE_BASE, chunks, mix, smallest, spans

GRAM, WINDOW = 16, 48

#: Documents in one range of ids, as long as that needs at most MOST_RANGES of them.
RANGE_ROWS, MOST_RANGES = 4_000, 10_000


def fingerprint_texts(texts: list[str], gram: int = GRAM, window: int = WINDOW) -> list[np.ndarray]:
    """For each text the kept grams in order: hash in the high 32 bits, position in the low."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.r_[0, np.cumsum(size)]
    each = np.where(size >= gram, size - gram + 1, np.minimum(size, 1))
    first = np.r_[0, np.cumsum(each)]
    text = np.repeat(np.arange(len(texts)), each)
    place = np.arange(len(text)) - first[text]
    at = place + begin[text]
    hashes = mix(spans(codes, at, np.minimum(at + gram, begin[text + 1]), BYTE_BASE)) >> np.uint64(32)
    # The position counts down, so that the smallest key is the rightmost of equal hashes.
    keys = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - place.astype(np.uint64))
    low = smallest(keys, window)
    whole = text[:len(low)] == text[len(keys) - len(low):] if len(low) else np.zeros(0, bool)
    kept, owner = low[whole], text[:len(low)][whole]
    short = np.flatnonzero((each > 0) & (each < window))
    if len(short):
        # The texts between two short ones must not count, so each run of grams ends at its own text.
        cuts = np.stack([first[short], first[short + 1]], 1).ravel()
        ends = np.minimum.reduceat(np.r_[keys, np.uint64(0)], cuts)[::2]
        kept, owner = np.r_[kept, ends], np.r_[owner, short]
        order = np.argsort(owner, kind="stable")
        kept, owner = kept[order], owner[order]
    new = np.r_[True, (np.diff(kept) != 0) | (np.diff(owner) != 0)][:len(kept)]
    kept, owner = kept[new], owner[new]
    kept = kept >> np.uint64(32) << np.uint64(32) | (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF)))
    return np.split(kept, np.searchsorted(owner, np.arange(1, len(texts))))


def to_text(kept: np.ndarray) -> str:
    return kept.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two fingerprints' hashes that both have, 0 to 1; two empty ones are alike."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    if not len(a) and not len(b):
        return 1.0
    both = np.concatenate([a, b])
    both.sort()
    return 2 * int((both[1:] == both[:-1]).sum()) / len(both)


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Return (doc_id, fingerprint) for every document."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [to_text(x) for x in fingerprint_texts(texts, gram, window)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(mark, "doc_id long, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows (part, extra, doc_id, text) in which each document is followed by the one with the next smaller id.

    Documents are dealt by ranges of ids and sorted within them.  The largest document of
    each range also goes, as an extra row, to the end of the range above it; that of the
    highest range goes to the end of the lowest, so the last document is followed by the first.
    """
    docs = docs.select("doc_id", "text")
    total = docs.count()
    ranges = min(MOST_RANGES, total // RANGE_ROWS + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [1.0], 10 * MOST_RANGES)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            part = np.searchsorted(cuts, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(np.zeros(len(ids), bool)), *batch.columns],
                ["part", "extra", "doc_id", "text"])

    parts = docs.mapInArrow(deal, "part int, extra boolean, doc_id long, text string")
    ids = docs.select("doc_id", F.lit(None).cast("string").alias("text")).mapInArrow(
        deal, "part int, extra boolean, doc_id long, text string")
    tops = sorted((r.part, r.top) for r in ids.groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    above = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}

    def lead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            ids = batch.column("doc_id").to_pylist()
            rows = [k for k, i in enumerate(ids) if i in above]
            if rows:
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([above[ids[k]] for k in rows], pa.int32()), pa.array([True] * len(rows)),
                     chosen.column("doc_id"), chosen.column("text")], batch.schema.names)

    return (parts.mapInArrow(lead, parts.schema).repartition("part")
            .sortWithinPartitions("part", "extra", F.desc("doc_id"), "text"))


def compare_edited(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document and an edited text, whose last third comes from the next document.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next).  Next means the next smaller doc_id, and for the smallest the largest.
    """

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in (c for b in batches for c in chunks(b, "text", 1 << 20)):
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns)))
            held = rows[-1:]
            texts = [r[3] or "" for r in rows]
            pairs = [k for k in range(len(rows) - 1) if rows[k][0] == rows[k + 1][0] and not rows[k][1]]
            if not pairs:
                continue
            edited = [texts[k][:len(texts[k]) - len(texts[k]) // 3] + texts[k + 1][:len(texts[k]) // 3] for k in pairs]
            own, new = fingerprint_texts(texts, gram, window), fingerprint_texts(edited, gram, window)
            columns = [
                ("doc_id", pa.int64(), [rows[k][2] for k in pairs]),
                ("n_chars", pa.int64(), [len(texts[k]) for k in pairs]),
                ("edited_sha256", pa.string(), [hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                ("fingerprint", pa.string(), [to_text(own[k]) for k in pairs]),
                ("edited_fingerprint", pa.string(), [to_text(x) for x in new]),
                ("near_edited", pa.float64(), [likeness(own[k], x) for k, x in zip(pairs, new)]),
                ("near_next", pa.float64(), [likeness(own[k], own[k + 1]) for k in pairs]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for _, t, v in columns], [n for n, _, _ in columns])

    return beside_next(docs).mapInArrow(
        mark, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with how alike they are."""
    return compare_edited(spark.read.parquet(f"{sf_dir}/documents.parquet"))
