"""Pack documents into training sequences: concatenate and cut.

Documents are tokenised once, each followed by an end token, and thought of as one long
stream that is cut every ``length`` tokens.  Only the very last sequence can be short.

1. Every partition tokenises its documents and notes where each begins within it.
2. Running sums over the partitions' token totals give each partition its place in the
   stream, and so each document.  One number per partition passes through the driver.
3. Each document is cut where the stream's sequences end.  A piece records its document,
   its place there, its sequence and its place in that sequence.

A null or empty text still has its end token.  A text of any length is cut, never
dropped or shortened.  An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.storage import stored
from kirana.llm.words import BYTE_BASE, WHITE, chunks, mix, spans, text_buffer

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
END_TOKEN = 0
LENGTH = 1024

#: How the vocabulary's texts are split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file and the bytes in each of its tokens, read once per process."""
    if path not in _encoders:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, np.int64)
        size[list(ranks.values())] = [len(token) for token in ranks]
        _encoders[path] = (tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                             special_tokens=SPECIAL), size)
    return _encoders[path]


def encode(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts end to end, and where each text's begin.

    A lone space between two words always begins a new token, so texts are cut there and
    each different stretch is encoded once.  The first and last stretch of a text, whose
    surroundings differ, are encoded by themselves.
    """
    model, size = encoder(path)
    data, offsets = text_buffer(column)
    # White space beyond ASCII has one of these first bytes; what follows them may be white.
    opens = WHITE[data] | np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    closes = opens.copy()
    closes[1:] |= opens[:-1] & (data[1:] >= 128)
    closes[2:] |= opens[:-2] & (data[2:] >= 128)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & ~closes[:-2] & ~opens[2:]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(cut)
    end = np.r_[start[1:], len(data)][:len(start)]
    first = np.searchsorted(start, offsets)
    full = np.flatnonzero(np.diff(first))
    edge = np.zeros(len(start), bool)
    edge[first[:-1][full]] = edge[first[1:][full] - 1] = True
    for special in SPECIAL:
        for k in _holding(column, special):
            edge[first[k]:first[k + 1]] = True
    inner = np.flatnonzero(~edge)
    keys = mix(spans(data, start[inner], end[inner], BYTE_BASE))
    _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
    sample = inner[sample]
    length = end[sample] - start[sample]
    upto = np.cumsum(length)
    take = np.arange(upto[-1] if len(upto) else 0) + np.repeat(start[sample] - upto + length, length)
    known = np.array(model.encode_ordinary(data[take].tobytes().decode()), np.int64)
    begins = np.searchsorted(np.cumsum(size[known]), np.r_[0, upto], "right")
    return _gather(column, model, data, (start, end, first), edge, inner, (known, begins, which))


def _holding(column: pa.Array, special: str) -> np.ndarray:
    import pyarrow.compute as pc
    return np.flatnonzero(pc.fill_null(pc.match_substring(column, special), False).to_numpy(zero_copy_only=False))


def _gather(column, model, data, cuts, edge, inner, inside) -> tuple[np.ndarray, np.ndarray]:
    """Put the tokens of all stretches in the order of the texts."""
    start, end, first = cuts
    known, begins, which = inside
    specials = {int(k) for s in SPECIAL for k in _holding(column, s)}
    tokens, count, source = [known], np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    count[inner], source[inner] = np.diff(begins)[which], begins[:-1][which]
    at = len(known)
    edges = np.flatnonzero(edge)
    owner = np.searchsorted(first, edges, "right") - 1
    raw = data.tobytes()
    for k, text in zip(edges.tolist(), owner.tolist()):
        if text in specials:
            if k != first[text]:
                continue
            found = model.encode(raw[start[k]:end[first[text + 1] - 1]].decode(), allowed_special="all")
        else:
            found = model.encode_ordinary(raw[start[k]:end[k]].decode())
        tokens.append(np.array(found, np.int64))
        count[k], source[k] = len(found), at
        at += len(found)
    tokens = np.concatenate(tokens)
    upto = np.cumsum(count)
    ids = tokens[np.arange(upto[-1] if len(upto) else 0) + np.repeat(source - upto + count, count)]
    return ids.astype("<u4"), np.r_[0, upto][first]


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return (part, place, doc_id, ids): each document's tokens and where it begins in its partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
        part, place = TaskContext.get().partitionId(), 0
        for batch in (c for b in batches for c in chunks(b, "text")):
            ids, first = encode(batch.column("text"), path)
            held = [np.append(ids[a:b], np.uint32(END_TOKEN)).tobytes() for a, b in zip(first[:-1], first[1:])]
            size = np.diff(first) + 1
            begin = place + np.cumsum(size) - size
            place += int(size.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), part, np.int32)), pa.array(begin), batch.column("doc_id"),
                 pa.array(size), pa.array(held, pa.binary())], ["part", "place", "doc_id", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "part int, place long, doc_id long, doc_tokens long, ids binary")


def pack(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids).

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    """
    tokens = stored(tokenise(docs, tokenizer_dir), "tokens")
    totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect())
    before = dict(zip([t.part for t in totals], np.cumsum([0, *[t.n for t in totals]]).tolist()))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "ids", 16 << 20)):
            part, place, doc_id, size = (batch.column(k).to_numpy() for k in range(4))
            begin = place + np.array([before[p] for p in part.tolist()], np.int64)
            pieces = (begin + size - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(begin)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + (begin // length)[row]
            low = np.maximum(sequence * length, begin[row])
            high = np.minimum((sequence + 1) * length, (begin + size)[row])
            start = low - begin[row]
            held = batch.column("ids").to_pylist()
            ids = [held[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (start + high - low).tolist())]
            columns = {"doc_id": doc_id[row], "start": start, "length": high - low,
                       "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64), "doc_tokens": size[row],
                       "sequence_id": sequence, "offset": low - sequence * length, "ids": pa.array(ids, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return tokens.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; one row per piece, without its tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("ids")
