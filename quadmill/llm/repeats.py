"""Exact substring dedup: cut every passage of 100 bytes or more that also starts earlier in the corpus.

Documents are dealt into shards in key order, so an earlier shard holds earlier
text.  Every 100-byte window has an anchor, the smallest hash among the shorter
strings inside it; equal windows have equal anchors.  Neighbouring windows with
one anchor form a run.

First, each shard says which runs it holds, as pairs of anchor and hash of the
whole run, and buckets by anchor answer: a run that an earlier shard holds too is
a repeat from end to end.  Only where an anchor stands in different runs, at the
edges of repeats, are single windows compared in the same way.  Prefix polynomial
hashes give the hash of any run or window at once.  So a passage in every
document costs a few entries per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.byte_text import blocks, bucket_spans, distinct, inverse_powers, prefix_hash, span_hash
from quadmill.llm.shingles import mixed
from quadmill.llm.text import read_table

LENGTH = 100
# A window is covered by 64 + 1 anchor strings, so its anchor takes seven vector minima.
SPREAD = 65
ANCHOR = LENGTH - SPREAD + 1
SHARD_BYTES = 4_000_000
BLOCK_BYTES = 1_000_000


def string_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    n = max(0, len(prefix) - size)
    return mixed((prefix[size:] - prefix[:n]) * inverse_powers(len(prefix))[:n])


def over_spread(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each SPREAD neighbouring values."""
    step = 1
    while 2 * step < SPREAD:
        values, step = best(values[:-step], values[step:]), 2 * step
    return best(values[: len(values) - (SPREAD - step)], values[SPREAD - step :])


def in_order(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc", "ascending")]).combine_chunks()


@dataclass
class Runs:
    """Runs of windows in a block of documents, by the start of their first and last window."""

    data: np.ndarray
    offsets: np.ndarray
    prefix: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    folded: np.ndarray  # whether the anchor lies in the run more than once, so windows may repeat inside it


def runs_of(data: np.ndarray, offsets: np.ndarray) -> Runs:
    prefix, none = prefix_hash(data), np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return Runs(data, offsets, prefix, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    strings = string_hashes(prefix, ANCHOR)
    anchors = over_spread(strings, np.minimum)
    for end in offsets[1:]:
        anchors[max(0, end - LENGTH + 1) : end] = 0  # such windows would cross the document's end
    edge = np.zeros(SPREAD - 1, dtype=np.uint64)
    # A string is an anchor if a window around it has no smaller one.
    places = np.flatnonzero(strings == over_spread(np.concatenate((edge, anchors, edge)), np.maximum))
    change = np.flatnonzero(anchors[1:] != anchors[:-1])
    first, last = np.append(0, change + 1), np.append(change, len(anchors) - 1)
    inside = anchors[first] > 0
    first, last = first[inside], last[inside]
    again = np.append(0, np.cumsum(strings[places[1:]] == strings[places[:-1]])) if len(places) else none
    low = np.searchsorted(places, first)
    high = np.searchsorted(places, last + SPREAD - 1, side="right") - 1
    whole = mixed(span_hash(prefix, first, last + LENGTH) + (last - first).astype(np.uint64))
    return Runs(data, offsets, prefix, first, last, anchors[first], whole, again[high] > again[low])


class Shard:
    """All runs of a shard's documents in key order, and its distinct entries (anchor, whole run)."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc", "ascending")]).combine_chunks()
        text = self.docs["text"].chunk(0) if self.docs["text"].num_chunks else pa.array([], type=pa.string())
        self.blocks = [runs_of(data, offsets) for _, data, offsets in blocks(text, BLOCK_BYTES)]
        flat = lambda name: np.concatenate([getattr(b, name) for b in self.blocks] or [np.zeros(0, dtype=np.uint64)])
        anchor, whole, self.folded = flat("anchor"), flat("whole"), flat("folded").astype(bool)
        order = np.lexsort((np.arange(len(anchor)), whole, anchor))
        anchor, whole = anchor[order], whole[order]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))[: len(anchor)]
        self.anchor, self.whole = anchor[new], whole[new]
        self.entry = np.empty(len(order), dtype=np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.leads = np.zeros(len(order), dtype=bool)  # the first run of its entry
        self.leads[order[new]] = True

    def window_hashes(self, chosen: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hashes of the windows of the chosen runs, and per block their starts."""
        hashes, starts, at = [np.zeros(0, dtype=np.uint64)], [], 0
        for b in self.blocks:
            pick = chosen[at : at + len(b.first)]
            at += len(b.first)
            sizes = (b.last - b.first + 1)[pick]
            begin = np.repeat(b.first[pick] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            starts.append(begin)
            hashes.append(mixed(span_hash(b.prefix, begin, begin + LENGTH)))
        return np.concatenate(hashes), starts


def requests(shard: int, keys: np.ndarray, whole: np.ndarray, n_buckets: int) -> pa.Table:
    spans = [(b, i, j) for b, (i, j) in enumerate(bucket_spans(keys, n_buckets)) if j > i]
    return pa.table(
        {
            "bucket": pa.array([b for b, _, _ in spans], type=pa.int64()),
            "shard": pa.array([shard] * len(spans), type=pa.int64()),
            "keys": pa.array([keys[i:j].tobytes() for _, i, j in spans], type=pa.binary()),
            "whole": pa.array([whole[i:j].tobytes() for _, i, j in spans], type=pa.binary()),
        }
    )


def answers(kind: int):
    """Per entry: does an earlier shard have it, and (for runs) does its anchor stand in different runs?"""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        asked, whole = ([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table[c]] for c in ("keys", "whole"))
        keys, ends = np.concatenate(asked), np.cumsum([len(x) for x in asked])
        several = np.zeros(len(keys), dtype=bool)
        if kind == 0:
            runs = np.concatenate(whole)
            order = np.lexsort((np.arange(len(keys)), runs, keys))
            same_key = np.append(False, keys[order][1:] == keys[order][:-1])
            lead = ~(same_key & np.append(False, runs[order][1:] == runs[order][:-1]))
            group = np.cumsum(~same_key) - 1
            several[order] = (np.bincount(group, weights=lead) > 1)[group]
        else:
            order = np.argsort(keys, kind="stable")
            lead = np.append(True, keys[order][1:] != keys[order][:-1])
        earlier = np.ones(len(keys), dtype=bool)
        earlier[order[lead]] = False
        pack = lambda x: pa.array([np.packbits(part).tobytes() for part in np.split(x, ends[:-1])], type=pa.binary())
        return pa.table(
            {
                "shard": table["shard"].combine_chunks(),
                "bucket": table["bucket"].combine_chunks(),
                "kind": pa.array([kind] * len(asked), type=pa.int64()),
                "earlier": pack(earlier),
                "several": pack(several),
                "n": pa.array([len(x) for x in asked], type=pa.int64()),
            }
        )

    return run


def told(answer: pa.Table, kind: int, name: str) -> np.ndarray:
    """The answers in the order of the shard's sorted entries."""
    rows = sorted((r for r in answer.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    parts = [np.unpackbits(np.frombuffer(r[name], dtype=np.uint8), count=r["n"]).astype(bool) for r in rows]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def open_runs(shard: Shard, answer: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Runs that are repeats as a whole, and runs whose windows other shards may have one by one."""
    earlier = told(answer, 0, "earlier")[shard.entry]
    return earlier | ~shard.leads, told(answer, 0, "several")[shard.entry] & shard.leads & ~earlier


def cut_repeats(docs: pa.Table, answer: pa.Table) -> pa.Table:
    """Spans to remove, and the bytes that stay, per document."""
    shard = Shard(docs)
    repeats, compared = open_runs(shard, answer)
    asked = distinct(shard.window_hashes(compared)[0])
    elsewhere = asked[told(answer, 1, "earlier")]
    hashes, starts = shard.window_hashes(compared | (shard.folded & ~repeats))
    order = np.argsort(hashes, kind="stable")
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    if len(elsewhere):
        repeated |= elsewhere[np.minimum(np.searchsorted(elsewhere, hashes), len(elsewhere) - 1)] == hashes
    rows, run_at, window_at = [], 0, 0
    for b, begin in zip(shard.blocks, starts):
        whole = repeats[run_at : run_at + len(b.first)]
        run_at += len(b.first)
        window_at += len(begin)
        begin = begin[repeated[window_at - len(begin) : window_at]]
        depth = np.zeros(len(b.data) + 1, dtype=np.int64)
        for opens, closes in ((b.first[whole], b.last[whole] + LENGTH), (begin, begin + LENGTH)):
            depth[opens] += 1
            depth[closes] -= 1
        cut = np.cumsum(depth[:-1]) > 0
        for i, j in zip(b.offsets[:-1], b.offsets[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], cut[i:j], [False])).astype(np.int8)))
            spans = [{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)]
            rows.append((int(j - i), spans, b.data[i:j][~cut[i:j]].tobytes()))
    sizes, spans, kept = zip(*rows) if rows else ((), (), ())
    return pa.table(
        {
            "doc": shard.docs["doc"],
            "n_bytes": pa.array(sizes, type=pa.int64()),
            "spans": pa.array(spans, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, type=pa.binary()),
        }
    )


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of its UTF-8 text.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a
    document with a smaller key, or further ahead in its own.  Matches never cross
    documents, overlaps count, and all strings are judged on the input.  Null and
    empty texts have no bytes.  ``key`` must be an integer; null keys come first,
    and among rows with one key any fixed order holds.
    """
    size = docs.select(F.sum(F.octet_length(text)), F.count("*")).first()
    n = max(1, math.ceil((size[0] or 0) / SHARD_BYTES))
    bounds = []
    if n > 1:
        shares = [i / n for i in range(1, n)]
        bounds = docs.select(F.percentile_approx(key, shares, 100 * n)).first()[0]
    bounds = np.unique(np.array(bounds, dtype=np.int64))

    @F.pandas_udf("long")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="left"))

    dealt = docs.select(
        shard(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))).alias("shard"),
        F.col(key).alias("doc"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).repartition(n, "shard")

    def ask_runs(table: pa.Table) -> pa.Table:
        shard = Shard(table)
        return requests(table["shard"][0].as_py(), shard.anchor, shard.whole, n)

    def ask_windows(table: pa.Table, answer: pa.Table) -> pa.Table:
        shard = Shard(table)
        keys = distinct(shard.window_hashes(open_runs(shard, answer)[1])[0])
        return requests(table["shard"][0].as_py() if len(table) else 0, keys, keys[:0], n)

    asked = "bucket long, shard long, keys binary, whole binary"
    answer = "shard long, bucket long, kind long, earlier binary, several binary, n long"
    shards = dealt.groupBy("shard")
    runs = shards.applyInArrow(ask_runs, asked).groupBy("bucket").applyInArrow(answers(0), answer)
    wanted = shards.cogroup(runs.groupBy("shard")).applyInArrow(ask_windows, asked)
    windows = wanted.groupBy("bucket").applyInArrow(answers(1), answer)
    kind = docs.schema[key].dataType.simpleString()
    out = f"doc {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    cut = shards.cogroup(runs.union(windows).groupBy("shard")).applyInArrow(cut_repeats, out)
    return cut.withColumnRenamed("doc", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    cut = drop_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
