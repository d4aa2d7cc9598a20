"""Language-model scores: a weighted backoff automaton learnt from the corpus and run over every text.

The automaton has a state per history (the word before) and a root.  A state has
a weighted arc for each word seen after its history, and a weighted failure arc
to the root, which has an arc for every word.  A text is read once from left to
right: each word takes its arc from the present state, or else the failure arc
and the root's arc, and leads to its own state.  The log-probabilities of the
arcs taken add up.

The automaton of a large corpus fits in no single memory.  Documents are dealt
into shards; each shard asks for the counts of just the words and word pairs
that occur in it.  The counts live in buckets by hash: a bucket adds up what all
shards have seen of its keys and answers each shard.  So a shard builds exactly
the part of the automaton that its own texts visit, and a very common word costs
one entry per shard.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.byte_text import blocks, bucket_spans, word_hash, word_spans
from quadmill.llm.shingles import LETTER, LOWER, mixed
from quadmill.llm.text import read_table

SHARD_BYTES = 8_000_000
BLOCK_BYTES = 2_000_000
# How many counts of its own a history must have to fail over with a probability of a half.
PRIOR = 2000.0
# Taken from each word's count and given to unknown words.
DISCOUNT = 0.5
END = np.uint64(2)
START = np.uint64(4)
WORD, PAIR = np.uint64(0), np.uint64(1)  # the lowest bit of a key


def shard_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of all documents, each closed by END, and where each document begins (and the last ends)."""
    tokens, sizes = [], []
    for chunk in texts.chunks:
        for _, data, offsets in blocks(chunk, BLOCK_BYTES):
            lower = LOWER[data]
            starts, ends = word_spans(LETTER[lower], offsets)
            words = mixed(word_hash(lower, starts, ends)) & ~np.uint64(1)
            bounds = np.searchsorted(starts, offsets)
            tokens.append(np.insert(words, bounds[1:], END))
            sizes.append(np.diff(bounds) + 1)
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
    return (np.concatenate(tokens) if tokens else np.zeros(0, dtype=np.uint64)), np.concatenate(([0], np.cumsum(sizes)))


def pair_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The key of each token and the state it is read in: the token before it, or START."""
    state = np.concatenate((tokens[-1:], tokens[:-1]))
    state[bounds[:-1]] = START
    return mixed(state * np.uint64(3) + tokens) | PAIR


def asked_keys(tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The sorted distinct keys, and where the tokens, the pairs and END lie among them."""
    keys, place = np.unique(np.concatenate((tokens, pairs, [END])), return_inverse=True)
    return keys, place[: len(tokens)], place[len(tokens) : -1], int(place[-1])


def requests(n_buckets: int):
    """Per shard: one row for each bucket with the shard's keys there and their training counts."""

    def run(table: pa.Table) -> pa.Table:
        tokens, bounds = shard_tokens(table["text"])
        pairs = pair_keys(tokens, bounds)
        keys, token_at, pair_at, _ = asked_keys(tokens, pairs)
        learns = ~np.asarray(table["held_out"].combine_chunks().to_numpy(zero_copy_only=False), dtype=bool)
        learns = np.repeat(learns, np.diff(bounds))
        counts = np.bincount(np.concatenate((token_at[learns], pair_at[learns])), minlength=len(keys))
        spans = bucket_spans(keys, n_buckets)
        return pa.table(
            {
                "bucket": pa.array(range(n_buckets), type=pa.int64()),
                "shard": pa.array([table["shard"][0].as_py()] * n_buckets, type=pa.int64()),
                "keys": pa.array([keys[i:j].tobytes() for i, j in spans], type=pa.binary()),
                "counts": pa.array([packed(counts[i:j]) for i, j in spans], type=pa.binary()),
            }
        )

    return run


def packed(counts: np.ndarray) -> bytes:
    """Counts in 4 bytes each, or 8 where one needs them; the first byte says which."""
    width = 4 if counts.max(initial=0) < 2**32 else 8
    return zlib.compress(bytes([width]) + counts.astype(f"<u{width}").tobytes(), 1)


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    raw = [zlib.decompress(x.as_buffer()) for x in column]
    return [np.frombuffer(x, dtype=f"<u{x[0]}", offset=1) for x in raw]


def answers(table: pa.Table) -> pa.Table:
    """Per bucket: the total counts of the keys that each shard asked for, and the bucket's share of the corpus sums."""
    asked = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["keys"]]
    flat = np.concatenate(asked)
    keys, place = np.unique(flat, return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate(unpack(table["counts"])), minlength=len(keys)).astype(np.int64)
    words = totals[(keys & np.uint64(1)) == WORD]
    ends = np.cumsum([len(x) for x in asked])
    split = np.split(totals[place], ends[:-1])
    n = len(asked)
    return pa.table(
        {
            "shard": table["shard"].combine_chunks(),
            "bucket": table["bucket"].combine_chunks(),
            "counts": pa.array([packed(x) for x in split], type=pa.binary()),
            "tokens": pa.array([int(words.sum())] * n, type=pa.int64()),
            "types": pa.array([int((words > 0).sum())] * n, type=pa.int64()),
        }
    )


@dataclass
class Automaton:
    """Log10 weights of all arcs that a shard's texts can take; words and pairs go by their place among its keys."""

    root: np.ndarray  # the root's arc of each word
    failure: np.ndarray  # the failure arc of each word's state
    arc: np.ndarray  # the arc of each pair, from the state of its first word; NaN where training lacks the pair

    @classmethod
    def build(cls, counts: np.ndarray, token_at: np.ndarray, state_at: np.ndarray, pair_at: np.ndarray, total: int, types: int):
        """Smooth the counts; each token in the texts stands for the arc of its word from its state."""
        word = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * max(types, 1)) / max(total, 1)
        arc = np.full(len(counts), np.nan)
        seen = counts[pair_at] > 0
        pair, state = pair_at[seen], state_at[seen]
        arc[pair] = np.log10((counts[pair] + PRIOR * word[token_at[seen]]) / (counts[state] + PRIOR))
        return cls(np.log10(word), np.log10(PRIOR / (counts + PRIOR)), arc)

    def run(self, token_at: np.ndarray, state_at: np.ndarray, pair_at: np.ndarray) -> np.ndarray:
        """The weight that each token adds on the way from left to right."""
        own = self.arc[pair_at]
        return np.where(np.isnan(own), self.failure[state_at] + self.root[token_at], own)


def scores(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Run the shard's part of the automaton over its documents."""
    counts = counts.sort_by("bucket")
    total, types = (sum(counts[c].to_pylist()) for c in ("tokens", "types"))
    tokens, bounds = shard_tokens(docs["text"])
    _, token_at, pair_at, end_at = asked_keys(tokens, pair_keys(tokens, bounds))
    weights = np.concatenate(unpack(counts["counts"])).astype(float)
    # The state each token is read in is that of the token before; a text starts in the state of END.
    state_at = np.concatenate((token_at[-1:], token_at[:-1]))
    state_at[bounds[:-1]] = end_at
    word = weights[token_at]
    known = word > 0
    base = np.log10((word + 0.1) / (total + 0.1 * (types + 1)))
    model = Automaton.build(weights, token_at, state_at, pair_at, total, types)
    taken = model.run(token_at, state_at, pair_at)
    add = lambda x: np.add.reduceat(x, bounds[:-1]) if len(x) else x
    return pa.table(
        {
            "doc": docs["doc"].combine_chunks(),
            "held_out": docs["held_out"].combine_chunks(),
            "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(add(known.astype(np.int64))),
            "train_tokens": pa.array(np.full(len(bounds) - 1, total, dtype=np.int64)),
            "base_score": pa.array(add(base)),
            "score": pa.array(add(taken)),
        }
    )


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, held_out, token counts, ``base_score`` and ``score`` (both log10 of a probability).

    The model learns from all documents but every tenth, chosen by a checksum of
    the key.  Tokens are lower-cased words and one end per text, so null and empty
    texts have one token.  ``base_score`` comes from smoothed word counts alone.
    All words that training lacks count as one unknown word.  Rows with a null key
    are learnt from; repeated rows count as often as they stand there.
    """
    size = docs.select(F.sum(F.octet_length(text)), F.count("*")).first()
    n = max(1, math.ceil(((size[0] or 0) + 20 * size[1]) / SHARD_BYTES))
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))
    dealt = docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(n)).alias("shard"),
        F.col(key).alias("doc"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        held_out.alias("held_out"),
    ).repartition(n, "shard")
    kind = docs.schema[key].dataType.simpleString()
    asked = dealt.groupBy("shard").applyInArrow(requests(n), "bucket long, shard long, keys binary, counts binary")
    told = asked.groupBy("bucket").applyInArrow(answers, "shard long, bucket long, counts binary, tokens long, types long")
    out = f"doc {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(scores, out)
    return scored.withColumnRenamed("doc", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score_texts(read_table(spark, folder, "documents"))
