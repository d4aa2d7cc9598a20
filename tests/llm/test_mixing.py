"""Source mixing and the filter audit against plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quadmill.llm import filter_audit, mixing
from quadmill.llm.text import words_of
from tests.llm.samples import documents, table


def targets(sizes):
    """Shares by weight, with the excess over three copies dealt out again until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    out, open_ones, rest = {}, set(names), float(sum(sizes.values()))
    while open_ones:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_ones) for s in open_ones}
        above = {s for s in open_ones if share[s] > 3 * sizes[s]}
        if not above:
            return out | share
        for s in above:
            out[s] = 3.0 * sizes[s]
            rest -= out[s]
        open_ones -= above
    return out


@pytest.mark.parametrize("bound", [mixing.BROADCAST_BYTES, 0])
def test_targets_and_copies(spark, monkeypatch, bound):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", bound)
    docs = table(spark).withColumn("size", F.size(words_of(F.col("text")))).withColumnRenamed("lang", "mix")
    found = mixing.repetitions(docs, "size").collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
    want = targets(sizes)
    assert len(found) == len(documents())
    for r in found:
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(want[r.source])
        rate = want[r.source] / sizes[r.source]
        assert int(rate) <= r.mix.copies <= min(int(rate) + 1, 3)
    again = mixing.repetitions(docs.repartition(5), "size").collect()
    assert {(r.doc_id, r.mix.copies) for r in again} == {(r.doc_id, r.mix.copies) for r in found}


def test_sources_come_near_their_targets(spark):
    rows = [(i, "word " * (1 + i % 9), "en", f"s{i % 5}" if i % 3 else "s0", 5) for i in range(20_000)]
    docs = table(spark, rows).withColumn("size", F.size(words_of(F.col("text"))))
    taken = mixing.repetitions(docs, "size").groupBy("source").agg(
        F.sum(F.col("size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"))
    for r in taken.collect():
        assert r.taken == pytest.approx(r.target, rel=0.05)
    assert mixing.mixed(docs, "size").count() == mixing.repetitions(docs, "size").agg(F.sum("mix.copies")).first()[0]


def test_mixing_empty_and_wordless_tables(spark):
    docs = table(spark, []).withColumn("size", F.lit(0))
    assert mixing.repetitions(docs, "size").count() == 0
    rows = [(1, None, "en", None, 0), (2, "", "en", "a", 0)]
    assert [r.mix.copies for r in mixing.repetitions(table(spark, rows).withColumn("size", F.lit(None).cast("int")), "size").collect()] == [0, 0]


def failures(rows):
    """Failed filters per document, in plain Python."""
    out, first = [], {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc)
    for doc, text, _, source, _ in rows:
        text = text or ""
        w = [x for x in text.translate({ord(c): " " for c in "\t\n\x0b\f\r"}).split(" ") if x]
        fails = {
            "A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": first[text] != doc,
        }
        out.append((doc, source or "", {f for f, failed in fails.items() if failed}))
    return out


def test_filter_audit_equals_brute_force(spark):
    rows = documents() + [(900 + i, f"{t} #1 | GO", "en", None if i % 2 else "", 0) for i, (_, t, *_) in enumerate(documents()[:9])]
    failing = filter_audit.with_failures(table(spark, rows))
    docs = failing.withColumn("good", F.col("doc_id") % 3 == 0).withColumn("toxic", F.when(F.col("doc_id") % 5 == 0, True))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, "ABCDE").collect()}
    parts = defaultdict(list)
    for doc, part, fails in failures(rows):
        parts[part].append((doc, fails))
    assert len(found) == 600 * len(parts)
    for part, members in parts.items():
        removals, want = defaultdict(int), {}
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                removals[f] += len(gone)
                want["".join(order), step] = (
                    f, len(left), len(gone), sum(f in m[1] for m in members) - len(gone), sum(m[1] == {f} for m in members),
                    sum(m[0] % 3 == 0 for m in gone), sum(m[0] % 5 == 0 for m in gone))
        for (order, step), (f, *counts) in want.items():
            assert found[part, order, step] == (*counts, removals[f])


def test_filter_audit_of_an_empty_table(spark):
    docs = filter_audit.with_failures(table(spark, [])).withColumn("good", F.lit(True)).withColumn("toxic", F.lit(True))
    assert filter_audit.audit(docs, "ABCDE").count() == 0
