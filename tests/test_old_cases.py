"""Stored cases folded into new ones, against plain Python over the same graph."""

from __future__ import annotations

from collections import defaultdict

from quadmill import config as V
from quadmill.operators import mapping as M
from quadmill.plans import cases, old_cases


def test_moves_purges_and_counts(spark, small_dir):
    ctx, old = old_cases._stored(spark, small_dir)
    quads = {tuple(q) for q in old.collect()} | {tuple(q) for q in cases.case_quads(ctx).collect()}
    typed = {s for _, s, p, o, *_ in quads if p == V.RDF_TYPE and o == V.DOSSIER + "Dossier"}
    ids, parts = defaultdict(set), defaultdict(set)
    for _, s, p, o, kind, *_ in quads:
        if s in typed and p == V.DCT + "identifier":
            ids[s].add(o)
        if p == V.PART and kind == "iri":
            parts[s].add(o)
    by_id = defaultdict(set)
    for s, names in ids.items():
        for name in names:
            by_id[name].add(s)
    olds = {(s, name) for s, names in ids.items() for name in names if s.endswith(name)}
    moved = {(name, new, part) for s, name in olds for new in by_id[name] - {s} for part in parts[s]}
    found = {tuple(r) for r in old_cases.move_case_parts(spark, small_dir).collect()}
    assert moved and {r for r in found if (r[0], r[1], r[2]) in moved} == moved

    purged = old_cases.purge_old_cases(spark, small_dir).collect()
    assert {r.old_case for r in purged} == {s for s, _ in olds}
    assert {r.old_case for r in purged if r.replaced} == {s for s, name in olds if by_id[name] - {s}}

    steps = {r.step: r for r in old_cases.migrate_cases(spark, small_dir).collect()}
    gone = {s for s, _ in olds}
    links = {(new, part) for _, new, part in moved} | {(s, part) for s in parts for part in parts[s]}
    replaced = {s for s, name in olds if by_id[name] - {s}}
    kept = {(s, part) for s, part in links if s not in replaced or (s, part) in {(n, q) for _, n, q in moved}}
    others = {q for q in quads if q[2] != V.PART or q[4] != "iri"}
    assert steps["move_case_parts"].statements == len(others) + len(kept)
    assert steps["purge_old_cases"].statements == sum(q[1] not in gone for q in others) + sum(s not in gone for s, _ in kept)


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    """Statements take far more memory than their size in a shuffle tells, so their rows decide on the number of tasks."""
    monkeypatch.setattr(M, "ROWS_PER_TASK", 10)
    quads = spark.range(100).selectExpr("'g' g", "concat('s', id % 50) s", "'p' p", "'o' o", "'iri' o_kind", "'' dt", "'' lang")
    once = M.distinct(quads, 100)
    assert once.rdd.getNumPartitions() == 11
    assert once.count() == 50
