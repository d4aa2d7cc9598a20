"""Interrupted migrations, updates from a later delivery and the export of the whole graph."""

from __future__ import annotations

import pytest

from quadmill.config import MigrationConfig
from quadmill.plans import migration as MG
from quadmill.plans.context import context
from quadmill.session import run_folder


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    done = MG.Migration(context(spark, small_dir), run_folder(spark, "migration-test"))
    done.run()
    return done


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conversions_write_each_statement_once(whole):
    assert len({folder for folder, _ in whole.graph_after("conversions").folders.values()}) == 1


def test_resumed_run_reaches_the_same_graph(spark, small_dir, whole):
    ctx = context(spark, small_dir)
    out = run_folder(spark, "migration-test")
    MG.Migration(context(spark, small_dir), out).run(stop_after="cases")
    assert [r["stage"] for r in MG.Migration(ctx, out).status().collect() if r["completed"]][-1] == "cases"
    resumed = MG.Migration(context(spark, small_dir), out)
    resumed.run()

    a, b = whole.final_graph(), resumed.final_graph()
    assert a.count() > 0 and same(a, b)

    # A finished run can be called again.
    for _ in range(2):
        again = MG.migrate(spark, small_dir, out=out)
        assert again.completed()[MG.AUDIT].statements == 3
        assert again.final_graph().exceptAll(a).count() == 0
