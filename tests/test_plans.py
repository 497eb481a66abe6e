"""Physical-plan checks: no Python evaluation, no single task over raw rows, pruned scans."""

import contextlib
import io

from crashlens.plans import exploration, records
from tests.conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_gap_fill_never_uses_one_task(spark):
    plan = _plan(records.offset_fill_by_id(spark, sf_dir("0.001")))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan
    assert "Window" in plan and "hashpartitioning(_bucket" in plan


def test_flagship_prunes_columns_and_broadcasts_top_states(spark):
    plan = _plan(exploration.hourly_accidents_top_states(spark, sf_dir("0.001")))
    assert "EvalPython" not in plan
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject(limit=3" in plan
    assert "ReadSchema: struct<State:string,Weather_Timestamp:timestamp_ntz>" in plan
    assert "partial_count" in plan
