"""The size-checked broadcast."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from citylens.operators.joins import sized_broadcast


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    with_hint = big.join(sized_broadcast(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in _plan(with_hint)
    assert sized_broadcast(big, max_rows=10) is big
