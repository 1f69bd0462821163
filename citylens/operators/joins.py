"""Join helpers: broadcast only what is proven small.

A broadcast hint overrides Spark's own size check, so a dimension that grows
past expectations would be shipped whole to every executor.  ``sized_broadcast``
counts the rows first (a metadata-cheap job for Parquet dimensions) and hints a
broadcast only under a bound; above it the join is left to the planner, which
shuffles or lets adaptive execution choose at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be shipped to every executor.  A row of these
# tables is well under a kilobyte, so the bound keeps a broadcast under ~100 MB.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, each time it is asked, so
    the bound holds for the data as it is now.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
