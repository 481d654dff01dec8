"""Put totals of a group back on each of its rows.

A window sum would move every row of a group to one task, and a group can hold a
third of a table. Here each task adds up its own rows, the small table of sums is
completed by key, and comes back to the rows through the sized join of
``kiln.operators.joins``: as a broadcast, or dealt over many tasks for a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.joins import HotKeys, enrich
from kiln.session import new_work_dir


def with_group_totals(df: DataFrame, totals: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``df`` with a sum per entry of ``totals``, which maps a new column to its key and value columns.

    Rows without a key form one group. NULL values are skipped, and a group that has
    no other gets NULL. ``df`` is written to the shared folder once, then read for each sum.
    """
    path = new_work_dir(df.sparkSession, "group-totals")
    df.write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    # A struct is never NULL, so rows without a key find their total as well.
    keys = {name: f"__key_{i}" for i, name in enumerate(totals)}
    out = rows.withColumns({keys[name]: F.struct(key) for name, (key, _) in totals.items()})
    hot = HotKeys(out, *[[k] for k in keys.values()])
    for name, (key, value) in totals.items():
        sums = rows.groupBy(F.struct(key).alias("__of")).agg(F.sum(value).alias(name))
        out = enrich(out, sums, [keys[name]], ["__of"], hot=hot).drop("__of")
    return out.drop(*keys.values())
