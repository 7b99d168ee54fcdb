"""State of many keys in few entries of the state store.

A call of a Python state function costs about a millisecond, whatever it does, so a call for each
key makes a live job slow once it has very many keys. Here keys are spread by hash over a fixed
number of groups, and one call advances all keys of a group. The number of groups is part of a
job's checkpoint: changing it needs a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

#: Enough to keep a cluster's cores busy, few enough to make small batches cheap.
GROUPS = 256


def spread(stream: DataFrame, key: str) -> GroupedData:
    """``stream`` grouped by the group of ``key``."""
    return stream.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int")).groupBy("key_group")


def keep(state: GroupState, lists: tuple[list, ...], due_ms: int | None) -> None:
    """Store a group's ``lists`` until the watermark passes ``due_ms``; a group without any entry is removed."""
    if not any(lists):
        if state.exists:
            state.remove()
        return
    state.update(lists)
    if due_ms is not None:
        state.setTimeoutTimestamp(max(due_ms, state.getCurrentWatermarkMs(), 1))
