"""Live counts, sketches and hourly leaderboards over a view stream.

Copies of a view (identical rows) are recognised by a deduplicating state store, so
every count below counts a view once. Running totals never close, so they keep
every id and count a view however late it comes; the windowed forms close, so
their ids expire with the watermark.

* :func:`running_counts` and :func:`running_sketch` are streaming
  aggregations in update mode: each batch emits the new totals of the keys it
  touched, and the maintained table is the newest total per key
  (:func:`keyflow.streaming.batchlog.latest_per_key`). They reuse the batch
  operators, so the final table equals the batch result.
* :func:`arrival_closed_counts` counts views per (window, item) and emits a
  window once it is closed: a view counts only when it arrives before
  ``window end + close_after``. The watermark follows the times at which windows close, not the
  arrival times, so a view that counts is never dropped while its window is open, whatever order
  files land in. Views that come later change no published board;
  :func:`keyflow.plans.views.leaderboard_corrections` lists the places they would change.
* :func:`watermark_closed_counts` is Spark's own event-time rule: the window
  closes when the event-time watermark (newest event time minus ``delay``)
  passes its end, and later views of it are dropped.

In both windowed forms all items of a window are emitted in the same batch,
so ranking inside ``foreachBatch`` (:func:`rank_windows`) is exact. A window
still open when the input ends is emitted once the watermark passes it, for
instance on a heartbeat row carrying a later time and no item.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.functions.timecols import US_PER_HOUR, floor_micros, micros
from keyflow.operators import frequency, sketch
from keyflow.operators.sketch import SketchShape
from keyflow.streaming import groups


def running_counts(stream: DataFrame, item: str = "item", name: str = "views", id_col: str = "view_id") -> DataFrame:
    """Streaming count per item (update mode); views without an item are ignored."""
    views = stream.select(id_col, item).filter(F.col(item).isNotNull()).dropDuplicates([id_col])
    return frequency.count_by(views, [item], name)


def running_sketch(stream: DataFrame, shape: SketchShape, item: str = "item", id_col: str = "view_id") -> DataFrame:
    """Streaming Count-Min sketch cells ``(row_idx, bucket, cnt)`` (update mode)."""
    views = stream.select(id_col, item).dropDuplicates([id_col])
    return sketch.build(views, item, shape)


def arrival_closed_counts(stream: DataFrame, width_us: int = US_PER_HOUR, close_after_us: int = US_PER_HOUR,
                          item: str = "item", event: str = "viewed_at", arrival: str = "received_at",
                          id_col: str = "view_id") -> DataFrame:
    """Per closed window and item, ``(window_start, item, views)``; append mode.

    Windows are the UTC-aligned intervals of ``width_us`` of ``event``; a view
    counts when ``arrival < window end + close_after_us``. A window is emitted
    once, after the first views of the interval that begins when it closes.
    """
    if width_us <= 0 or close_after_us < 0:
        raise ValueError("window width must be positive and the close delay non-negative")
    open_us = width_us + close_after_us
    w = floor_micros(micros(event), width_us)
    # A view dated ahead of its arrival does not close the windows in between. The millisecond
    # makes rows late just when the window's time is up, not before.
    closes = F.least(w, floor_micros(micros(arrival), width_us)) + F.lit(open_us + 1000)
    counted = (stream.select(id_col, item, w.alias("_w"), micros(arrival).alias("_arrived"), F.timestamp_micros(closes).alias("_closes"))
               .withWatermark("_closes", f"{open_us} microseconds").dropDuplicates([id_col, "_closes"])
               .filter(F.col("_arrived") < F.col("_w") + F.lit(open_us)).select("_w", item, "_closes"))
    item_type = counted.schema[item].dataType.simpleString()

    def count(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Most calls hold few counts, which dictionaries merge much cheaper than data frames do.
        counts: defaultdict[int, Counter] = defaultdict(Counter)
        for window, name, views in zip(*(state.get if state.exists else ((), (), ()))):
            counts[window][name] = views
        if not state.hasTimedOut:
            for batch in batches:
                for (window, name), views in batch.groupby(["_w", item], sort=False).size().items():
                    counts[window][name] += views
        due = {window: -(-(window + open_us) // 1000) for window in counts}
        # The same rule in every group, so that a window's items all come in one batch.
        closed = [window for window in counts if due[window] < state.getCurrentWatermarkMs()]
        done = [(window, name, views) for window in closed for name, views in counts.pop(window).items()]
        still_open = [(window, name, views) for window in counts for name, views in counts[window].items()]
        groups.keep(state, tuple(map(list, zip(*still_open))), min((due[window] for window in counts), default=None))
        if done:
            yield pd.DataFrame(done, columns=["_w", item, "views"])

    return groups.spread(counted.filter(F.col(item).isNotNull()), item).applyInPandasWithState(
        count, f"_w long, {item} {item_type}, views long", f"windows array<long>, items array<{item_type}>, views array<long>",
        "append", GroupStateTimeout.EventTimeTimeout).select(F.timestamp_micros("_w").alias("window_start"), item, "views")


def watermark_closed_counts(stream: DataFrame, width: str = "1 hour", delay: str = "1 hour",
                            item: str = "item", event: str = "viewed_at", id_col: str = "view_id") -> DataFrame:
    """Per window and item, ``(window_start, item, views)`` once the event-time watermark closes it."""
    views = stream.select(id_col, item, event).withWatermark(event, delay).dropDuplicates([id_col, event])
    counts = views.groupBy(F.window(event, width).alias("_win"), item).agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("_win.start").alias("window_start"), item, "views")


def rank_windows(counts: DataFrame, k: int, item: str = "item", count_col: str = "views") -> DataFrame:
    """Top ``k`` items of every window in a batch of closed-window counts."""
    ranked = frequency.top_k_per_group(counts.filter(F.col(item).isNotNull()), ["window_start"], k,
                                       count_col, [item])
    return ranked.select("window_start", F.col("rank").cast("int"), item, count_col)
