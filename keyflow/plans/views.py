"""Jobs over the item view log: frequencies, leaderboards, sketches, heavy hitters.

Every job counts a view once per ``view_id`` (the log repeats some rows) and
ignores views without an item. Items are exact text: case, blanks and Unicode
forms are never folded.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_HOUR, micros, utc_floor, utc_timestamp
from keyflow.operators import frequency, sketch
from keyflow.operators.sketch import SketchShape
from keyflow.session import run_folder, table_root
from keyflow.sources import sinks
from keyflow.sources.tables import split_on_null, unique_views, view_events

LEADERBOARD_K = 10
WINDOW_K = 5
# Sketch error settings of the leaderboard: error 1e-5 of the total, confidence 0.9999.
LEADERBOARD_EPS = 0.00001
LEADERBOARD_CONFIDENCE = 0.9999

# Items that an hourly summary tracks; keeps its error below that of the leaderboard.
TRACKED_ITEMS = 390_000


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_views(view_events(spark, data_dir))


def item_views(views: DataFrame) -> DataFrame:
    return frequency.count_by(views, ["item"], "views")


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct views of every item."""
    return item_views(_views(spark, data_dir))


ITEM_FREQUENCY_SQL = """
SELECT item, count(DISTINCT view_id) AS views
FROM view_events WHERE item IS NOT NULL GROUP BY item
"""


def topk_items_exact(spark: SparkSession, data_dir: str, k: int = LEADERBOARD_K) -> DataFrame:
    """The k most viewed items, views descending then item ascending."""
    counts = item_frequency(spark, data_dir)
    return frequency.top_k(counts, k, "views", ["item"]).select(
        F.col("rank").cast("int"), "item", "views")


TOPK_ITEMS_EXACT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, item) AS INTEGER) AS rank, item, views
FROM (SELECT item, count(DISTINCT view_id) AS views FROM view_events
      WHERE item IS NOT NULL GROUP BY item)
ORDER BY views DESC, item LIMIT 10
"""


def heavy_hitters(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Items with at least ``phi`` of all counted views, with their share."""
    counts = item_frequency(spark, data_dir)
    return frequency.heavy_hitters(counts, "views", phi).select("item", "views", "share")


HEAVY_HITTERS_SQL = """
WITH c AS (SELECT item, count(DISTINCT view_id) AS views FROM view_events
           WHERE item IS NOT NULL GROUP BY item),
     t AS (SELECT sum(views) AS n FROM c)
SELECT item, views, views / n AS share FROM c, t WHERE views * 1000 >= n
"""


def heavy_hitters_approx(spark: SparkSession, data_dir: str, phi: float = 0.001,
                         eps: float = 0.0001) -> DataFrame:
    """Heavy hitters from a bounded-memory Misra-Gries summary.

    With ``ceil(1/eps)`` counters every estimate lies in [views, views + eps*N];
    items whose estimate reaches ``phi*N`` are reported, so every true heavy
    hitter appears and none below ``(phi - eps) * N`` does.
    """
    views = _views(spark, data_dir)
    n = views.select(F.count(F.lit(1))).scalar()
    counters = math.ceil(1 / Fraction(str(eps)))
    cands = sketch.misra_gries(views, "item", counters, "est_views")
    return cands.filter(frequency.reaches_share(F.col("est_views"), phi, n)).select("item", "est_views")


def windowed_item_views(views: DataFrame) -> DataFrame:
    hourly = views.withColumn("window_start", utc_floor("viewed_at", US_PER_HOUR))
    return frequency.count_by(hourly, ["window_start", "item"], "views")


def windowed_topk_items(spark: SparkSession, data_dir: str, k: int = WINDOW_K) -> DataFrame:
    """Top k items of each UTC hour of view time."""
    counts = windowed_item_views(_views(spark, data_dir))
    ranked = frequency.top_k_per_group(counts, ["window_start"], k, "views", ["item"])
    return ranked.select("window_start", F.col("rank").cast("int"), "item", "views")


WINDOWED_TOPK_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT view_id, item, viewed_at FROM view_events WHERE item IS NOT NULL),
     c AS (SELECT time_bucket(INTERVAL 1 HOUR, viewed_at) AS window_start, item, count(*) AS views
           FROM v GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, item, views FROM r WHERE rank <= 5
"""


def leaderboard_shape(cell_hash: str = "md5") -> SketchShape:
    return SketchShape.from_error(LEADERBOARD_EPS, LEADERBOARD_CONFIDENCE, cell_hash)


def cms_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-Min sketch table of item views (eps 1e-5, confidence 0.9999)."""
    counts = item_views(_views(spark, data_dir))
    return sketch.build_from_counts(counts, "item", "views", leaderboard_shape())


CMS_BUILD_SQL = """
WITH v AS (SELECT DISTINCT view_id, item FROM view_events WHERE item IS NOT NULL)
SELECT CAST(r AS INTEGER) AS row_idx,
       CAST((('0x' || substr(md5(CAST(r AS VARCHAR) || ':' || item), 1, 8))::BIGINT) % 271829 AS INTEGER) AS bucket,
       count(*) AS cnt
FROM v, range(10) t(r) GROUP BY 1, 2
"""

MERGE_SPLIT_AT = "2026-03-08 00:00:00"


def cms_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of the views before and after 2026-03-08 UTC, added cell by cell."""
    views = _views(spark, data_dir)
    cut = utc_timestamp(MERGE_SPLIT_AT)
    shape = leaderboard_shape()
    first = sketch.build_from_counts(item_views(views.filter(F.col("viewed_at") < cut)), "item", "views", shape)
    second = sketch.build_from_counts(item_views(views.filter(F.col("viewed_at") >= cut)), "item", "views", shape)
    return sketch.merge(first, second)


def cms_estimate(spark: SparkSession, data_dir: str, eps: float = 0.002,
                 confidence: float = 0.99) -> DataFrame:
    """Per distinct item, its estimate from a small sketch (never below the truth)."""
    views = _views(spark, data_dir)
    # The sketch lives only inside this job, so the cheaper in-engine cell hash serves.
    shape = SketchShape.from_error(eps, confidence, "xxhash64")
    counts = item_views(views)
    cells = sketch.build_from_counts(counts, "item", "views", shape)
    est = sketch.estimate(cells, counts, "item", shape, est_col="est_views", carry=["views"])
    return est.select("item", "est_views")


def cms_error_audit(spark: SparkSession, data_dir: str, width: int = 512, depth: int = 4) -> DataFrame:
    """Exact and estimated views per item for a fixed small sketch, and the overestimate."""
    views = _views(spark, data_dir)
    shape = SketchShape(width, depth)
    exact = item_views(views)
    cells = sketch.build_from_counts(exact, "item", "views", shape)
    est = sketch.estimate(cells, exact, "item", shape, est_col="est_views", carry=["views"])
    return est.select("item", "views", "est_views", (F.col("est_views") - F.col("views")).alias("over"))


CMS_ERROR_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT view_id, item FROM view_events WHERE item IS NOT NULL),
     h AS (SELECT item, r, (('0x' || substr(md5(CAST(r AS VARCHAR) || ':' || item), 1, 8))::BIGINT) % 512 AS b
           FROM v, range(4) t(r)),
     cells AS (SELECT r, b, count(*) AS cnt FROM h GROUP BY r, b),
     exact AS (SELECT item, count(*) AS views FROM v GROUP BY item),
     est AS (SELECT DISTINCT h.item, h.r, cells.cnt FROM h JOIN cells USING (r, b)),
     e AS (SELECT item, min(cnt) AS est_views FROM est GROUP BY item)
SELECT item, views, est_views, est_views - views AS over FROM exact JOIN e USING (item)
"""


def topk_items_approx(spark: SparkSession, data_dir: str, k: int = LEADERBOARD_K) -> DataFrame:
    """Leaderboard of the k items with the highest sketch estimates (eps 1e-5, conf 0.9999)."""
    views = _views(spark, data_dir)
    # The sketch is probed only inside this job, so the cheaper in-engine cell hash serves.
    shape = leaderboard_shape("xxhash64")
    counts = item_views(views)
    cells = sketch.build_from_counts(counts, "item", "views", shape)
    est = sketch.estimate(cells, counts, "item", shape, est_col="est_views", carry=["views"])
    return frequency.top_k(est, k, "est_views", ["item"]).select(
        F.col("rank").cast("int"), "item", "est_views")


def windowed_topk_items_approx(spark: SparkSession, data_dir: str, k: int = WINDOW_K) -> DataFrame:
    """Hourly top k items ranked by a fresh sketch per window (eps 1e-5, conf 0.9999)."""
    # The explicit null filter equals the one the join would infer on the
    # sketch side only, so both sides keep one plan and share its shuffle.
    counts = windowed_item_views(_views(spark, data_dir)).filter(F.col("window_start").isNotNull())
    shape = leaderboard_shape("xxhash64")
    cells = sketch.build_from_counts(counts, "item", "views", shape, groups=["window_start"])
    est = sketch.estimate(cells, counts, "item", shape, groups=["window_start"], est_col="est_views",
                          carry=["views"])
    ranked = frequency.top_k_per_group(est, ["window_start"], k, "est_views", ["item"])
    return ranked.select("window_start", F.col("rank").cast("int"), "item", "est_views")


def view_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view log once per view_id; views without an item go to a quarantine table."""
    split = split_on_null(view_events(spark, data_dir), "view_id", "item")
    root = table_root(spark, "view_events_clean", data_dir)
    sinks.publish(split.quarantine, f"{root}/quarantine")
    path = sinks.publish(split.clean, f"{root}/clean")
    return spark.read.parquet(path)


VIEW_EVENTS_CLEAN_SQL = """
SELECT DISTINCT view_id, item, viewed_at, received_at, channel FROM view_events WHERE item IS NOT NULL
"""


def leaderboard_corrections(spark: SparkSession, data_dir: str, k: int = WINDOW_K) -> DataFrame:
    """Places of hourly boards whose item changes once late views are counted.

    A board is published when its hour ends, from the views that have arrived by
    then; the final board counts every view of the hour.
    """
    closes = utc_floor("viewed_at", US_PER_HOUR) + F.expr("INTERVAL 1 HOUR")
    counts = (view_events(spark, data_dir).filter(F.col("item").isNotNull())
              .select("view_id", "item", utc_floor("viewed_at", US_PER_HOUR).alias("window_start"),
                      (F.col("received_at") < closes).cast("bigint").alias("in_time"))
              .dropDuplicates(["view_id"]).groupBy("window_start", "item")
              .agg(F.count(F.lit(1)).alias("final_views"), F.sum("in_time").alias("published_views")))

    def board(name: str) -> DataFrame:
        ranked = frequency.top_k_per_group(counts.filter(F.col(f"{name}_views") > 0), ["window_start"], k,
                                           f"{name}_views", ["item"])
        return ranked.select("window_start", F.col("rank").cast("int"), F.col("item").alias(f"{name}_item"), f"{name}_views")

    return (board("final").join(board("published"), ["window_start", "rank"], "left")
            .filter(~F.col("final_item").eqNullSafe(F.col("published_item")))
            .select("window_start", "rank", "published_item", "published_views", "final_item", "final_views"))


LEADERBOARD_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT view_id, item, received_at, time_bucket(INTERVAL 1 HOUR, viewed_at) AS window_start
           FROM view_events WHERE item IS NOT NULL),
     f AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY final_views DESC, final_item) AS rank
           FROM (SELECT window_start, item AS final_item, count(*) AS final_views FROM v GROUP BY ALL)),
     p AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY published_views DESC, published_item) AS rank
           FROM (SELECT window_start, item AS published_item, count(*) AS published_views FROM v
                 WHERE received_at < window_start + INTERVAL 1 HOUR GROUP BY ALL))
SELECT window_start, CAST(rank AS INTEGER) AS rank, published_item, published_views, final_item, final_views
FROM f LEFT JOIN p USING (window_start, rank)
WHERE rank <= 5 AND final_item IS DISTINCT FROM published_item
"""


def store_hourly_summaries(views: DataFrame, root: str, tracked: int = TRACKED_ITEMS) -> None:
    """Store one mergeable summary of the most viewed items for each UTC hour of ``views``.

    A summary tracks up to ``tracked`` items, so its size does not follow the traffic. Estimates
    are exact while an hour has fewer items than three quarters of that, and else differ from the
    exact counts by less than 3 / ``tracked`` of the summed views.
    """
    hourly = views.groupBy(utc_floor("viewed_at", US_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.call_function("approx_top_k_accumulate", F.col("item"), F.lit(tracked)).alias("summary"))
    sinks.publish(hourly, root)


def trailing_boards(summaries: DataFrame, hours: int = 24, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """At every full hour, the ``k`` most viewed items of the ``hours`` before, from hourly summaries alone."""
    boards = F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.timestamp_micros(micros("hour") + h * US_PER_HOUR))
    spans = summaries.select(F.explode(boards).alias("board_at"), "summary").groupBy("board_at").agg(
        F.call_function("approx_top_k_combine", F.col("summary"), F.lit(tracked)).alias("summary"))
    # More than k are asked for, so that items with as many views as the last one are put in order of their names.
    found = spans.select("board_at", F.inline(F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(20 * k))))
    ranked = frequency.top_k_per_group(found.withColumnRenamed("count", "est_views"), ["board_at"], k, "est_views", ["item"])
    return ranked.select("board_at", F.col("rank").cast("int"), "item", "est_views")


def trailing_day_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed items of the past 24 hours, at every full hour."""
    root = run_folder(spark, "trailing_day_leaderboard")
    store_hourly_summaries(_views(spark, data_dir), root)
    return trailing_boards(sinks.read_current(spark, root))


#: Exact boards; they equal the estimates while a day has fewer items than the summaries track.
TRAILING_DAY_LEADERBOARD_SQL = """
WITH v AS (SELECT DISTINCT view_id, item, viewed_at FROM view_events WHERE item IS NOT NULL),
     h AS (SELECT time_bucket(INTERVAL 1 HOUR, viewed_at) AS hour, item, count(*) AS n FROM v GROUP BY 1, 2),
     b AS (SELECT hour + to_hours(CAST(i AS INTEGER)) AS board_at, item, sum(n) AS est_views
           FROM h CROSS JOIN range(1, 25) t(i) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY board_at ORDER BY est_views DESC, item) AS rank FROM b)
SELECT board_at, CAST(rank AS INTEGER) AS rank, item, CAST(est_views AS BIGINT) AS est_views FROM r WHERE rank <= 10
"""
