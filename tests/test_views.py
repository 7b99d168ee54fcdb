from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keyflow.operators import frequency, sketch
from keyflow.operators.sketch import SketchShape
from keyflow.plans import views
from keyflow.sources import sinks
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (views.item_frequency, views.ITEM_FREQUENCY_SQL),
    (views.topk_items_exact, views.TOPK_ITEMS_EXACT_SQL),
    (views.heavy_hitters, views.HEAVY_HITTERS_SQL),
    (views.windowed_topk_items, views.WINDOWED_TOPK_ITEMS_SQL),
    (views.cms_build, views.CMS_BUILD_SQL),
    (views.cms_error_audit, views.CMS_ERROR_AUDIT_SQL),
    (views.view_events_clean, views.VIEW_EVENTS_CLEAN_SQL),
    (views.trailing_day_leaderboard, views.TRAILING_DAY_LEADERBOARD_SQL),
])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_cms_merge_equals_build(spark, sf001):
    assert_same(views.cms_merge(spark, sf001), sf001, views.CMS_BUILD_SQL)


def test_cms_shape_from_error():
    assert SketchShape.from_error(0.00001, 0.9999) == SketchShape(271829, 10)
    assert SketchShape.from_error(0.002, 0.99) == SketchShape(1360, 5)


def test_cms_estimate_bounds(spark, sf001):
    est = views.cms_estimate(spark, sf001).toPandas().set_index("item")["est_views"]
    exact = duck(sf001, views.ITEM_FREQUENCY_SQL).set_index("item")["views"]
    assert set(est.index) == set(exact.index)
    over = est - exact.reindex(est.index)
    n = exact.sum()
    assert (over >= 0).all()
    assert (over <= 0.002 * n).mean() >= 0.99


def test_row_sums_equal_views(spark, sf001):
    cells = views.cms_build(spark, sf001)
    sums = {r["row_idx"]: r["s"] for r in cells.groupBy("row_idx").agg(F.sum("cnt").alias("s")).collect()}
    n = int(duck(sf001, "SELECT count(DISTINCT view_id) n FROM view_events WHERE item IS NOT NULL")["n"][0])
    assert sums == {r: n for r in range(10)}


def test_topk_approx_within_error(spark, sf001):
    got = views.topk_items_approx(spark, sf001).toPandas()
    exact = duck(sf001, views.ITEM_FREQUENCY_SQL).set_index("item")["views"]
    kth = sorted(exact, reverse=True)[9]
    n = exact.sum()
    assert list(got["rank"]) == list(range(1, 11))
    assert all(exact[i] >= kth - 0.00001 * n for i in got["item"])
    assert all(e >= exact[i] for i, e in zip(got["item"], got["est_views"]))


def test_windowed_topk_approx_within_error(spark, sf001):
    got = views.windowed_topk_items_approx(spark, sf001).toPandas()
    exact = duck(sf001, views.WINDOWED_TOPK_ITEMS_SQL.replace("WHERE rank <= 5", ""))
    exact["window_start"] = exact["window_start"].dt.tz_convert("UTC").dt.tz_localize(None)
    got["window_start"] = got["window_start"].dt.tz_localize(None) if got["window_start"].dt.tz is not None \
        else got["window_start"]
    by_w = exact.groupby("window_start")
    for w, g in got.groupby("window_start"):
        ew = by_w.get_group(w).set_index("item")["views"]
        kth = sorted(ew, reverse=True)[min(4, len(ew) - 1)]
        nw = ew.sum()
        assert all(ew[i] >= kth - 0.00001 * nw for i in g["item"])
    assert set(got["window_start"]) == set(exact["window_start"])


def test_heavy_hitters_approx_guarantees(spark, sf001):
    got = views.heavy_hitters_approx(spark, sf001).toPandas().set_index("item")["est_views"]
    exact = duck(sf001, views.ITEM_FREQUENCY_SQL).set_index("item")["views"]
    n = exact.sum()
    heavy = set(exact[exact * 1000 >= n].index)
    assert heavy <= set(got.index)
    for item, e in got.items():
        assert exact[item] >= (0.001 - 0.0001) * n
        assert exact[item] <= e <= exact[item] + 0.0001 * n


def test_misra_gries_small_counters(spark):
    # Made-up items: one dominant, several medium, a long tail of singletons.
    items = ["hot"] * 300 + ["warm-%d" % (i % 5) for i in range(200)] + ["t%d" % i for i in range(500)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    n = len(items)
    k = 9
    got = {r["item"]: r["est"] for r in sketch.misra_gries(df, "item", k).collect()}
    for item in set(items):
        true = items.count(item)
        if item in got:
            assert true <= got[item] <= true + n / (k + 1)
        else:
            assert true <= n / (k + 1)
    assert "hot" in got


def test_topk_tie_break_and_small_k(spark):
    df = spark.createDataFrame([(x,) for x in ["c", "a", "b"]], "item string")
    got = frequency.top_k(frequency.count_by(df, ["item"], "views"), 2, "views", ["item"]).collect()
    assert [(r["item"], r["views"], r["rank"]) for r in got] == [("a", 1, 1), ("b", 1, 2)]
    df2 = spark.createDataFrame([(x,) for x in "abbccc"], "item string")
    got2 = frequency.top_k(frequency.count_by(df2, ["item"], "views"), 2, "views", ["item"]).collect()
    assert [(r["item"], r["views"]) for r in got2] == [("c", 3), ("b", 2)]


def test_cms_unseen_item_is_zero(spark):
    shape = SketchShape(64, 3)
    empty = spark.createDataFrame([], "item string")
    cells = sketch.build(empty, "item", shape)
    probe = spark.createDataFrame([("never",)], "item string")
    assert sketch.estimate(cells, probe, "item", shape).collect()[0]["est"] == 0


def test_cms_wide_sketch_separates_java_hash_twins(spark):
    # "Aa" and "BB" share a Java string hash; independent row hashes keep them apart.
    df = spark.createDataFrame([("Aa",)] * 3 + [("BB",)], "item string")
    shape = SketchShape(math.ceil(math.e / 0.00001), 10)
    est = sketch.estimate(sketch.build(df, "item", shape), df.distinct(), "item", shape)
    assert {r["item"]: r["est"] for r in est.collect()} == {"Aa": 3, "BB": 1}


def test_leaderboard_corrections_match_sql(spark, sf001):
    assert_same(views.leaderboard_corrections(spark, sf001), sf001, views.LEADERBOARD_CORRECTIONS_SQL)


def test_trailing_boards_of_small_summaries_stay_within_their_error(spark, sf001, tmp_path):
    """Summaries that track far fewer items than there are; their map has at least 4/3 as many places."""
    tracked = 600
    views.store_hourly_summaries(views._views(spark, sf001), str(tmp_path), tracked)
    boards = views.trailing_boards(sinks.read_current(spark, str(tmp_path)), tracked=tracked).toPandas()
    exact = duck(sf001, views.TRAILING_DAY_LEADERBOARD_SQL).groupby("board_at")["est_views"].agg(list)
    span_views = duck(sf001, """SELECT board_at, count(*) AS n FROM (SELECT DISTINCT view_id, viewed_at FROM view_events
        WHERE item IS NOT NULL) JOIN (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, viewed_at) + to_hours(CAST(i AS INTEGER)) AS board_at
        FROM view_events CROSS JOIN range(1, 25) t(i)) ON viewed_at >= board_at - INTERVAL 24 HOUR AND viewed_at < board_at
        GROUP BY 1""").set_index("board_at")["n"]
    boards["board_at"] = boards["board_at"].dt.tz_localize("UTC")
    assert set(boards["board_at"]) == set(exact.index)
    for at, board in boards.groupby("board_at"):
        allowed = 3 / tracked * span_views[at]
        best = board.sort_values("rank")["est_views"].tolist()
        assert all(abs(a - b) <= 2 * allowed for a, b in zip(best, exact[at]))
