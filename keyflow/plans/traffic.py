"""Jobs over the gateway request log: hot clients, limiters, shaping and audits.

A request logged twice (same ``request_id``) is one request. Client keys are
exact text (case, blanks and tabs count); requests without a client key are
never decided. Per client, requests are taken in order of (``ts``,
``request_id``) and the time of a request is ``ts`` in microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.timecols import US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND, floor_micros, micros, utc_day
from keyflow.operators import admission, bucket_scan, busy_keys, frequency, kvlog, shaping
from keyflow.operators.admission import (AnchoredWindow, ClockWindow, LeakyBucketMeter, Rate, SlidingLog,
                                         TokenBucket)
from keyflow.session import run_folder, table_root
from keyflow.sources import sinks
from keyflow.sources.tables import api_requests, split_on_null, unique_requests
from keyflow.streaming import batchlog

# Limiter settings: bucket capacity 5 with 1 token (or unit) per 60 s; window
# limiters allow 10 requests per 10 minutes; the shaping queue serves one
# request every 2 s.
BUCKET_CAPACITY = 5
BUCKET_RATE = Rate(1, 60 * US_PER_SECOND)
WINDOW_LIMIT = 10
WINDOW_US = 10 * US_PER_MINUTE
QUEUE_GAP_US = 2 * US_PER_SECOND
LATE_AFTER_US = 5 * US_PER_MINUTE


def token_bucket() -> TokenBucket:
    return TokenBucket(BUCKET_CAPACITY, BUCKET_RATE)


def limiters() -> dict[str, admission.Limiter]:
    """The five limiters compared on the same traffic, by name."""
    return {
        "token_bucket": token_bucket(),
        "leaky_bucket_meter": LeakyBucketMeter(BUCKET_CAPACITY, BUCKET_RATE),
        "fixed_window_anchored": AnchoredWindow(WINDOW_LIMIT, WINDOW_US),
        "sliding_window_log": SlidingLog(WINDOW_LIMIT, WINDOW_US),
        "fixed_window_clock": ClockWindow(WINDOW_LIMIT, WINDOW_US),
    }


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, client and time of every request with a client key, each once."""
    return unique_requests(api_requests(spark, data_dir))


# ---------------------------------------------------------------- hot clients

def topk_clients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k clients with the most requests."""
    counts = frequency.count_by(requests(spark, data_dir), ["client_key"], "requests")
    return frequency.top_k(counts, k, "requests", ["client_key"]).select(
        F.col("rank").cast("int"), "client_key", "requests")


TOPK_CLIENTS_SQL = """
WITH c AS (SELECT client_key, count(DISTINCT request_id) AS requests FROM api_requests
           WHERE client_key IS NOT NULL GROUP BY client_key)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client_key) AS INTEGER) AS rank, client_key, requests
FROM c ORDER BY requests DESC, client_key LIMIT 20
"""


def topk_endpoints_daily(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most requested endpoints of each UTC day."""
    reqs = api_requests(spark, data_dir).select("request_id", "ts", "endpoint").distinct()
    counts = frequency.count_by(reqs.withColumn("day", utc_day("ts")), ["day", "endpoint"], "requests")
    ranked = frequency.top_k_per_group(counts, ["day"], k, "requests", ["endpoint"])
    return ranked.select("day", F.col("rank").cast("int"), "endpoint", "requests")


TOPK_ENDPOINTS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, endpoint FROM api_requests),
     c AS (SELECT CAST(ts AS DATE) AS day, endpoint, count(*) AS requests FROM r GROUP BY 1, 2),
     k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, endpoint) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, endpoint, requests FROM k WHERE rank <= 3
"""


def hot_clients_daily(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Clients with at least ``phi`` of a UTC day's requests (null keys count in the total)."""
    reqs = api_requests(spark, data_dir).select("request_id", "client_key", "ts").distinct()
    per = frequency.count_by(reqs.withColumn("day", utc_day("ts")), ["day", "client_key"], "requests")
    totals = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    # One row per UTC day: its size follows the time span, never the request volume.
    joined = per.filter(F.col("client_key").isNotNull()).join(F.broadcast(totals), "day")
    return (joined.filter(frequency.reaches_share(F.col("requests"), phi, F.col("_total")))
            .select("day", "client_key", "requests", (F.col("requests") / F.col("_total")).alias("share")))


HOT_CLIENTS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_key, ts FROM api_requests),
     c AS (SELECT CAST(ts AS DATE) AS day, client_key, count(*) AS requests FROM r GROUP BY 1, 2),
     t AS (SELECT day, sum(requests) AS total FROM c GROUP BY day)
SELECT day, client_key, requests, requests / total AS share FROM c JOIN t USING (day)
WHERE client_key IS NOT NULL AND requests * 100 >= total
"""


def request_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request log once per id; requests without a client key go to a quarantine."""
    split = split_on_null(api_requests(spark, data_dir), "request_id", "client_key")
    root = table_root(spark, "request_log_clean", data_dir)
    sinks.publish(split.quarantine, f"{root}/quarantine")
    return spark.read.parquet(sinks.publish(split.clean, f"{root}/clean"))


REQUEST_LOG_CLEAN_SQL = """
SELECT DISTINCT * FROM api_requests WHERE client_key IS NOT NULL
"""


def late_requests(spark: SparkSession, data_dir: str, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Requests that reached the log more than five minutes after they were made."""
    reqs = api_requests(spark, data_dir).select("request_id", "client_key", "ts", "received_at").distinct()
    lag = micros("received_at") - micros("ts")
    return reqs.withColumn("lag_us", lag).filter(F.col("lag_us") > late_after_us)


LATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, client_key, ts, received_at, epoch_us(received_at) - epoch_us(ts) AS lag_us
FROM api_requests WHERE epoch_us(received_at) - epoch_us(ts) > 300000000
"""


# ---------------------------------------------------------------- limiters

def _decide(spark: SparkSession, data_dir: str, chosen: dict[str, admission.Limiter],
            keep: tuple[str, ...] = ()) -> DataFrame:
    return busy_keys.decisions(requests(spark, data_dir), chosen, keep=keep, hot=hot_clients(api_requests(spark, data_dir)))


def hot_clients(log: DataFrame) -> DataFrame:
    """Clients that limiters split by time, counted before copies are removed: one cheap scan."""
    return kvlog.hot_keys(log.select("client_key").filter(F.col("client_key").isNotNull()), "client_key")


def _bucket_decide(spark: SparkSession, data_dir: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return bucket_scan.bucket_decisions(requests(spark, data_dir), limiters()[name], keep=keep,
                                        hot=hot_clients(api_requests(spark, data_dir)))


def token_bucket_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token bucket (capacity 5, 1 token per 60 s, starts full) decision per request."""
    return _bucket_decide(spark, data_dir, "token_bucket")


def leaky_bucket_meter_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaky bucket meter (capacity 5, drains 1 per 60 s, starts empty) decision per request."""
    return _bucket_decide(spark, data_dir, "leaky_bucket_meter")


def fixed_window_anchored_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed window opened at the client's first request: 10 per 10 minutes."""
    return _decide(spark, data_dir, {"admitted": limiters()["fixed_window_anchored"]})


def sliding_window_log_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding window log: at most 10 admitted requests in any closed 10-minute span."""
    return _decide(spark, data_dir, {"admitted": limiters()["sliding_window_log"]})


def fixed_window_clock_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-aligned 10-minute windows: the first 10 requests of a client's window pass."""
    reqs = requests(spark, data_dir).select("request_id", "client_key", "ts")
    return admission.clock_window_admission(reqs, WINDOW_LIMIT, WINDOW_US).select(
        "request_id", "client_key", "admitted")


FIXED_WINDOW_CLOCK_ADMISSION_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_key, ts FROM api_requests WHERE client_key IS NOT NULL)
SELECT request_id, client_key,
       row_number() OVER (PARTITION BY client_key, epoch_us(ts) // 600000000 ORDER BY ts, request_id) <= 10
         AS admitted
FROM r
"""


def leaky_bucket_queue_departures(spark: SparkSession, data_dir: str, gap_us: int = QUEUE_GAP_US) -> DataFrame:
    """Departure time and wait of each request through a per-client FIFO served every 2 s."""
    reqs = requests(spark, data_dir).select("request_id", "client_key", "ts")
    out = shaping.fifo_departures(reqs, ["client_key"], "ts", "request_id", gap_us)
    return out.select("request_id", "client_key", F.timestamp_micros("departure_us").alias("departure_at"),
                      "wait_us")


LEAKY_BUCKET_QUEUE_DEPARTURES_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_key, ts FROM api_requests WHERE client_key IS NOT NULL),
     n AS (SELECT *, epoch_us(ts) AS us,
                  row_number() OVER (PARTITION BY client_key ORDER BY ts, request_id) AS rn FROM r),
     d AS (SELECT *, rn * 2000000 + max(us - rn * 2000000) OVER (PARTITION BY client_key ORDER BY ts, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dep FROM n)
SELECT request_id, client_key, make_timestamp(dep) AS departure_at, dep - us AS wait_us FROM d
"""


def queue_wait_report(spark: SparkSession, data_dir: str, gap_us: int = QUEUE_GAP_US) -> DataFrame:
    """Per client: requests, longest and mean wait in the shaping queue, last departure."""
    dep = leaky_bucket_queue_departures(spark, data_dir, gap_us)
    return dep.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("wait_us").alias("max_wait_us"),
        F.avg("wait_us").alias("mean_wait_us"),
        F.max("departure_at").alias("last_departure_at"),
    )


QUEUE_WAIT_REPORT_SQL = f"""
WITH q AS ({LEAKY_BUCKET_QUEUE_DEPARTURES_SQL})
SELECT client_key, count(*) AS requests, max(wait_us) AS max_wait_us, avg(wait_us) AS mean_wait_us,
       max(departure_at) AS last_departure_at
FROM q GROUP BY client_key
"""


def backend_queue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how long requests wait when all clients share one queue before the database.

    The backend serves twice the average traffic. ``queue_left`` counts the requests that
    are still waiting when the hour ends. Requests without a client key count too.
    """
    reqs = api_requests(spark, data_dir).select("request_id", "ts").distinct()
    gap = reqs.agg(F.expr("(unix_micros(max(ts)) - unix_micros(min(ts))) div (2 * nullif(count(*), 0))")).first()[0] or 0
    # All traffic is one queue, so its pieces are short: a piece is one task's work.
    served = shaping.fifo_departures(reqs, [], "ts", "request_id", gap, chunk_us=10 * US_PER_SECOND)
    moves = (served.groupBy(floor_micros(micros("ts"), US_PER_HOUR).alias("came"),
                            floor_micros(F.col("departure_us"), US_PER_HOUR).alias("left"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("wait_us") > 0).alias("delayed"),
                  F.max("wait_us").alias("longest"), F.sum(F.col("wait_us").cast("double")).alias("waited")))
    came = moves.select(F.col("came").alias("hour"), F.col("n").alias("requests"), "delayed", "longest", "waited", F.col("n").alias("change"))
    left = moves.select(F.col("left").alias("hour"), (-F.col("n")).alias("change"))
    hours = came.unionByName(left, allowMissingColumns=True).groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.sum("delayed").alias("delayed"), F.max("longest").alias("max_wait_us"),
        F.sum("waited").alias("waited"), F.sum("change").alias("change"))
    return (hours.withColumn("queue_left", F.sum("change").over(Window.orderBy("hour")))
            .filter("requests is not null")
            .select(F.timestamp_micros("hour").alias("hour_start"), "requests", "delayed", "max_wait_us",
                    (F.col("waited") / F.col("requests")).alias("mean_wait_us"), "queue_left"))


BACKEND_QUEUE_LOAD_SQL = """
WITH r AS (SELECT DISTINCT request_id, epoch_us(ts) AS us FROM api_requests),
     g AS (SELECT (max(us) - min(us)) // (2 * count(*)) AS gap FROM r),
     n AS (SELECT *, row_number() OVER (ORDER BY us, request_id) AS rn FROM r, g),
     d AS (SELECT us, rn * gap + max(us - rn * gap) OVER (ORDER BY us, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dep FROM n),
     h AS (SELECT us // 3600000000 AS hour, count(*) AS requests, count_if(dep > us) AS delayed,
                  max(dep - us) AS max_wait_us, avg(dep - us) AS mean_wait_us FROM d GROUP BY hour)
SELECT make_timestamp(hour * 3600000000) AS hour_start, requests, delayed, max_wait_us, mean_wait_us,
       (SELECT count(*) FROM d WHERE us < (hour + 1) * 3600000000 AND dep >= (hour + 1) * 3600000000) AS queue_left
FROM h
"""


def token_bucket_limit_plan(spark: SparkSession, data_dir: str, capacities: tuple[int, ...] = (5, 10, 20, 50),
                            refills: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """What each token bucket setting would have denied: one row for each capacity and refill per minute.

    All settings are decided in one pass over a client's requests.
    """
    settings = {f"bucket_{c}_{r}": (c, r) for c in capacities for r in refills}
    decided = _decide(spark, data_dir, {n: TokenBucket(c, Rate(r, 60 * US_PER_SECOND)) for n, (c, r) in settings.items()})
    clients = decided.groupBy("client_key").agg(F.count("*").alias("requests"), *[F.count_if(~F.col(n)).alias(n) for n in settings])
    totals = clients.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), *[F.struct(
        F.lit(c).alias("capacity"), F.lit(r).alias("refill_per_min"), F.coalesce(F.sum(n), F.lit(0)).alias("denied"),
        F.count_if(F.col(n) > 0).alias("throttled_clients")).alias(n) for n, (c, r) in settings.items()])
    return totals.select("requests", F.inline(F.array(*settings))).select(
        "capacity", "refill_per_min", "requests", "denied", "throttled_clients")


def burst_audit(spark: SparkSession, data_dir: str, width_us: int = WINDOW_US) -> DataFrame:
    """Per client: total requests and the peak count inside any closed 10-minute span."""
    reqs = requests(spark, data_dir).select("client_key", "ts")
    peak = shaping.peak_trailing_count(reqs, ["client_key"], micros("ts"), width_us, "peak_10min")
    totals = frequency.count_by(reqs, ["client_key"], "requests")
    return totals.join(peak, "client_key").select("client_key", "requests", "peak_10min")


BURST_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_key, epoch_us(ts) AS us FROM api_requests
           WHERE client_key IS NOT NULL),
     b AS (SELECT client_key, count(*) OVER (PARTITION BY client_key ORDER BY us
                RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS burst FROM r)
SELECT client_key, count(*) AS requests, max(burst) AS peak_10min FROM b GROUP BY client_key
"""


def token_bucket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each client's final token bucket state for a later run to resume from."""
    state = bucket_scan.bucket_final_state(requests(spark, data_dir), token_bucket(),
                                           hot=hot_clients(api_requests(spark, data_dir)))
    root = table_root(spark, "token_bucket_state", data_dir)
    return spark.read.parquet(sinks.publish(state, root))


def decide_day(spark: SparkSession, data_dir: str, root: str, day: dt.date) -> None:
    """Decide one UTC day's requests from the bucket levels that the day before left at ``root``.

    Publishes the day's decisions and every client's level after it. Readers take
    the newest complete version of a day, so a day that runs again replaces itself.
    """
    since = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    log = api_requests(spark, data_dir).filter(
        (F.col("ts") >= F.lit(since)) & (F.col("ts") < F.lit(since + dt.timedelta(days=1))))
    earlier = [d for d in sinks.list_dirs(spark, f"{root}/state") if d < day.isoformat()]
    saved = sinks.read_current(spark, f"{root}/state/{earlier[-1]}") if earlier else None
    decided = bucket_scan.bucket_decisions(unique_requests(log), token_bucket(), keep=("ts",), level_out="level",
                                           hot=hot_clients(log), start=saved)
    done = spark.read.parquet(sinks.publish(decided, f"{root}/decisions/{day}"))
    state = done.select("client_key", "level", micros("ts").alias("last_us"), "request_id")
    if saved is not None:
        state = state.unionByName(saved.withColumn("request_id", F.lit(None).cast("bigint")))
    newest = F.max_by(F.struct("level", "last_us"), F.struct("last_us", "request_id")).alias("newest")
    sinks.publish(state.groupBy("client_key").agg(newest).select("client_key", "newest.*"), f"{root}/state/{day}")


def token_bucket_daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Token bucket decisions made day by day, each day going on from the levels saved the day before.

    With ``root``, days that an earlier run finished there are not decided again.
    """
    root = root or run_folder(spark, "token_bucket_daily_run")
    days = [r["day"] for r in api_requests(spark, data_dir).filter("client_key is not null")
            .select(utc_day("ts").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        if sinks.current_path(spark, f"{root}/state/{day}") is None:
            decide_day(spark, data_dir, root, day)
    paths = [sinks.current_path(spark, f"{root}/decisions/{day}") for day in days]
    schema = "request_id bigint, client_key string, ts timestamp, admitted boolean"
    decided = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return decided.select(utc_day("ts").alias("day"), "request_id", "client_key", "admitted")


def decide_backlog(log: DataFrame, out: str) -> DataFrame:
    """Decide the requests of ``log`` by their arrival, before a live job takes over.

    The decisions become the first batch of the table at ``out``. Returns every client's
    bucket after its last request, ``client_key, level, last_us``, for
    :func:`keyflow.streaming.live_admission.handed_over`.
    """
    spark = log.sparkSession
    arrived = log.filter("client_key is not null").select("request_id", "client_key", F.col("received_at").alias("ts")).distinct()
    decided = bucket_scan.bucket_decisions(arrived, token_bucket(), keep=("ts",), level_out="level", hot=hot_clients(log))
    done = spark.read.parquet(batchlog.write_batch(decided.withColumnRenamed("ts", "received_at"), out, 0))
    return done.groupBy("client_key").agg(F.max_by(F.struct("level", micros("received_at").alias("last_us")),
                                                   F.struct("received_at", "request_id")).alias("newest")
                                          ).select("client_key", "newest.*")


def denied_by_client_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and token bucket denials per client and UTC day (one pass, no daily reset)."""
    dec = _bucket_decide(spark, data_dir, "token_bucket", keep=("ts",))
    return (dec.withColumn("day", utc_day("ts")).groupBy("client_key", "day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("admitted"), 0).otherwise(1)).cast("bigint").alias("denied")))


def top_throttled_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k clients with the most token bucket denials."""
    dec = token_bucket_admission(spark, data_dir)
    per = (dec.groupBy("client_key")
           .agg(F.sum(F.when(F.col("admitted"), 0).otherwise(1)).cast("bigint").alias("denied"),
                F.count(F.lit(1)).alias("requests"))
           .filter(F.col("denied") > 0))
    return frequency.top_k(per, k, "denied", ["client_key"]).select(
        F.col("rank").cast("int"), "client_key", "denied", "requests")


def all_decisions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """The decisions of all five limiters per request; but for busy clients, from one shuffle and one sort."""
    return _decide(spark, data_dir, limiters(), keep)


def admission_report(spark: SparkSession, data_dir: str, width_us: int = WINDOW_US) -> DataFrame:
    """Per limiter: requests, admitted, denied and the peak admitted in any closed 10-minute span."""
    names = list(limiters())
    bursts = shaping.trailing_counts(all_decisions(spark, data_dir), ["client_key"], micros("ts"), width_us, names)
    total = bursts.agg(F.count(F.lit(1)).alias("requests"), *[F.struct(
        F.lit(n).alias("algorithm"), F.count_if(n).alias("admitted"),
        # A span with the most admitted requests ends at one of them.
        F.coalesce(F.max(f"{n}_burst"), F.lit(0)).alias("peak_admitted_10min")).alias(n) for n in names])
    return total.select("requests", F.inline(F.array(*names))).select(
        "algorithm", "requests", "admitted", (F.col("requests") - F.col("admitted")).alias("denied"),
        "peak_admitted_10min")


def limiter_hot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per limiter, the fewest clients that together take more than half of its denials.

    Clients go by denials, then by key. The cut is found on the distinct numbers of
    denials, which are few (n of them need n * n / 2 denials); only clients with just
    the number at the cut are put in order of their keys, by a distributed sort.
    """
    names = list(limiters())
    root = run_folder(spark, "limiter_hot_clients")
    clients = spark.read.parquet(sinks.publish(all_decisions(spark, data_dir).groupBy("client_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array(*[F.struct(F.lit(n).alias("algorithm"), F.count_if(~F.col(n)).alias("denied")) for n in names]).alias("d")
    ), f"{root}/clients"))
    denials = clients.select("client_key", "requests", F.inline("d")).filter("denied > 0")

    by_denials = Window.partitionBy("algorithm").orderBy(F.desc("denied")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("denied") * F.col("clients")
    levels = (denials.groupBy("algorithm", "denied").agg(F.count(F.lit(1)).alias("clients"))
              .withColumn("above", F.coalesce(F.sum(held).over(by_denials), F.lit(0)))
              .withColumn("total", F.sum(held).over(Window.partitionBy("algorithm")))
              .filter("2 * above <= total")
              .withColumn("take", F.expr("(total - 2 * above) div (2 * denied) + 1")))
    listed = denials.join(levels, ["algorithm", "denied"])

    # Ids rise by one inside a sorted partition; counts of the partitions before give the rest of the rank.
    at_cut = listed.filter("take < clients").orderBy("algorithm", "client_key").withColumn(
        "id", F.monotonically_increasing_id())
    ties = spark.read.parquet(sinks.publish(at_cut, f"{root}/ties")).withColumn("piece", F.shiftright("id", 33))
    before = Window.partitionBy("algorithm").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ties.groupBy("algorithm", "piece").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    pieces = pieces.select("algorithm", "piece", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    first_ties = ties.join(pieces, ["algorithm", "piece"]).filter("id - first + skipped < take")

    everyone = clients.agg(F.sum("requests")).scalar()
    return listed.filter("take >= clients").unionByName(first_ties.select(*listed.columns)).select(
        "algorithm", "client_key", "denied", (F.col("denied") / F.col("total")).alias("denied_share"),
        "requests", (F.col("requests") / everyone).alias("request_share"))


def limiter_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests on which the sliding log and the clock-window limiters decide differently."""
    dec = _decide(spark, data_dir, {"sliding_admitted": SlidingLog(WINDOW_LIMIT, WINDOW_US),
                                    "clock_admitted": ClockWindow(WINDOW_LIMIT, WINDOW_US)}, keep=("ts",))
    return (dec.filter(F.col("sliding_admitted") != F.col("clock_admitted"))
            .select("request_id", "client_key", "ts", "sliding_admitted", "clock_admitted"))


def double_dip_audit(spark: SparkSession, data_dir: str, width_us: int = WINDOW_US) -> DataFrame:
    """Clients whose clock-window admissions exceed the limit inside some closed 10-minute span."""
    reqs = requests(spark, data_dir).select("request_id", "client_key", "ts")
    dec = admission.clock_window_admission(reqs, WINDOW_LIMIT, WINDOW_US)
    peak = shaping.peak_trailing_count(dec.filter("admitted"), ["client_key"], micros("ts"), width_us,
                                       "peak_admitted_10min")
    return peak.filter(F.col("peak_admitted_10min") > WINDOW_LIMIT)


DOUBLE_DIP_AUDIT_SQL = f"""
WITH a AS ({FIXED_WINDOW_CLOCK_ADMISSION_SQL}),
     r AS (SELECT DISTINCT request_id, client_key, epoch_us(ts) AS us FROM api_requests
           WHERE client_key IS NOT NULL),
     x AS (SELECT r.client_key, r.us FROM r JOIN a USING (request_id) WHERE a.admitted),
     b AS (SELECT client_key, count(*) OVER (PARTITION BY client_key ORDER BY us
                RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS burst FROM x)
SELECT client_key, max(burst) AS peak_admitted_10min FROM b GROUP BY client_key HAVING max(burst) > 10
"""
