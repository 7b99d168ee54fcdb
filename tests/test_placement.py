from __future__ import annotations

import bisect
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pytest

from keyflow.functions.hashing import murmur3_32
from tests.oracle import duck


def _utc(text: str) -> pd.Timestamp:
    return pd.Timestamp(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


class BruteRing:
    """Sorted points and owners, built with plain Python for comparison."""

    def __init__(self, nodes: pd.DataFrame, t: pd.Timestamp, vnodes: int = 100) -> None:
        members = [r.node_name for r in nodes.itertuples()
                   if r.joined_at <= t and (pd.isna(r.left_at) or t < r.left_at)]
        owner: dict[int, str] = {}
        for m in members:
            names = [f"{m}-{i}" for i in range(vnodes)]
            for pos in murmur3_32(names).tolist():
                if pos not in owner or m.encode() > owner[pos].encode():
                    owner[pos] = m
        self.pos = sorted(owner)
        self.owner = owner

    def node(self, key: str) -> str | None:
        if not self.pos:
            return None
        h = int(murmur3_32([key])[0])
        i = bisect.bisect_left(self.pos, h)
        return self.owner[self.pos[i if i < len(self.pos) else 0]]


@pytest.fixture(scope="module")
def nodes(sf001):
    return duck(sf001, "SELECT node_name, joined_at, left_at FROM cluster_nodes")


@pytest.fixture(scope="module")
def clients(sf001):
    return duck(sf001, "SELECT DISTINCT client_key FROM api_requests WHERE client_key IS NOT NULL")["client_key"].tolist()


def _load(ring_: BruteRing, per_client: Counter) -> Counter:
    load = Counter()
    for client, n in per_client.items():
        load[ring_.node(client)] += n
    return load


def _owner(points: list[tuple[int, str]], h: int) -> str | None:
    """Owner of hash ``h``: first point at or after it, wrapping; None on an empty ring."""
    if not points:
        return None
    pos = [p for p, _ in points]
    i = bisect.bisect_left(pos, h)
    return points[i % len(points)][1]


def test_murmur3_column_matches_function(spark):
    from keyflow.functions.hashing import murmur3
    # Made-up keys with repeats, nulls, an empty string and non-ASCII text.
    vals = ["a", None, "b", "a", "", "naïve", None, "b" * 300, "a", "ключ"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, k string")
    got = {r["i"]: r["h"] for r in df.select("i", murmur3("k").alias("h")).collect()}
    want = {i: (None if v is None else int(murmur3_32([v])[0])) for i, v in enumerate(vals)}
    assert got == want
    assert want[0] == 0x3C2569B2 and want[4] == 0
