"""Hash functions used to place keys on rings and in sketch cells.

Two families are offered:

* ``md5_u32`` is a pure Spark expression: the unsigned 32-bit number of the
  first eight hex digits of the MD5 of a string. It stays inside the JVM and
  whole-stage code generation, so it is the choice for per-row work such as
  Count-Min sketch buckets.
* ``murmur3_32`` is the standard MurmurHash3 x86 32-bit function over UTF-8
  bytes. Spark's built-in ``hash`` is a Murmur3 variant with a fixed seed and
  its own tail handling, so it cannot reproduce standard positions; this module
  computes them with numpy over Arrow batches (``murmur3_udf``).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# MurmurHash3 x86 32-bit mixing constants (block multipliers, rotations,
# round constant and finalizer multipliers), as in the published algorithm.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_R1 = 15
_R2 = 13
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, _R1)
    return k * _C2


def murmur3_32(values: Iterable[str], seed: int = 0) -> np.ndarray:
    """MurmurHash3 x86 32-bit of the UTF-8 bytes of each string, as int32.

    The loop runs over 4-byte block positions, each step handling that block
    of every string long enough to have it, so the cost is numpy work per
    block column rather than Python work per byte.
    """
    data = [v.encode("utf-8") for v in values]
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    lens = np.fromiter((len(b) for b in data), dtype=np.int64, count=n)
    buf = np.frombuffer(b"".join(data) + b"\0\0\0\0", dtype=np.uint8)
    offs = np.zeros(n, dtype=np.int64)
    np.cumsum(lens[:-1], out=offs[1:])
    h = np.full(n, np.uint32(seed & 0xFFFFFFFF), dtype=np.uint32)
    nblocks = lens // 4
    with np.errstate(over="ignore"):
        for j in range(int(nblocks.max())):
            idx = np.nonzero(nblocks > j)[0]
            base = offs[idx] + 4 * j
            k = (
                buf[base].astype(np.uint32)
                | (buf[base + 1].astype(np.uint32) << np.uint32(8))
                | (buf[base + 2].astype(np.uint32) << np.uint32(16))
                | (buf[base + 3].astype(np.uint32) << np.uint32(24))
            )
            hh = h[idx] ^ _mix_k(k)
            hh = _rotl(hh, _R2)
            h[idx] = hh * _M + _N
        tail = lens & 3
        tail_base = offs + 4 * nblocks
        k1 = np.zeros(n, dtype=np.uint32)
        for t in (3, 2, 1):
            sel = tail >= t
            k1[sel] ^= buf[tail_base[sel] + (t - 1)].astype(np.uint32) << np.uint32(8 * (t - 1))
        has_tail = tail > 0
        h[has_tail] ^= _mix_k(k1[has_tail])
        h ^= lens.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h *= _F1
        h ^= h >> np.uint32(13)
        h *= _F2
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


@F.pandas_udf(T.IntegerType())
def murmur3_udf(s: pd.Series) -> pd.Series:
    """Vectorized MurmurHash3 x86 32-bit (seed 0) of a string column; null stays null.

    Each distinct value of a batch is hashed once (keys repeat a lot in
    request logs), then the hashes are spread back to the rows.
    """
    out = pd.Series(pd.array([None] * len(s), dtype="Int32"), index=s.index)
    mask = s.notna().to_numpy()
    if mask.any():
        codes, uniques = pd.factorize(s[mask])
        out[mask] = murmur3_32(list(uniques))[codes]
    return out


def murmur3(col: Column | str) -> Column:
    """Column of signed MurmurHash3 x86 32-bit positions (seed 0)."""
    return murmur3_udf(F.col(col) if isinstance(col, str) else col)


def md5_u32(col: Column) -> Column:
    """Unsigned 32-bit value of the first eight hex digits of MD5(col), as bigint."""
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint")
