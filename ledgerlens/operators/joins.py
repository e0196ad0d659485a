"""Joins of fact extracts on shared keys, including their fan-out.

The state tables pair every transaction row of a period with every brand row
of the same period, so a period's figures are repeated types x brands times.
`pair_join` builds that table when it must be stored. `paired_sums` answers
grouped sums over it without ever forming the pairs: each side is first
summed per key (map-side combine, so a hot key costs one row per task), the
two small sides are joined one row per key, and each sum is weighted by the
row count of the other side (eager aggregation, Yan and Larson, VLDB 1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe_on(keys: Sequence[str], right_prefix: str) -> Column:
    """Null-safe equality of `keys` against their prefixed copies."""
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Every left row paired with every right row of equal keys; null keys match.

    Output: the left columns, then the right columns other than the keys.
    Skewed keys are split by adaptive execution's skew-join handling.
    """
    prefix = "_right_"
    r = right.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    joined = left.join(r, null_safe_on(keys, prefix), how)
    return joined.drop(*[f"{prefix}{k}" for k in keys])


def paired_sums(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Grouped sums over `pair_join(left, right, on)` without forming pairs.

    `by` may mix key columns with columns of either side; `sums` maps an
    output name to a measure column of either side. A sum skips nulls and is
    null when every paired value is null, exactly as SUM over the paired rows.
    Keys present on one side only contribute nothing (inner join semantics).
    """
    on = list(on)
    lcols, rcols = set(left.columns), set(right.columns)
    lby = [c for c in by if c not in on and c in lcols]
    rby = [c for c in by if c not in on and c not in lcols and c in rcols]
    missing = [c for c in by if c not in on and c not in lby and c not in rby]
    if missing:
        raise ValueError(f"unknown grouping columns {missing}")
    lmeas = sorted({src for src in sums.values() if src in lcols and src not in on})
    rmeas = sorted({src for src in sums.values() if src not in lcols and src in rcols})
    unknown = [s for s in sums.values() if s not in lmeas and s not in rmeas]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")

    lagg = _with_plain_keys(left, on).groupBy(*_plain(on, "_left"), *lby).agg(
        F.count(F.lit(1)).alias("_left_rows"), *[F.sum(m).alias(f"_sum_{m}") for m in lmeas])
    ragg = _with_plain_keys(right, on).groupBy(*_plain(on, "_right"), *rby).agg(
        F.count(F.lit(1)).alias("_right_rows"), *[F.sum(m).alias(f"_sum_{m}") for m in rmeas])
    same = [F.col(f"_left{c}") == F.col(f"_right{c}") for c in _plain_names(on)]
    joined = lagg.join(ragg, reduce(and_, same), "inner")

    def weighted(src: str) -> Column:
        other = "_right_rows" if src in lmeas else "_left_rows"
        return F.col(f"_sum_{src}") * F.col(other)

    inner = [k for k in by if k in on]
    total = joined.groupBy(*[f"_left{c}" for c in _plain_names(inner)], *[k for k in by if k not in on]).agg(
        *[F.sum(weighted(src)).alias(out) for out, src in sums.items()])
    back = {k: F.when(~F.col(f"_left_null_{k}"), F.col(f"_left_key_{k}")).alias(k) for k in inner}
    return total.select(*[back.get(k, F.col(k)) for k in by], *sums)


def _plain_names(keys: Sequence[str]) -> list[str]:
    return [f"{part}{k}" for k in keys for part in ("_key_", "_null_")]


def _plain(keys: Sequence[str], side: str) -> list[Column]:
    return [F.col(c).alias(f"{side}{c}") for c in _plain_names(keys)]


def _with_plain_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds each key as a value that is never null and a flag that tells nulls apart.

    Null keys then match under plain equality, so the shuffle that groups a side
    by its keys also serves the join.
    """
    blank = {k: F.lit("" if isinstance(df.schema[k].dataType, T.StringType) else 0).cast(df.schema[k].dataType)
             for k in keys}
    return df.select("*", *[F.coalesce(k, blank[k]).alias(f"_key_{k}") for k in keys],
                     *[F.isnull(k).alias(f"_null_{k}") for k in keys])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose keys occur on the right (null keys match)."""
    prefix = "_right_"
    r = right.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys])
    return left.join(r, null_safe_on(keys, prefix), "left_semi")
