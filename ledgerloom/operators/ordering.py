"""Exact order-dependent computations without funnelling data into one task.

Spark's window functions put every row of a window partition into one task.  A window
with no partition key (``ntile`` over a whole table) or keyed by a column whose hottest
value holds a third of the rows (a region, the ``GUEST`` customer) therefore caps the
job at one core and one task's memory.  The operators here compute the same exact
results -- row positions, running totals, previous and next values, equal-count tiles
-- with bounded tasks:

1. The rows are stored once, so the source is read once, and counted.
2. Spark's range partitioner deals them by a total sort key: the group columns, then the
   order columns, each encoded as a (null-rank, value) pair so that nulls sort where the
   caller asks.  A hot group simply spans many ranges.  The ranged copy is stored with each
   row's bucket, so every later step, and any recomputation, sees the same assignment.
3. A window partitioned by (bucket, group) does the local work in tasks of bounded size.
4. A summary with one row per (bucket, group) -- at most the number of groups plus the
   number of buckets -- carries totals, first and last values across bucket borders.
   It is joined back on (bucket, group), the key the windowed side is already
   partitioned by.

The number of buckets follows the row count and the session setting
``ledgerloom.ordering.rowsPerBucket`` (default two million rows per bucket).  Small
inputs use one bucket and reduce to a plain window over the stored rows.  Callers select
the columns that they need first, as all columns are stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.workspace import stored

ROWS_PER_BUCKET_CONF = "ledgerloom.ordering.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1_000_000

#: Keys that one task sorts to find where tiles start.
KEYS_PER_RANGE = 250_000

_GK = "__ll_group"
_K = "__ll_key"
_B = "__ll_bucket"


@dataclass(frozen=True)
class Order:
    """One sort column: direction and where nulls go (Spark's defaults if not given)."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first


def asc(column: str, nulls_first: bool = True) -> Order:
    return Order(column, descending=False, nulls_first=nulls_first)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, descending=True, nulls_first=nulls_first)


def _key_fields(df: DataFrame, orders: Sequence[Order], prefix: str) -> list[Column]:
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, o in enumerate(orders):
        c = F.col(o.column)
        if o.descending:
            if not isinstance(types[o.column], T.NumericType):
                raise ValueError(f"descending order needs a number column, got {o.column}")
            c = -(c.cast("long") if isinstance(types[o.column], T.IntegralType) else c)
        null_rank = F.when(F.col(o.column).isNull(), F.lit(0 if o.nulls_go_first else 2)).otherwise(F.lit(1))
        fields.append(null_rank.alias(f"{prefix}n{i}"))
        fields.append(c.alias(f"{prefix}v{i}"))
    return fields


def _rows_per_bucket(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))
    return max(1, int(value))


def bucket_count_for(df: DataFrame, total: int) -> int:
    """Buckets for ``total`` rows under the session's rows-per-bucket setting."""
    return max(1, min(MAX_BUCKETS, math.ceil(total / _rows_per_bucket(df))))


def prepare_buckets(
    df: DataFrame,
    orders: Sequence[Order],
    group: Sequence[str] = (),
    n_buckets: int | None = None,
    total: int | None = None,
) -> tuple[DataFrame, int]:
    """Add the group key, the total sort key and the bucket index; return the bucket count.

    Without ``total``, the number of rows, ``df`` is stored before anything else reads it,
    unless one bucket is asked for; with it, ``df`` is taken to be stored already.
    """
    if total is None and n_buckets != 1:
        df = stored(df, "unordered-rows")
        total = df.count()
    if n_buckets is None:
        n_buckets = bucket_count_for(df, total)
    key = F.struct(*_key_fields(df, [asc(g) for g in group], "g"), *_key_fields(df, orders, "o"))
    if n_buckets > 1:
        df = stored(df.repartitionByRange(n_buckets, key).withColumn(_B, F.spark_partition_id()), "ordered-rows")
    else:
        df = df.withColumn(_B, F.lit(0))
    gk = F.struct(*[F.col(g) for g in group]) if group else F.struct(F.lit(0).alias("all"))
    return df.withColumn(_GK, gk).withColumn(_K, key), n_buckets


def _drop_internal(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.drop(_GK, _K, _B, *extra)


def running_totals(
    df: DataFrame,
    orders: Sequence[Order],
    values: dict[str, Column],
    group: Sequence[str] = (),
    n_buckets: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add, per output name, the exact cumulative sum of an integral value.

    Values are whole numbers, as integers or decimals.  The sum covers the non-null values of this row and all earlier rows of its group
    in the given order; it is null while no non-null value has occurred.  Rows tied on
    every order column should be identical, or their relative order is arbitrary.
    """
    d, nb = prepare_buckets(df, orders, group, n_buckets, total)
    names = list(values)
    w = Window.partitionBy(_B, _GK).orderBy(_K).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = []
    for i, n in enumerate(names):
        v = values[n]
        local_cols += [F.sum(v).over(w).alias(f"__ll_ls{i}"), F.count(v).over(w).alias(f"__ll_lc{i}")]
    local = d.select("*", *local_cols)
    temp = [f"__ll_{p}{i}" for i in range(len(names)) for p in ("ls", "lc", "os", "oc")]
    if nb == 1:
        out = local
        for i, n in enumerate(names):
            out = out.withColumn(n, F.col(f"__ll_ls{i}"))
        return _drop_internal(out, [t for t in temp if t in out.columns])
    totals = d.groupBy(_B, _GK).agg(
        *[
            agg
            for i, n in enumerate(names)
            for agg in (
                F.sum(values[n]).alias(f"__ll_ts{i}"),
                F.count(values[n]).alias(f"__ll_tc{i}"),
            )
        ]
    )
    before = Window.partitionBy(_GK).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _B,
        _GK,
        *[
            c
            for i in range(len(names))
            for c in (
                F.sum(f"__ll_ts{i}").over(before).alias(f"__ll_os{i}"),
                F.sum(f"__ll_tc{i}").over(before).alias(f"__ll_oc{i}"),
            )
        ],
    )
    out = local.join(offsets, [_B, _GK], "left")
    for i, n in enumerate(names):
        seen = F.coalesce(F.col(f"__ll_oc{i}"), F.lit(0)) + F.col(f"__ll_lc{i}")
        summed = F.coalesce(F.col(f"__ll_os{i}"), F.lit(0)) + F.coalesce(F.col(f"__ll_ls{i}"), F.lit(0))
        out = out.withColumn(n, F.when(seen > 0, summed))
    return _drop_internal(out, temp)


def row_positions(
    df: DataFrame,
    orders: Sequence[Order],
    name: str,
    group: Sequence[str] = (),
    n_buckets: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in the given order."""
    return running_totals(df, orders, {name: F.lit(1)}, group, n_buckets, total)


def neighbour_values(
    df: DataFrame,
    orders: Sequence[Order],
    value: str,
    previous: str | None = None,
    following: str | None = None,
    group: Sequence[str] = (),
    n_buckets: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add the value of the row just before (``previous``) and just after (``following``).

    Null on the group's first (respectively last) row; the neighbour's value may itself
    be null.  Equivalent to ``lag``/``lead`` over a window partitioned by the group.
    """
    d, nb = prepare_buckets(df, orders, group, n_buckets, total)
    w = Window.partitionBy(_B, _GK).orderBy(_K)
    v = F.col(value)
    local = d.select(
        "*",
        F.lag(v).over(w).alias("__ll_prev"),
        F.lead(v).over(w).alias("__ll_next"),
        F.row_number().over(w).alias("__ll_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("__ll_last"),
    )
    temp = ["__ll_prev", "__ll_next", "__ll_rn", "__ll_last", "__ll_carry_prev", "__ll_carry_next"]
    if nb == 1:
        out = local.withColumn("__ll_carry_prev", F.lit(None)).withColumn("__ll_carry_next", F.lit(None))
    else:
        edges = d.groupBy(_B, _GK).agg(
            F.min_by(v, F.col(_K)).alias("__ll_first"), F.max_by(v, F.col(_K)).alias("__ll_lastv")
        )
        by_bucket = Window.partitionBy(_GK).orderBy(_B)
        carry = edges.select(
            _B,
            _GK,
            F.lag("__ll_lastv").over(by_bucket).alias("__ll_carry_prev"),
            F.lead("__ll_first").over(by_bucket).alias("__ll_carry_next"),
        )
        out = local.join(carry, [_B, _GK], "left")
    if previous:
        out = out.withColumn(
            previous,
            F.when(F.col("__ll_rn") == 1, F.col("__ll_carry_prev")).otherwise(F.col("__ll_prev")),
        )
    if following:
        out = out.withColumn(
            following,
            F.when(F.col("__ll_last"), F.col("__ll_carry_next")).otherwise(F.col("__ll_next")),
        )
    return _drop_internal(out, temp)


def tile_of_position(position: Column, total: int, n_tiles: int) -> Column:
    """Tile (1..n_tiles) of a 0-based position among ``total`` rows.

    With q = total div n and r = total mod n, the first r tiles hold q + 1 rows and the
    rest q, filled in order -- the remainder goes to the first tiles, as ``ntile`` does.
    """
    q, r = divmod(total, n_tiles)
    big = r * (q + 1)
    in_big = F.call_function("div", position, F.lit(q + 1)) + 1
    in_small = F.lit(r) + F.call_function("div", position - F.lit(big), F.lit(max(q, 1))) + 1
    return F.when(position < F.lit(big), in_big).otherwise(in_small).cast("int")


def equal_count_tiles(
    df: DataFrame,
    orders: Sequence[Order],
    n_tiles: int,
    name: str,
    n_buckets: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Add ``name``: the equal-count tile (1..n_tiles) of each row over the whole table."""
    if total is None:
        df = stored(df, "unordered-rows")
        total = df.count()
    pos = "__ll_pos"
    ranked = row_positions(df, orders, pos, (), n_buckets, total)
    return ranked.withColumn(name, tile_of_position(F.col(pos) - 1, total, n_tiles)).drop(pos)


def tile_by_starts(df: DataFrame, orders: Sequence[Order], n_tiles: int, total: int, n_buckets: int | None = None) -> Column:
    """The equal-count tile (1..n_tiles) of each of the ``total`` rows, as an expression over ``df``.

    No two rows may agree in all order columns.  Only the order columns are dealt into
    ranges, and only ranges in which a tile starts are numbered.  The first key of every tile
    then tells each row's tile, so whole rows are neither sorted nor joined.
    """
    key = F.struct(*_key_fields(df, orders, "o"))
    keys = df.select(key.alias(_K))
    ranges = n_buckets or max(bucket_count_for(df, total), math.ceil(total / KEYS_PER_RANGE))
    if ranges > 1:
        keys = stored(keys.repartitionByRange(min(ranges, MAX_BUCKETS), _K).withColumn(_B, F.spark_partition_id()), "ordered-keys")
        sizes = sorted(keys.groupBy(_B).count().collect())
    else:
        keys, sizes = keys.withColumn(_B, F.lit(0)), [(0, total)]
    q, r = divmod(total, n_tiles)
    starts = [tile * q + min(tile, r) for tile in range(1, n_tiles)]
    wanted, before = {}, 0
    for bucket, size in sizes:
        inside = [start - before + 1 for start in starts if before <= start < before + size]
        if inside:
            wanted[bucket] = inside
        before += size
    if not wanted:
        return F.lit(1)
    numbered = keys.where(F.col(_B).isin(list(wanted))).withColumn("__ll_pos", F.row_number().over(Window.partitionBy(_B).orderBy(_K)))
    is_start = reduce(or_, [(F.col(_B) == bucket) & F.col("__ll_pos").isin(places) for bucket, places in wanted.items()])
    firsts = [row[0] for row in numbered.where(is_start).select(_K).collect()]
    types = keys.schema[_K].dataType
    literals = [F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(first, types, strict=True)]) for first in firsts]
    return reduce(add, [(key >= first).cast("int") for first in literals], F.lit(1))


def ranks_by_value(
    df: DataFrame,
    value: str,
    name: str,
    group: Sequence[str] = (),
    dense: bool = False,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of each row's ``value`` within its group, highest first.

    ``rank``: 1 + the rows of the group with a strictly larger value.  ``dense``: 1 + the
    distinct values strictly larger.  Null values rank after every non-null value.
    The ranks are computed on the table of distinct (group, value) pairs -- partially
    aggregated before any shuffle, so a hot value costs one row -- then joined back.
    """
    keys = list(group) + [value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__ll_n"))
    contribution = F.lit(1) if dense else F.col("__ll_n")
    ranked = running_totals(
        counts, [desc(value)], {"__ll_cum": contribution}, group, n_buckets
    )
    rank = F.col("__ll_cum") if dense else F.col("__ll_cum") - F.col("__ll_n") + 1
    table = ranked.select(F.struct(*keys).alias("__ll_rk"), rank.cast("int").alias(name))
    joined = df.withColumn("__ll_rk", F.struct(*keys)).join(table, "__ll_rk", "left")
    return joined.drop("__ll_rk")
