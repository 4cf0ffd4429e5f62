"""Running sums and previous values per key, in event order, with hot keys split.

Nearly all keys hold few rows. A window ``partitionBy(key).orderBy(seq)`` serves them with
one shuffle. A key with more rows than a partition's fair share would become one huge sort
there. A sketch of the most frequent keys finds these, at most one per partition.

The rows of such keys are range-partitioned on (key, order) instead: a hot key spreads
over many consecutive partitions. Sums and previous values are computed inside
each partition, and only the first key of each partition can continue from
earlier partitions; a table with one row per partition (first key, last key,
the last key's totals and last values) carries those across. That table has
as many rows as there are partitions, so it is safe to collect and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from castellan.session import materialize

#: Keys that the sketch follows for each partition, so that its error is a small part of a partition's fair share.
_FOLLOWED = 20
_MOST_FOLLOWED = 1_000_000  # what Spark allows


def running_by_key(
    df: DataFrame,
    keys: list[str],
    order: str,
    sums: tuple[str, ...] = (),
    lags: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<c>_run`` (sum of ``c`` up to this row) and ``<c>_prev`` (``c`` of the previous row).

    Rows are ordered by ``order`` within each combination of ``keys`` (nulls in
    keys compare equal). ``order`` must not repeat within a key.
    """
    usual, hot, n = _split(materialize(df), keys, partitions)
    found = usual.select("*", *_running_columns(Window.partitionBy(*keys).orderBy(order), sums, lags))
    return found if hot is None else found.unionByName(_in_ranges(hot, keys, order, sums, lags, n))


def running_totals(
    changes: DataFrame, keys: list[str], order: str, sums: tuple[str, ...], partitions: int | None = None
) -> DataFrame:
    """``changes`` added up per key and order, with ``<c>_run`` (sum up to this order) and ``<order>_prev`` (the key's previous order).

    Unlike in ``running_by_key``, ``order`` may repeat within a key. One shuffle serves both the
    totals and the running sums, which suits changes of which few fall on the same key and order.
    """
    usual, hot, n = _split(materialize(changes.select(*keys, order, *sums)), keys, partitions)
    by_order = Window.partitionBy(*keys).orderBy(order)  # its running sums include all rows of the same order
    found = usual.select(
        *keys, order,
        *[F.sum(c).over(by_order.rangeBetween(Window.currentRow, Window.currentRow)).alias(c) for c in sums],
        *[F.sum(c).over(by_order).alias(f"{c}_run") for c in sums],
        F.lag(order).over(by_order).alias(f"{order}_prev"),
        (F.row_number().over(by_order) == F.rank().over(by_order)).alias("_leads"),
    ).where("_leads").drop("_leads")
    if hot is None:
        return found
    totals = hot.groupBy(*keys, order).agg(*[F.sum(c).alias(c) for c in sums])
    return found.unionByName(_in_ranges(totals, keys, order, sums, (order,), n))


def _split(stored: DataFrame, keys: list[str], partitions: int | None) -> tuple[DataFrame, DataFrame | None, int]:
    """The rows of usual keys, those of hot keys if there are any, and the number of partitions."""
    n = partitions or int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(*keys)
    counts = stored.select(key.alias("key")).selectExpr(
        "count(*) AS total", f"approx_top_k(key, {n}, {min(_FOLLOWED * n, _MOST_FOLLOWED)}) AS top"
    ).first()
    hot = [x["item"] for x in counts["top"] or [] if x["count"] * n > counts["total"]]
    return (stored.where(~key.isin(hot)), stored.where(key.isin(hot)), n) if hot else (stored, None, n)


def _running_columns(window: WindowSpec, sums: tuple[str, ...], lags: tuple[str, ...]) -> list[Column]:
    upto = window.rowsBetween(Window.unboundedPreceding, 0)
    return [
        *[F.sum(c).over(upto).alias(f"{c}_run") for c in sums],
        *[F.lag(c).over(window).alias(f"{c}_prev") for c in lags],
    ]


def _in_ranges(
    df: DataFrame, keys: list[str], order: str, sums: tuple[str, ...], lags: tuple[str, ...], n: int
) -> DataFrame:
    spark = df.sparkSession
    key = F.struct(*[F.col(k) for k in keys])
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], F.col(order).asc())
        .withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *keys).orderBy(order)
    within = ranged.select(
        "*",
        *_running_columns(local, sums, lags),
        (F.row_number().over(local) == 1).alias("_first_in_part"),
    )

    groups = ranged.groupBy("_part", *keys).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sums],
        F.max_by(F.struct(*[F.col(c) for c in lags] or [F.lit(0)]), order).alias("_last"),
    ).withColumn("_key", key)
    per_part = groups.groupBy("_part").agg(
        F.min("_key").alias("_fk"),
        F.max_by(F.struct("_key", F.struct(*[F.col(f"_t_{c}") for c in sums] or [F.lit(0)]), "_last"), "_key")
        .alias("_tail"),
    ).collect()

    bounds = sorted(per_part, key=lambda r: r["_part"])
    carried = []
    prev = None  # (last key, carried totals into and through its tail, last values)
    for r in bounds:
        fk, tail = r["_fk"], r["_tail"]
        continues = prev is not None and prev[0] == fk
        carry = prev[1] if continues else [0] * len(sums)
        carried.append((r["_part"], continues, *carry, *(prev[2] if continues else [None] * len(lags))))
        tail_totals = [tail[1][i] or 0 for i in range(len(sums))]
        through = (
            [c + t for c, t in zip(carry, tail_totals)] if tail["_key"] == fk else tail_totals
        )
        prev = (tail["_key"], through, [tail["_last"][i] for i in range(len(lags))])

    field_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    carry_schema = ", ".join(
        ["_part int", "_continues boolean"]
        + [f"_c_{c} {_sum_type(field_types[c])}" for c in sums]
        + [f"_p_{c} {field_types[c]}" for c in lags]
    )
    carry_df = F.broadcast(spark.createDataFrame(carried, carry_schema))
    first_key = spark.createDataFrame([(r["_part"], r["_fk"]) for r in bounds], ranged.select(
        "_part", key.alias("_fk")).schema)
    joined = within.join(carry_df, "_part").join(F.broadcast(first_key), "_part")
    on_first_key = F.col("_continues") & key.eqNullSafe(F.col("_fk"))
    return joined.select(
        *df.columns,
        *[(F.col(f"{c}_run") + F.when(on_first_key, F.col(f"_c_{c}")).otherwise(0)).alias(f"{c}_run")
          for c in sums],
        *[F.when(on_first_key & F.col("_first_in_part"), F.col(f"_p_{c}")).otherwise(F.col(f"{c}_prev"))
          .alias(f"{c}_prev") for c in lags],
    )


def _sum_type(type_name: str) -> str:
    if type_name.startswith("decimal"):
        return "decimal(38,2)"
    if type_name in ("float", "double"):
        return "double"
    return "bigint"
