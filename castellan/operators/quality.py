"""Data-quality reports over landed tables.

Every report is one or two aggregations per table. Keys are grouped with
map-side partial aggregation first, so a key or value that holds a large share
of the rows costs one row per task in the shuffle, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from castellan.functions.render import as_text
from castellan.session import materialize
from castellan.sources.landing import with_stored_file


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_record_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows, distinct rows, rows with a null key, distinct keys, repeated keys.

    A repeated key is a non-null key value found in two or more distinct rows.
    """
    reports = []
    for name, (df, keys) in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_n")
        )
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        reports.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count_if(~any_null).cast("bigint").alias("distinct_keys"),
                F.count_if(~any_null & (F.col("_versions") >= 2)).cast("bigint").alias("repeated_keys"),
            )
        )
    return _union_all(reports)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, least and greatest value, longest text.

    Least and greatest values come from one typed aggregation. Distinct counts
    come from one unpivot of (column, value-as-text) pairs grouped twice; the
    text form is exact for every column type here, and partial aggregation
    keeps each task's share of a popular value to one row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.length(c)).alias(f"_len{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_nn{i}").alias("non_null"),
            as_text(F.col(f"_min{i}"), f.dataType).alias("min_value"),
            as_text(F.col(f"_max{i}"), f.dataType).alias("max_value"),
            (F.col(f"_len{i}") if isinstance(f.dataType, StringType) else F.lit(None))
            .cast("int").alias("max_length"),
        )
        for i, f in enumerate(fields)
    ]
    typed = row.select("_rows", F.explode(F.array(*entries)).alias("_e")).select("_rows", "_e.*")

    values = F.array(
        *[F.struct(F.lit(i).alias("_i"), F.col(f.name).cast("string").alias("_v"))
          for i, f in enumerate(fields)]
    )
    distinct = (
        df.select(F.inline(values))
        .where(F.col("_v").isNotNull())
        .select("_i", "_v")
        .distinct()
        .groupBy("_i")
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    return typed.join(distinct, "_i", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        (F.col("_rows") - F.col("non_null")).cast("bigint").alias("nulls"),
        F.coalesce("_d", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
        "max_length",
    )


def approx_column_profiles(tables: dict[str, DataFrame], rsd: float = 0.0125,
                           exact_below: int = 1000) -> DataFrame:
    """Rows, nulls and an approximate distinct count for every column of several tables.

    Every row is unpivoted into one 64-bit hash per column and one
    HyperLogLog++ sketch is kept per (table, column): a single pass over all
    tables with no values shuffled. With ``rsd`` 0.0125 the sketches have 8192
    registers, a standard error near 1.2%. Columns whose estimate is at most
    ``exact_below`` are then counted exactly in one more pass over just those
    columns, so low-cardinality columns come out exact.
    """
    spark = next(iter(tables.values())).sparkSession
    names = {t: df.columns for t, df in tables.items()}

    def unpivot(t: str, df: DataFrame, value) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(i).alias("i"), value(c).alias("v")) for i, c in enumerate(names[t])]
        )
        return df.select(F.inline(entries)).withColumn("table_name", F.lit(t))

    hashed = _union_all(
        [unpivot(t, df, lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))) for t, df in tables.items()]
    )
    sketches = (
        hashed.groupBy("table_name", "i")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("v").alias("non_null"),
            F.approx_count_distinct("v", rsd).alias("estimate"),
        )
        .collect()
    )
    found = {(r["table_name"], r["i"]): r for r in sketches}
    small = {
        t: [i for i in range(len(cols)) if (t, i) not in found or found[(t, i)]["estimate"] <= exact_below]
        for t, cols in names.items()
    }
    exact: dict[tuple[str, int], int] = {}
    wanted = [(t, df) for t, df in tables.items() if small[t]]
    if wanted:
        texts = _union_all(
            [
                df.select(
                    F.inline(
                        F.array(
                            *[F.struct(F.lit(i).alias("i"), F.col(names[t][i]).cast("string").alias("v"))
                              for i in small[t]]
                        )
                    )
                ).withColumn("table_name", F.lit(t))
                for t, df in wanted
            ]
        )
        counted = (
            texts.where(F.col("v").isNotNull()).select("table_name", "i", "v").distinct()
            .groupBy("table_name", "i").agg(F.count(F.lit(1)).alias("n")).collect()
        )
        exact = {(r["table_name"], r["i"]): r["n"] for r in counted}
    empty_rows = {t: None for t in tables}
    rows = []
    for t, cols in names.items():
        for i, c in enumerate(cols):
            r = found.get((t, i))
            if r is None and empty_rows[t] is None:
                empty_rows[t] = tables[t].count()
            total = r["rows"] if r else empty_rows[t]
            non_null = r["non_null"] if r else 0
            estimate = exact.get((t, i), 0) if i in small[t] else r["estimate"]
            rows.append((t, c, total, total - non_null, estimate))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, rows bigint, nulls bigint, approx_distinct bigint",
    )


def volume_inventory(arrivals: DataFrame) -> DataFrame:
    """Landing folders with their files, rows and first and last arrival.

    ``arrivals`` has ``source_file`` paths shaped /landing/FOLDER/DATE/FILE and ``file_time``.
    """
    per_file = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("file_time").alias("_first"),
        F.max("file_time").alias("_last"),
    )
    return (
        per_file.withColumn("folder", F.regexp_extract("source_file", r"^/landing/([^/]+)/", 1))
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("_rows").cast("bigint").alias("rows"),
            F.min("_first").alias("first_arrival"),
            F.max("_last").alias("last_arrival"),
        )
    )


def file_lineage(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Per landing file of one table: rows, distinct non-null keys, earliest arrival.

    Tables that don't name their rows' files are reported by the files they are stored in.
    """
    per_key = with_stored_file(df).groupBy("source_file", key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("file_time").alias("_t")
    )
    return per_key.groupBy("source_file").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_keys"),
        F.min("_t").alias("file_time"),
    ).select("table_name", "source_file", "rows", "distinct_keys", "file_time")


QUARANTINE_RULES = ("bad_quantity", "null_measure", "orphan_order", "orphan_supplier")


def flag_invalid_lines(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every line item with ``reasons``: the sorted names of the rules it fails (maybe empty).

    Only the distinct keys of the lines are shuffled to find those that match nothing. These
    are stored, and as long as they are few, Spark sends them to the lines instead of
    shuffling whole lines.
    """
    def unmatched(key: str, known: DataFrame, flag: str) -> DataFrame:
        return materialize(lines.select(key).where(F.col(key).isNotNull()).distinct().join(known, key, "left_anti").withColumn(flag, F.lit(True)))

    lost_orders = unmatched("l_orderkey", orders.select(F.col("o_orderkey").alias("l_orderkey")), "_no_order")
    lost_suppliers = unmatched("l_suppkey", suppliers.select(F.col("s_suppkey").alias("l_suppkey")), "_no_supplier")
    checked = lines.join(lost_orders, "l_orderkey", "left").join(lost_suppliers, "l_suppkey", "left")
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("l_quantity").isNotNull() & (F.col("l_quantity") <= 0), F.lit("bad_quantity")),
                F.when(F.col("l_quantity").isNull() | F.col("l_extendedprice").isNull(), F.lit("null_measure")),
                F.when(F.col("_no_order") | F.col("l_orderkey").isNull(), F.lit("orphan_order")),
                F.when(F.col("_no_supplier") | F.col("l_suppkey").isNull(), F.lit("orphan_supplier")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return checked.withColumn("reasons", reasons).select(*lines.columns, "reasons")
