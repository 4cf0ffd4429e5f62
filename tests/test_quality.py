import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F
from castellan.plans import ingest, quality
from castellan.sources.landing import LANDED_KEYS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (quality.duplicate_record_report, quality.DUPLICATE_RECORD_SQL),
        (quality.volume_inventory, quality.VOLUME_INVENTORY_SQL),
        (quality.file_lineage, quality.FILE_LINEAGE_SQL),
        (quality.quarantine_invalid_lines, quality.QUARANTINE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_reports_match_sql(spark, data_dir, query, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_records_keep_latest_version(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    # Ties on (file_time, source_file) among different rows may resolve either way,
    # so compare on the key and the ordering columns.
    for query, sql, key in [
        (quality.current_customers, quality.CURRENT_CUSTOMERS_SQL, "c_custkey"),
        (quality.current_suppliers, quality.CURRENT_SUPPLIERS_SQL, "s_suppkey"),
    ]:
        got = query(spark, root).select(key, "file_time", "source_file")
        assert_same(got, root, f"SELECT {key}, file_time, source_file FROM ({sql})")


def _text(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.column_profile(spark, root).collect()}
    for table in LANDED_KEYS:
        cols, _ = duck(root, f"SELECT * FROM {table} LIMIT 0")
        for c in cols:
            _, rows = duck(
                root,
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}"), min("{c}"), '
                f'max("{c}"), max(length(CAST("{c}" AS VARCHAR))), typeof(any_value("{c}")) '
                f"FROM {table}",
            )
            n, nulls, distinct, lo, hi, longest, typ = rows[0]
            want = (n, nulls, distinct, _text(lo), _text(hi), longest if typ == "VARCHAR" else None)
            assert got[(table, c)] == want, (table, c, got[(table, c)], want)


def test_approx_profile_within_bounds(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in quality.column_profile(spark, sf001).collect()}
    for r in quality.approx_column_profile(spark, sf001).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        if e.distinct_values <= 100:
            assert r.approx_distinct == e.distinct_values
        else:
            assert abs(r.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values


def _py_detect(name, v):
    v = v.strip()
    if name == "card":
        d = re.sub("[ -]", "", v)
        if not re.fullmatch(r"[0-9]{13,19}", d):
            return False
        total = 0
        for i, ch in enumerate(reversed(d)):
            x = int(ch) * (2 if i % 2 else 1)
            total += x - 9 if x > 9 else x
        return total % 10 == 0
    if name == "ssn":
        return re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", v) is not None
    if name == "email":
        return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", v) is not None
    if name == "phone":
        return re.fullmatch(r"[0-9]+([- ][0-9]+)*", v) is not None and 10 <= len(re.sub("[^0-9]", "", v)) <= 15
    if name == "name":
        parts = v.split(" ")
        return len(parts) == 2 and all(
            len(p) >= 2 and p[0].isupper() and all(ch.islower() for ch in p[1:]) for p in parts
        )
    raise KeyError(name)


def test_auto_protect_tags_flagged_columns(spark, sf001):
    tags = {r.column_name: r.tag_value for r in quality.auto_protect(spark, sf001, "cust").collect()}
    assert tags.get("c_email") == "email" and tags.get("c_tax_id") == "ssn"
    assert "c_comment" not in tags and "c_mktsegment" not in tags


def test_ingest_round_trips(spark, sf0001):
    out = {r.table_name: r for r in ingest.load_landing_tables(spark, sf0001).collect()}
    for source, target in ingest.LOAD_TARGETS.items():
        src = spark.read.parquet(f"{sf0001}/{source}.parquet")
        assert (out[target].row_count, out[target].column_count) == (src.count(), len(src.columns))
    again = ingest.load_landing_tables(spark, sf0001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))
    stored = ingest.store_in_second_format(spark, sf0001)
    src = spark.read.parquet(f"{sf0001}/landed_suppliers.parquet")
    assert stored.schema == src.schema
    assert stored.exceptAll(src).count() == 0 and src.exceptAll(stored).count() == 0


def test_failed_replace_keeps_previous_table(spark, sf0001):
    from castellan.sources.tables import create_or_replace_table

    first = ingest.create_or_replace_nations(spark, sf0001, table="nations_safe")
    n = first.count()
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        create_or_replace_table(broken, "main", "sales", "nations_safe")
    assert spark.table("main__sales.nations_safe").count() == n
