import pytest

from castellan.operators.estate import live_tables, object_states
from castellan.plans import comments
from castellan.sources.landing import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_curated_comments_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(comments.curate_comments(spark, root), root, comments.CURATE_COMMENTS_SQL)


def test_drafts_hide_sensitive_values(spark, odd_dir):
    drafts = {r.column_name: r.draft for r in comments.draft_comments(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, "SELECT count(*), count(c_custkey), count(DISTINCT c_custkey), min(c_custkey), "
                            "max(c_custkey), count(DISTINCT c_mktsegment) FROM landed_customers")
    n, nn, d, lo, hi, segs = rows[0]
    assert drafts[None] == f"Table with {n} rows and 13 columns."
    assert drafts["c_custkey"] == (
        f"bigint column with {n - nn} nulls and {d} distinct values in {n} rows. "
        f"Values range from {lo} to {hi}."
    )
    assert drafts["c_address"] == f"string column with 0 nulls and 1 distinct values in {n} rows."
    for c in comments.SENSITIVE_CUSTOMER_COLUMNS:
        assert "range" not in drafts[c]
    assert "range" in drafts["c_mktsegment"]


def test_alter_events_carry_curated_comments(spark, sf0001):
    events = comments.curated_comment_events(spark, sf0001)
    curated = comments.curate_comments(spark, sf0001)
    live = live_tables(object_states(read_table(spark, sf0001, "object_events"))).select("object_id", "comment", "columns")
    before = {(r.object_id, None): r.comment for r in live.collect()}
    before |= {(r.object_id, c.name): c.comment for r in live.collect() for c in r["columns"] or []}
    after = {(r.object_id, r.column_name): r.comment for r in curated.collect()}
    changed = {key[0] for key in before if before[key] != after[key]}
    written = events.collect()
    assert sorted(r.object_id for r in written) == sorted(changed)
    assert all(r.comment == after[r.object_id, None] for r in written)
    assert all(c.comment == after[r.object_id, c.name] for r in written for c in r["columns"])
    assert len({r.seq for r in written}) == len(written)


def test_learned_drafts_reuse_human_text(spark):
    from castellan.operators import comments as ops
    from castellan.operators import estate
    from pyspark.sql import functions as F

    cols = "array<struct<name:string,type:string,comment:string>>"
    # Made-up estate: two documented 'email' columns and one undocumented.
    objects = spark.createDataFrame(
        [
            (1, "CREATE", "t1", "TABLE", "c", "s", "a", [("email", "string", "Contact address")]),
            (2, "CREATE", "t2", "TABLE", "c", "s", "b", [("EMAIL", "string", "Contact address")]),
            (3, "CREATE", "t3", "TABLE", "c", "s", "x", [("Email", "string", None), ("zz", "int", " ")]),
        ],
        f"seq long, action string, object_id string, object_type string, catalog_name string, "
        f"schema_name string, object_name string, columns {cols}",
    ).withColumn("event_time", F.current_timestamp().cast("timestamp_ntz"))
    reviews = spark.createDataFrame(
        [(1, "t9", "email", "EDIT", "Where we write to", "r", None)],
        "review_id long, object_id string, column_name string, decision string, "
        "edited_text string, reviewer string, reviewed_at timestamp_ntz",
    )
    got = {r.column_name: r for r in ops.learned_drafts(reviews, estate.object_states(objects)).collect()}
    assert set(got) == {"Email", "zz"}
    assert (got["Email"].draft, got["Email"].basis, got["Email"].support) == ("Contact address", "learned", 2)
    assert got["zz"].basis == "template" and got["zz"].draft == "zz (int) of x."
