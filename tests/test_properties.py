"""Property tests over small made-up inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from castellan.functions.rules import MASK_TEXT
from castellan.operators import grants, policies, star

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

small_ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


@SETTINGS
@given(rows=st.lists(st.tuples(small_ints, small_ints), min_size=0, max_size=40),
       parts=st.integers(min_value=1, max_value=5))
def test_numbering_equals_window(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int")
    mine = star.number_rows(df.repartition(parts), ["a", "b"], "n", partitions=parts)
    plain = df.withColumn(
        "n", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()))
    )
    assert sorted(map(tuple, mine.select("n", "a", "b").collect()), key=repr) == sorted(
        map(tuple, plain.select("n", "a", "b").collect()), key=repr
    )


nations = st.sampled_from(["CANADA", "UNITED STATES", "KELDOR", " CANADA", "canada", None])
group_sets = st.sets(st.sampled_from(["geo", "hr_admin", "other"]))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 9), nations), max_size=30), groups=group_sets)
def test_filters_only_remove_rows_and_masks_keep_shape(spark, rows, groups):
    df = spark.createDataFrame(rows, "k int, n_name string")
    filtered = policies.apply_nation_filter(df, sorted(groups))
    assert filtered.exceptAll(df).count() == 0
    masked = policies.apply_address_mask(df.withColumnRenamed("n_name", "c_address"), sorted(groups))
    assert masked.count() == df.count() and masked.schema == df.withColumnRenamed("n_name", "c_address").schema
    if "hr_admin" not in groups:
        assert masked.where(F.col("c_address") != MASK_TEXT).count() == 0


events = st.lists(
    st.tuples(st.sampled_from(["GRANT", "REVOKE", "grant"]), st.sampled_from(["SELECT", "use schema"]),
              st.sampled_from(["o1", "o2"]), st.sampled_from(["ana", "account users"])),
    min_size=1, max_size=12,
)


@SETTINGS
@given(history=events, revoke=st.tuples(st.sampled_from(["SELECT", "USE_SCHEMA"]),
                                        st.sampled_from(["o1", "o2"]), st.sampled_from(["ana", "account users"])))
def test_a_revoke_never_widens_grants(spark, history, revoke):
    rows = [(i + 1, a, p, o, g) for i, (a, p, o, g) in enumerate(history)]
    schema = "seq long, action string, privilege_type string, object_id string, grantee string"
    before = spark.createDataFrame(rows, schema).withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
    after = before.unionByName(
        spark.createDataFrame([(len(rows) + 1, "REVOKE", *revoke)], schema).withColumn(
            "event_time", F.lit(None).cast("timestamp_ntz")
        )
    )
    keys = ["object_id", "grantee", "privilege_type"]
    was = {tuple(r) for r in grants.current_grants(before).select(*keys).collect()}
    now = {tuple(r) for r in grants.current_grants(after).select(*keys).collect()}
    assert now <= was
    assert (revoke[1], revoke[2], revoke[0]) not in now
