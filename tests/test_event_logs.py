"""What jobs decide takes effect in the logs that later reads fold."""

import pytest
from pyspark.sql import functions as F

from castellan.operators import estate, tags
from castellan.plans import comments, governance, learned
from castellan.plans import estate as estate_jobs
from castellan.plans import quality
from castellan.sources.event_logs import new_log, whole_log
from castellan.sources.landing import read_table


def test_restored_table_is_live_with_its_id(spark, sf001):
    before = estate.object_states(read_table(spark, sf001, "object_events"))
    log = new_log()
    restored = estate_jobs.restore_table(spark, sf001, log=log).first()
    same = F.col("object_id") == restored["object_id"]
    assert estate.live_tables(before).where(same).isEmpty()
    after = estate.live_tables(estate.object_states(whole_log(spark, sf001, "object_events", log))).where(same).collect()
    assert [(r["catalog_name"], r["schema_name"], r["object_name"]) for r in after] == [
        (restored["catalog_name"], restored["schema_name"], restored["table_name"])
    ]


def test_protection_tags_are_in_force(spark, sf001):
    log = new_log()
    found = quality.auto_protect(spark, sf001, "made-up-table", log)
    wanted = {(r["column_name"], r["tag_key"], r["tag_value"]) for r in found.collect()}
    in_force = tags.current_tags(whole_log(spark, sf001, "tag_events", log)).where("object_id = 'made-up-table'")
    assert wanted and {(r["column_name"], r["tag_key"], r["tag_value"]) for r in in_force.collect()} == wanted


def test_curated_comments_are_in_the_folded_state(spark, sf001):
    log = new_log()
    curated = comments.curate_comments(spark, sf001, log).where("column_name IS NULL AND origin != 'existing'")
    wanted = {r["object_id"]: r["comment"] for r in curated.collect()}
    live = estate.live_tables(estate.object_states(whole_log(spark, sf001, "object_events", log)))
    now = {r["object_id"]: r["comment"] for r in live.select("object_id", "comment").collect()}
    assert wanted and {key: now[key] for key in wanted} == wanted


def test_nothing_is_decided_twice(spark, sf001):
    log = new_log()
    first = estate_jobs.restore_table(spark, sf001, log=log).first()
    again = {"catalog": first["catalog_name"], "schema": first["schema_name"]}
    with pytest.raises(ValueError, match="nothing to restore"):
        estate_jobs.restore_table(spark, sf001, **again, object_id=first["object_id"], log=log)
    assert estate_jobs.restore_table(spark, sf001, log=log).first()["object_id"] != first["object_id"]
    for _ in range(2):
        quality.auto_protect(spark, sf001, log=log)
        comments.curate_comments(spark, sf001, log)
    added = {name: spark.table(f"governance__{log}.{name}") for name in ("object_events", "tag_events")}
    assert added["tag_events"].count() == quality.auto_protect(spark, sf001).count()
    per_object = added["object_events"].where("action = 'ALTER'").groupBy("object_id").count()
    assert not per_object.isEmpty() and per_object.where("count > 1").isEmpty()


def test_logs_keep_to_themselves(spark, sf001):
    """A run without a named log changes nothing that other runs see."""
    before = estate_jobs.restore_table(spark, sf001).first()
    assert estate_jobs.restore_table(spark, sf001).first() == before
    assert governance.current_tags(spark, sf001, log=new_log()).count() == governance.current_tags(spark, sf001).count()


def test_label_proposals_are_stored_for_review(spark, sf0001):
    proposed = learned.learned_sensitive_column_tagger(spark, sf0001)
    assert spark.table("governance__proposals.sensitive_column_proposals").count() == proposed.count()
