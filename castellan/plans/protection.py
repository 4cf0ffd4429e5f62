"""Finding personal data in landed customers and publishing a copy that outsiders may read.

The job closes the loop from data to policy: what classification finds becomes tags, tags
bind masks through policies, and the next governed read applies them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE
from castellan.functions.rules import define_mask
from castellan.operators import classify, estate, grants, policies, tags
from castellan.plans.quality import add_tags
from castellan.session import materialize
from castellan.sources.event_logs import add_events, new_log, whole_log
from castellan.sources.landing import read_table
from castellan.sources.tables import create_or_replace_table

#: The kinds of personal data that get a mask of their own.
PERSONAL_DATA = ("address", "card", "ssn", "email", "phone", "name")


def mask_text(kind: str) -> str:
    """What readers get in place of a value, e.g. ``XXX Masked Address``."""
    return f"XXX Masked {kind.capitalize()}"


def _protected_customers_sql() -> str:
    masked = {"c_name": "name", "c_address": "address", "c_phone": "phone", "c_email": "email", "c_tax_id": "ssn", "c_card": "card"}
    columns = ", ".join(f"'{mask_text(kind)}' AS {column}" for column, kind in masked.items())
    return f"SELECT * REPLACE ({columns}) FROM landed_customers"


# Reference SQL (DuckDB): the published copy, where every customer column of personal data is found.
PROTECTED_CUSTOMERS_SQL = _protected_customers_sql()


def register_objects(spark: SparkSession, root: str, objects: DataFrame, log: str) -> None:
    """Add CREATE events for objects that are not live yet: object_id, object_type, names, owner and columns."""
    events = whole_log(spark, root, "object_events", log)
    live = estate.live_objects(estate.object_states(events)).select("object_id")
    missing = materialize(objects.join(live, "object_id", "left_anti"))
    if missing.isEmpty():
        return
    start = events.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    known = {
        # A handful of objects per call, so one task may number them.
        "seq": F.lit(start) + F.rank().over(Window.orderBy("object_id")),
        "event_time": F.localtimestamp().cast("timestamp_ntz"),
        "action": F.lit("CREATE"),
        **{name: F.col(name) for name in objects.columns},
    }
    add_events(missing.select(*[
        known.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in events.schema
    ]), "object_events", log)


def add_mask_policies(spark: SparkSession, root: str, catalog: str, schema: str, log: str) -> None:
    """For every kind of personal data, bind its mask to the columns tagged with it, for everyone."""
    landed = whole_log(spark, root, "access_policies", log)
    wanted = spark.createDataFrame(
        [(f"mask_{kind}", catalog, schema, "COLUMN MASK", f"{catalog}.{schema}.mask_{kind}", EVERYONE, "uc_pii", kind, "value")
         for kind in PERSONAL_DATA],
        "policy_name string, catalog_name string, schema_name string, kind string, function_name string, "
        "to_principal string, match_tag_key string, match_tag_value string, column_alias string",
    ).withColumn("created_at", F.localtimestamp().cast("timestamp_ntz"))
    missing = materialize(wanted.join(landed, ["policy_name", "catalog_name", "schema_name"], "left_anti"))
    if not missing.isEmpty():
        add_events(missing.select(*[
            (F.col(c) if c in missing.columns else F.lit(None).cast(landed.schema[c].dataType)).alias(c) for c in landed.columns
        ]), "access_policies", log)


def publish_protected_customers(
    spark: SparkSession, root: str, catalog: str = "governed", schema: str = "sales", object_id: str = "customers",
    by_hand: Mapping[str, str] = {"c_address": "address"}, log: str | None = None, warehouse: str | None = None,
) -> DataFrame:
    """Store and return landed customers as a reader in no group may see them.

    Classification decides which columns hold personal data; ``by_hand`` names the kind for
    further columns and wins over what is found. Both become tags in ``log``, which the
    policies of ``catalog.schema`` turn into masks. A policy whose function is not defined
    fails the job before anything is published.
    """
    log = log or new_log()
    customers = read_table(spark, root, "landed_customers")
    owner = F.current_user()
    names = [(object_id, "TABLE", "customers")] + [(f"{object_id}-mask-{kind}", "FUNCTION", f"mask_{kind}") for kind in PERSONAL_DATA]
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"), F.lit(None).cast("string").alias("comment"))
        for f in customers.schema
    ])
    objects = spark.createDataFrame(names, "object_id string, object_type string, object_name string").select(
        "*", F.lit(catalog).alias("catalog_name"), F.lit(schema).alias("schema_name"), owner.alias("owner"),
        F.when(F.col("object_type") == "TABLE", columns).alias("columns"),
    )
    for kind in PERSONAL_DATA:
        define_mask(spark, f"{catalog}.{schema}.mask_{kind}", mask_text(kind))
    register_objects(spark, root, objects, log)
    add_mask_policies(spark, root, catalog, schema, log)

    found = classify.protection_tags(classify.classify_columns(customers), object_id).where(~F.col("column_name").isin(*by_hand))
    manual = spark.createDataFrame([(object_id, c, "uc_pii", kind) for c, kind in by_hand.items()], found.schema)
    add_tags(spark, root, found.unionByName(manual), log)

    state = policies.GovernanceState(
        estate.object_states(whole_log(spark, root, "object_events", log)),
        grants.current_grants(whole_log(spark, root, "grant_events", log)),
        tags.current_tags(whole_log(spark, root, "tag_events", log)),
        whole_log(spark, root, "access_policies", log),
        read_table(spark, root, "group_members"),
    )
    published = policies.under_policies(customers, object_id, EVERYONE, [EVERYONE], state)
    return create_or_replace_table(published, catalog, schema, "customers_published", root=warehouse)
