"""Comment drafting and curation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castellan.operators import comments
from castellan.operators.policies import apply_address_mask
from castellan.plans.estate import OBJECT_STATE_CTE, states
from castellan.session import materialize
from castellan.sources.event_logs import add_events, new_log, whole_log
from castellan.sources.landing import read_table

# Customer columns whose values drafts never show.
SENSITIVE_CUSTOMER_COLUMNS = {"c_name", "c_address", "c_phone", "c_email", "c_tax_id", "c_card"}

# Reference SQL (DuckDB): curated comments of live tables and columns, with template drafts.
CURATE_COMMENTS_SQL = OBJECT_STATE_CTE + """
, lt AS (SELECT * FROM state WHERE live AND kind IN ('TABLE', 'VIEW')),
targets AS (
  SELECT object_id, NULL::VARCHAR AS column_name, comment AS existing,
    upper(kind[1]) || lower(kind[2:]) || ' ' || concat_ws('.', catalog_name, schema_name, object_name) || ' with '
      || coalesce(len(columns), 0) || ' columns.' AS draft
  FROM lt
  UNION ALL
  SELECT object_id, c.name, c.comment, c.name || ' (' || c.type || ') of ' || object_name || '.'
  FROM lt, unnest(lt.columns) AS u(c)
), r AS (
  SELECT object_id, lower(column_name) AS k, arg_max(upper(trim(decision)), (reviewed_at, review_id)) AS d,
         arg_max(edited_text, (reviewed_at, review_id)) AS t
  FROM comment_reviews GROUP BY ALL
)
SELECT targets.object_id, targets.column_name,
  CASE WHEN d = 'EDIT' AND t IS NOT NULL THEN t WHEN d = 'ACCEPT' THEN draft ELSE existing END AS comment,
  CASE WHEN d = 'EDIT' AND t IS NOT NULL THEN 'edited' WHEN d = 'ACCEPT' THEN 'draft'
       ELSE 'existing' END AS origin
FROM targets LEFT JOIN r ON r.object_id = targets.object_id
  AND r.k IS NOT DISTINCT FROM lower(targets.column_name)
"""


def draft_comments(spark: SparkSession, root: str) -> DataFrame:
    """Drafts for the customers table as a reader outside hr_admin sees it."""
    masked = apply_address_mask(read_table(spark, root, "landed_customers"), [])
    return comments.draft_comments(masked, SENSITIVE_CUSTOMER_COLUMNS)


def curate_comments(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Reviewed comments for every live table and column; changed ones go to ``log`` as ALTER events."""
    log = log or new_log()
    st = states(spark, root, log)
    curated = materialize(_curated(spark, root, st))
    add_events(comments.comment_alter_events(curated, st, whole_log(spark, root, "object_events", log)), "object_events", log)
    return curated


def _curated(spark: SparkSession, root: str, st: DataFrame) -> DataFrame:
    return comments.curate_comments(read_table(spark, root, "comment_reviews"), st, comments.template_drafts(st))


def curated_comment_events(spark: SparkSession, root: str) -> DataFrame:
    """ALTER events that write the curated comments back to the object log."""
    st = states(spark, root)
    return comments.comment_alter_events(_curated(spark, root, st), st, read_table(spark, root, "object_events"))


def learned_comment_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Drafts for undocumented columns, learned from comments people wrote for columns of that name."""
    return comments.learned_drafts(read_table(spark, root, "comment_reviews"), states(spark, root))
