"""Reports of who receives personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castellan.operators import exposure, grants, tags
from castellan.plans.access import READABLE_CTES
from castellan.plans.estate import OBJECT_STATE_CTE, states
from castellan.plans.governance import POLICY_BINDINGS_SQL
from castellan.sources.event_logs import whole_log
from castellan.sources.landing import read_table

_BINDINGS, _BOUND = POLICY_BINDINGS_SQL.removeprefix(OBJECT_STATE_CTE).rsplit("SELECT object_id", 1)

# Reference SQL (DuckDB): raw readers of personal data, by trying every user on every table.
PERSONAL_DATA_EXPOSURE_SQL = READABLE_CTES + _BINDINGS + f"""
, bound AS (SELECT object_id{_BOUND}),
applies AS (
  SELECT b.object_id, lower(b.column_name) AS k, upper(trim(b.kind)) AS kind, b.status, users.u FROM bound b JOIN users
  ON b.to_principal IN ('account users', users.u) OR (b.to_principal, users.u) IN (SELECT (group_name, member_name) FROM gm)
), refused AS (SELECT DISTINCT object_id, u FROM applies WHERE status <> 'ok'),
masked AS (
  SELECT DISTINCT object_id, k, u FROM applies
  WHERE kind = 'COLUMN MASK' AND u NOT IN (SELECT member_name FROM gm WHERE group_name = 'hr_admin')
), sensitive AS (SELECT DISTINCT object_id, column_name, tag_value FROM tc WHERE tag_key = 'uc_pii'),
readers AS (SELECT object_id, u FROM pairs WHERE has_uc AND has_us AND has_sel)
SELECT s.object_id, s.column_name, s.tag_value, count(r.u) AS readers,
       count(r.u) FILTER (WHERE f.u IS NULL AND m.u IS NULL) AS raw_readers
FROM sensitive s LEFT JOIN readers r USING (object_id)
LEFT JOIN refused f ON f.object_id = r.object_id AND f.u = r.u
LEFT JOIN masked m ON m.object_id = r.object_id AND m.u = r.u AND m.k = lower(s.column_name)
GROUP BY ALL
"""


def personal_data_exposure(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """For every column tagged as personal data: who can read its table, and who receives its raw values."""
    return exposure.personal_data_exposure(
        grants.current_grants(whole_log(spark, root, "grant_events", log)),
        states(spark, root, log),
        read_table(spark, root, "principals"),
        read_table(spark, root, "group_members"),
        tags.current_tags(whole_log(spark, root, "tag_events", log)),
        whole_log(spark, root, "access_policies", log),
    )
