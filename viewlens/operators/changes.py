"""The subscriber change feed: validation, history and merging.

A change is valid when it has a time and its operation, trimmed and
lower-cased, is ``upsert`` or ``delete``.  Redelivered changes keep their
``update_id`` and are equal rows, so they count once.  For each subscriber the
winning change is the valid one with the latest time, ties to the larger
``update_id``.  Winners are found with one grouped ``max_by`` aggregate, which
is folded inside each task before the shuffle, so a subscriber with a very
long change history does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.text import sql_strip_space, strip_space
from viewlens.operators.sequences import next_in_order
from viewlens.sources.tables import PROFILE_COLUMNS

OPS = ("upsert", "delete")


def normalised_op(op="op"):
    return F.lower(strip_space(op))


def is_valid_change():
    return F.col("changed_at").isNotNull() & normalised_op().isin(*OPS)


def valid_changes(updates: DataFrame) -> DataFrame:
    """Valid change rows with the operation normalised."""
    return updates.where(is_valid_change()).withColumn("op", normalised_op())


def invalid_changes(updates: DataFrame) -> DataFrame:
    """Change rows that are set aside: no time, or an unknown operation."""
    return updates.where(~is_valid_change() | is_valid_change().isNull())


def winning_changes(updates: DataFrame) -> DataFrame:
    """One row per subscriber with a valid change: its winning change."""
    payload = F.struct("update_id", "changed_at", "op", *PROFILE_COLUMNS)
    order = F.struct("changed_at", "update_id")
    win = valid_changes(updates).groupBy("user_id").agg(F.max_by(payload, order).alias("w"))
    return win.select("user_id", *[F.col("w")[c].alias(c) for c in ["update_id", "changed_at", "op", *PROFILE_COLUMNS]])


def apply_winners(subscribers: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace every stored row of a changed subscriber by its winner (nothing
    for a delete) and keep all other rows exactly as stored."""
    untouched = subscribers.join(winners.select("user_id"), "user_id", "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select("user_id", *PROFILE_COLUMNS)
    return untouched.select("user_id", *PROFILE_COLUMNS).unionByName(upserts)


def upsert_subscribers(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """The subscriber table after applying the change feed; applying it twice
    gives the same table."""
    return apply_winners(subscribers, winning_changes(updates))


def deleted_ids(updates: DataFrame) -> DataFrame:
    """Subscribers whose winning change is a delete."""
    return winning_changes(updates).where("op = 'delete'").select("user_id")


def without_id(sessions: DataFrame, ids: DataFrame) -> DataFrame:
    """All sessions as stored, but with a NULL user_id where ``ids`` (each once) has it."""
    marked = ids.select("user_id", F.lit(True).alias("_erased"))
    kept = F.when(F.col("_erased").isNull(), F.col("user_id")).alias("user_id")
    return sessions.join(marked, "user_id", "left").select(*[kept if c == "user_id" else c for c in sessions.columns])


def subscriber_history(updates: DataFrame) -> DataFrame:
    """A versioned history: one row per valid change with its validity interval.

    The next change of the same subscriber is found per subscriber and month,
    then carried across month boundaries, so no task holds a whole history.
    """
    changes = valid_changes(updates).dropDuplicates(["update_id"])
    with_next = next_in_order(
        changes,
        key="user_id",
        order=["changed_at", "update_id"],
        carry=["changed_at"],
        bucket=F.trunc("changed_at", "month"),
    )
    return with_next.select(
        "update_id",
        "user_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        (F.col("next_changed_at").isNull() & ~F.col("has_next") & (F.col("op") == "upsert")).alias("is_current"),
        *PROFILE_COLUMNS,
    )


def subscriber_update_audit(updates: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row validating the change feed before a merge."""
    known = subscribers.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    valid = valid_changes(updates)
    new_upserts = valid.where(F.col("op") == "upsert").select("user_id").distinct().join(known, "user_id", "left_anti")
    unknown_deletes = valid.where(F.col("op") == "delete").select("user_id").distinct().join(known, "user_id", "left_anti")
    counts = updates.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("update_id").alias("distinct_updates"),
        F.count_if(F.col("changed_at").isNull()).alias("missing_time"),
        F.count_if(~normalised_op().isin(*OPS) | normalised_op().isNull()).alias("unknown_op"),
    )
    return counts.select(
        F.col("total_rows").cast("bigint"),
        F.col("distinct_updates").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_updates")).cast("bigint").alias("redelivered_rows"),
        F.col("missing_time").cast("bigint"),
        F.col("unknown_op").cast("bigint"),
        new_upserts.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("new_subscribers"),
        unknown_deletes.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("delete_unknown"),
    )


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn one version of a subscriber table into another: (change, copies, the row).

    Rows are equal when all their columns are, NULL equal to NULL.  A row that
    occurs more often in the new version is an insert, a row that occurs less
    often a delete, and ``copies`` says by how many.
    """
    columns = ["user_id", *PROFILE_COLUMNS]
    counted = old.select(*columns, F.lit(-1).alias("n")).unionAll(new.select(*columns, F.lit(1).alias("n"))).groupBy(columns).agg(F.sum("n").alias("n"))
    return counted.where("n != 0").select(F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change"), F.abs("n").alias("copies"), *columns)


def apply_differences(old: DataFrame, differences: DataFrame) -> DataFrame:
    """A version of the table with the listed copies removed and added."""
    columns = ["user_id", *PROFILE_COLUMNS]
    change = F.when(F.col("change") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    counted = old.select(*columns, F.lit(1).cast("bigint").alias("n")).unionAll(differences.select(*columns, change.alias("n"))).groupBy(columns).agg(F.sum("n").alias("n"))
    return counted.where("n > 0").select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).select(columns)


# Reference SQL (DuckDB).
_OP = f"lower({sql_strip_space('op')})"
_VALID = f"""valid AS (SELECT * REPLACE ({_OP} AS op) FROM subscriber_updates
  WHERE changed_at IS NOT NULL AND {_OP} IN ('upsert', 'delete'))"""
_PROFILE = ", ".join(PROFILE_COLUMNS)

UPSERT_SUBSCRIBERS_SQL = f"""WITH {_VALID},
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn
        FROM valid) WHERE rn = 1)
SELECT user_id, {_PROFILE} FROM subscribers WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM win)
UNION ALL SELECT user_id, {_PROFILE} FROM win WHERE op = 'upsert'"""

ERASE_DELETED_SUBSCRIBERS_SQL = f"""WITH {_VALID},
gone AS (SELECT user_id FROM valid GROUP BY user_id HAVING arg_max(op, (changed_at, update_id)) = 'delete')
SELECT CASE WHEN user_id NOT IN (SELECT user_id FROM gone) THEN user_id END AS user_id,
       channel, started_at, duration_raw, ingested_at, batch_file
FROM viewing_sessions"""

SUBSCRIBER_HISTORY_SQL = f"""WITH {_VALID},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS k FROM valid) WHERE k = 1),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, update_id) AS valid_to,
        row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS back FROM d)
SELECT update_id, user_id, op, changed_at AS valid_from, valid_to, back = 1 AND op = 'upsert' AS is_current, {_PROFILE}
FROM h"""

SUBSCRIBER_UPDATE_AUDIT_SQL = f"""WITH {_VALID},
known AS (SELECT DISTINCT user_id FROM subscribers WHERE user_id IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT update_id) AS BIGINT) AS distinct_updates,
  CAST(count(*) - count(DISTINCT update_id) AS BIGINT) AS redelivered_rows,
  CAST(count(*) FILTER (WHERE changed_at IS NULL) AS BIGINT) AS missing_time,
  CAST(count(*) FILTER (WHERE {_OP} IS NULL OR {_OP} NOT IN ('upsert', 'delete')) AS BIGINT) AS unknown_op,
  CAST((SELECT count(DISTINCT user_id) FROM valid WHERE op = 'upsert' AND user_id NOT IN (SELECT user_id FROM known)) AS BIGINT) AS new_subscribers,
  CAST((SELECT count(DISTINCT user_id) FROM valid WHERE op = 'delete' AND user_id NOT IN (SELECT user_id FROM known)) AS BIGINT) AS delete_unknown
FROM subscriber_updates"""


SUBSCRIBER_TABLE_DIFF_SQL = f"""WITH after AS ({UPSERT_SUBSCRIBERS_SQL}),
n AS (SELECT user_id, {_PROFILE}, sum(n) AS n
      FROM (SELECT user_id, {_PROFILE}, -1 AS n FROM subscribers UNION ALL SELECT user_id, {_PROFILE}, 1 FROM after) GROUP BY ALL)
SELECT CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change, CAST(abs(n) AS BIGINT) AS copies, user_id, {_PROFILE} FROM n WHERE n <> 0"""
