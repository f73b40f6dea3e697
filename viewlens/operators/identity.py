"""Find subscriber ids that probably belong to one person.

Ids are compared only with those that share their email or social handle.  Ids
that share a value and a name count as one there, and different names are
brought together by what is left of them without one character.  So the work
grows with the variety of names and not with the square of a value that very
many ids share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.components import connected_components
from viewlens.session import saved

_SHARED = ["kind", "shared_email", "shared_handle"]


def _keys(master: DataFrame) -> DataFrame:
    """Each id with its email, its handle, and both together, where it has them."""
    people = master.where("user_id is not null and name is not null").select(
        "user_id", *(F.lower(c).alias(to) for c, to in (("name", "name"), ("email", "email"), ("social_handle", "handle")))
    )
    key = lambda kind, email, handle: F.struct(F.lit(kind).alias("kind"), email.alias("shared_email"), handle.alias("shared_handle"))
    email, handle, unused = F.col("email"), F.col("handle"), F.lit("")
    keys = F.array(key("email", email, unused), key("handle", unused, handle), key("both", email, handle))
    return people.select("user_id", "name", "email", "handle", F.inline(keys)).where("shared_email is not null and shared_handle is not null")


def _close_names(groups: DataFrame) -> DataFrame:
    """Different names within one edit among those that share a value: (kind, shared_email, shared_handle, name, other).

    Two such names are equal once the right character of one or both is left out.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.expr("name").substr(F.lit(1), i - 1), F.expr("name").substr(i + 1, F.length("name"))))
    parts = F.array_distinct(F.transform(F.concat(F.array("name"), F.when(F.length("name") > 0, shorter).otherwise(F.array())), lambda part: F.xxhash64(part)))
    parts = groups.select(*_SHARED, "name", F.explode(parts).alias("part"))
    others = parts.withColumnRenamed("name", "other")
    close = parts.join(others.hint("merge"), [*_SHARED, "part"]).where("name != other").select(*_SHARED, "name", "other").distinct()
    return close.where(F.levenshtein("name", "other", 1) >= 0)


def linked_people(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between ids, and how many links each id has.

    Two ids are linked if their email or social handle is equal and their given
    names differ by at most one edit, all in lower case.  The first result,
    (user_id, linked_id, evidence), holds enough links to connect every person:
    of ids with equal value and name, each is linked with the smallest.  The
    second, (user_id, by_email, by_handle, by_both), counts all links.
    """
    keys = saved(_keys(master), "identity-keys")
    groups = saved(keys.groupBy(*_SHARED, "name").agg(F.count(F.lit(1)).alias("ids"), F.min(F.struct("user_id", "email", "handle")).alias("first")), "identity-groups")
    # Most values belong to one name only, which has nothing to be compared with.
    several = groups.groupBy(*_SHARED).agg(F.count(F.lit(1)).alias("names")).where("names > 1").select(*_SHARED)
    named = saved(groups.join(several, _SHARED, "left_semi"), "shared-values")
    close = named.select(*_SHARED, F.col("name").alias("other"), F.col("ids").alias("more"), F.col("first").alias("second")).join(_close_names(named), [*_SHARED, "other"])
    close = saved(close, "close-names")
    more = close.groupBy(*_SHARED, "name").agg(F.sum("more").alias("more"))
    counts = groups.join(more, [*_SHARED, "name"], "left").select(*_SHARED, "name", "first", (F.col("ids") - 1 + F.coalesce("more", F.lit(0))).alias("links")).where("links > 0")

    linked = keys.join(counts.hint("merge"), [*_SHARED, "name"])
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("links"))), F.lit(0)).alias(f"by_{kind}")
    totals = linked.groupBy("user_id").agg(of_kind("email"), of_kind("handle"), of_kind("both"))

    own = linked.where("user_id != first.user_id").select("kind", F.struct("user_id", "email", "handle").alias("a"), F.col("first").alias("b"))
    between = close.join(groups.select(*_SHARED, "name", "first"), [*_SHARED, "name"]).where("first.user_id < second.user_id").select("kind", F.col("second").alias("a"), F.col("first").alias("b"))
    same = (F.col("a.email") == F.col("b.email")) & (F.col("a.handle") == F.col("b.handle"))
    links = own.unionAll(between).select(F.col("a.user_id"), F.col("b.user_id").alias("linked_id"), F.when(same, "both").otherwise(F.col("kind")).alias("evidence"))
    return links.distinct(), totals


def duplicate_people(links: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per linked id: its person, how many ids that person has, and the evidence.

    Ids linked through others are one person, named by the smallest id.
    """
    persons = connected_components(links.select(F.col("user_id").alias("u"), F.col("linked_id").alias("v")))
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("person_ids"))
    evidence = F.when(F.col("by_handle") == 0, "email").when(F.col("by_email") == 0, "handle").otherwise("both")
    return (
        totals.join(persons, F.col("user_id") == F.col("node"))
        .join(sizes, "component")
        .select("user_id", F.col("component").alias("person_id"), "person_ids", (F.col("by_email") + F.col("by_handle") - F.col("by_both")).alias("linked_ids"), evidence.alias("evidence"))
    )
