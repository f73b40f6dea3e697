"""Trusted tables, erasure and account sharing, with made-up rows and results written by hand."""

import datetime as dt
import os

import pytest
from viewlens.operators import curation
from viewlens.plans import jobs
from viewlens.session import new_work_dir
from viewlens.sources.tables import CATALOG_SCHEMA, SESSIONS, SESSIONS_SCHEMA, SIGNUPS, SIGNUPS_SCHEMA, SUBSCRIBERS, SUBSCRIBERS_SCHEMA, UPDATES, UPDATES_SCHEMA

LANDED = dt.datetime(2016, 4, 1)


def at(hour, minute=0, day=1):
    return dt.datetime(2016, 3, day, hour, minute)


def sessions_of(spark, *rows):
    return spark.createDataFrame([(*row, LANDED, "made-up.csv") for row in rows], SESSIONS_SCHEMA)


def person(user, name="Ann", email="a@b.test", gender="female", age=30, province="Gauteng"):
    return (user, name, "None", email, gender, "black", age, province, "@a")


def change(number, user, when, op="upsert", **values):
    return (number, user, when, op, *person(user, **values)[1:])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_master_tidies_values_and_names_conflicts(spark):
    people = [
        person(1, " Ann   Lee ", "A@B.test", "Female ", 0, "gauteng"),
        person(1, "Ann Lee", "a@b@c", None, 31, "Gauteng"),
        person(2, "", "@b", "none", 111, " "),
        person(2, "Bo", "b@", "male", 110, "Limpopo"),
        person(3),
        person(3, age=40),
        person(None),
    ]
    got = curation.subscriber_master(spark.createDataFrame(people, SUBSCRIBERS_SCHEMA), spark.createDataFrame([], UPDATES_SCHEMA))
    assert rows_of(got) == [
        (1, "Ann Lee", "None", "a@b.test", "female", "black", 31, "gauteng", "@a", ""),
        (2, "Bo", "None", None, "male", "black", 110, "limpopo", "@a", ""),
        (3, "Ann", "None", "a@b.test", "female", "black", None, "gauteng", "@a", "age"),
    ]


def test_curated_sessions_know_the_profile_of_their_time(spark):
    sessions = sessions_of(
        spark, (1, "cnn ", at(8), "1:00:00"), (1, "CNN", at(9), "x"), (1, "Other", at(9, 30), "0:30:00"), (1, None, at(20), None),
        (1, "CNN", at(20, day=3), None), (2, "CNN", at(8), None), (None, "CNN", at(8), None), (1, "CNN", None, None),
    )
    people = spark.createDataFrame([person(1, age=20), person(1, age=20, province="Limpopo")], SUBSCRIBERS_SCHEMA)
    feed = [
        change(1, 1, at(9), age=30), change(2, 1, at(9), " UPSERT", age=31), change(2, 1, at(9), " UPSERT", age=31),
        change(3, 1, at(9, 45), "delete"), change(4, 1, at(1, day=3), age=32), change(5, 1, at(2, day=3), "merge"), change(6, 1, None),
    ]
    catalog = spark.createDataFrame([("CNN", "News", None), ("Cnn", "Old news", None)], CATALOG_SCHEMA)
    got = curation.curated_sessions(sessions, people, spark.createDataFrame(feed, UPDATES_SCHEMA), catalog)
    assert got.columns == curation.CURATED_COLUMNS
    first, third = at(0).date(), at(0, day=3).date()
    assert rows_of(got) == sorted([
        (1, "CNN", "News", at(10), first, 60.0, "female", 20, None, "subscriber"),
        (1, "CNN", "News", at(11), first, None, "female", 31, "gauteng", "change"),
        (1, "Other", "Unlisted", at(11, 30), first, 30.0, "female", 31, "gauteng", "change"),
        (1, None, "Unlisted", at(22), first, None, None, None, None, "change"),
        (1, "CNN", "News", at(22, day=3), third, None, "female", 32, "gauteng", "change"),
        (2, "CNN", "News", at(10), first, None, None, None, None, "none"),
        (None, "CNN", "News", at(10), first, None, None, None, None, "none"),
    ], key=str)


def test_erasure_covers_all_tables_and_can_be_repeated(spark):
    tables = {
        SESSIONS: sessions_of(spark, (1, "A", at(8), None), (1, "A", at(8), None), (2, "A", at(8), None), (None, "A", at(8), None)),
        SUBSCRIBERS: spark.createDataFrame([person(1), person(2), person(None)], SUBSCRIBERS_SCHEMA),
        # The second subscriber came back after having been deleted.
        UPDATES: spark.createDataFrame([change(1, 1, at(9), "delete"), change(2, 2, at(9), "delete"), change(3, 2, at(10)), change(4, 1, None)], UPDATES_SCHEMA),
        SIGNUPS: spark.createDataFrame([(1, at(1)), (1, at(2)), (2, at(1)), (None, at(1))], SIGNUPS_SCHEMA),
    }
    for changed in ({SESSIONS: 2, SUBSCRIBERS: 1, UPDATES: 2, SIGNUPS: 2}, dict.fromkeys(tables, 0)):
        out = new_work_dir(spark, "test-erasure")
        assert dict(jobs.erase_deleted_subscribers(tables, out).collect()) == changed
        tables = {name: spark.read.schema(rows.schema).parquet(f"{out}/{name}.parquet") for name, rows in tables.items()}
        ids = {name: sorted((r.user_id for r in rows.collect()), key=str) for name, rows in tables.items()}
        assert ids == {SESSIONS: [2, None, None, None], SUBSCRIBERS: [2, None], UPDATES: [2, 2], SIGNUPS: [2, None]}
