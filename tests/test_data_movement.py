"""Reports and jobs whose rows must stay narrow and few between tasks, on made-up sessions."""

import datetime as dt
import random

from viewlens.functions.text import name_key
from viewlens.operators import content, viewers
from viewlens.operators.measures import Audience
from viewlens.operators.prepare import clean_sessions
from viewlens.plans import jobs
from viewlens.session import new_work_dir

SESSION = "user_id long, channel string, started_at timestamp_ntz, duration_raw string, ingested_at timestamp_ntz, batch_file string"
PROFILE = "user_id long, name string, surname string, email string, gender string, race string, age int, province string, social_handle string"
START = dt.datetime(2016, 1, 4)
DAY = dt.timedelta(days=1)


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def some_sessions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(12)]), rng.choice(["a", "b", None]), START + rng.randrange(40) * DAY, rng.choice(["0:10:00", "x"]), START, "f") for _ in range(200)]
    return rows, spark.createDataFrame(rows, SESSION)


def test_only_stored_columns_move_when_tables_are_laid_out_by_date(spark, monkeypatch):
    written, write = {}, jobs._write_dates
    monkeypatch.setattr(jobs, "_write_dates", lambda df, path: (written.update({path.rsplit("/", 2)[-2] + "/" + path.rsplit("/", 1)[-1]: optimized(df)}), write(df, path)))
    root, out = new_work_dir(spark, "tables"), new_work_dir(spark, "export")
    some_sessions(spark)[1].write.parquet(f"{root}/viewing_sessions.parquet")
    spark.createDataFrame([(1, "n", "s", "e", "g", "r", 30, "p", "h")], PROFILE).write.parquet(f"{root}/subscribers.parquet")
    audience = jobs.persisted_audience(spark, root, f"{out}/staging")
    for table in ("clean_sessions", "enriched_sessions"):
        moved = written[f"staging/{table}"].split("RebalancePartitions")[1].splitlines()[1]
        assert "month_name" not in moved and "time_band" not in moved
    jobs.export_dashboard_tables(spark, audience, f"{out}/tables")
    assert "RebalancePartitions" not in written["tables/enriched_sessions"]


def test_activity_reads_each_session_once(spark):
    rows, sessions = some_sessions(spark)
    report = viewers.viewer_activity(clean_sessions(sessions))
    assert "Expand" not in optimized(report)
    expected = {u: (len({r[1] for r in rows if r[0] == u} - {None}), len({r[2] for r in rows if r[0] == u})) for u in {r[0] for r in rows} - {None}}
    assert {r.user_id: (r.channels_watched, r.active_days) for r in report.collect()} == expected


def test_streaks_need_no_sorted_table_of_days(spark):
    rows, sessions = some_sessions(spark)
    report = viewers.viewing_streaks(clean_sessions(sessions))
    assert "Window" not in optimized(report)
    expected = {}
    for user in {r[0] for r in rows} - {None}:
        days = sorted({r[2].date() for r in rows if r[0] == user})
        runs = []
        for day in days:
            if runs and day - runs[-1][-1] == DAY:
                runs[-1].append(day)
            else:
                runs.append([day])
        longest = max(runs, key=len)
        expected[user] = (len(days), len(runs), len(longest), longest[0])
    assert {r.user_id: tuple(r)[1:] for r in report.collect()} == expected


def test_viewers_of_an_age_group_are_counted_without_a_second_grouping(spark):
    sessions = spark.createDataFrame([(u, "a", START, "0:10:00", START, "f") for u in (1, 1, 2, 3, None)], SESSION)
    profile = lambda user, age: (user, None, None, None, None, None, age, None, None)
    profiles = spark.createDataFrame([profile(1, 20), profile(1, 21), profile(1, 40), profile(2, None), profile(None, 20)], PROFILE)
    report = content.channel_by_age(Audience(clean_sessions(sessions), profiles))
    assert "distinct" not in optimized(report)
    assert {r.age_group: (r.sessions, r.unique_viewers) for r in report.collect()} == {"18-25": (4, 1), "36-45": (2, 1), "60+": (3, 2)}


def test_engagement_reads_each_session_once(spark):
    profile = (1, "n", "s", "e", "g", "r", 30, "p", "h")
    sessions = spark.createDataFrame([(1, c, START + d * DAY, "0:10:00", START, "f") for c, d in (("a", 0), ("a", 1), ("b", 1), (None, 2))], SESSION)
    report = viewers.user_engagement(clean_sessions(sessions), spark.createDataFrame([profile], PROFILE))
    assert "Expand" not in optimized(report)
    assert [(r.total_sessions, r.channels_watched, r.active_days) for r in report.collect()] == [(4, 2, 3)]


def test_tidy_names_are_not_rewritten(spark):
    names = ["a b", "A  b", " a b", "a b ", "a\tb", "a\u00a0b", "a b\n", "", None]
    keys = spark.createDataFrame([(n,) for n in names], "name string").select("name", name_key("name").alias("key"))
    assert "RLIKE" in optimized(keys)
    assert {r.name: r.key for r in keys.collect()} == {n: n and "a b" for n in names}
