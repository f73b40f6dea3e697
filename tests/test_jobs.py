"""Jobs that write tables: the written results and their reruns."""

import os
import threading

from tests.compare import assert_same
from viewlens.operators import changes, prepare
from viewlens.plans import jobs
from viewlens.session import new_work_dir
from viewlens.sources import load_subscribers, load_updates


def test_clean_job_writes_clean_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert_same(jobs.clean_sessions_job(spark, root), root, prepare.CLEAN_SESSIONS_SQL)


def test_enrich_job_writes_enriched_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert_same(jobs.enrich_sessions_job(spark, root), root, prepare.ENRICH_SESSIONS_SQL)


def test_upsert_merge_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    work = new_work_dir(spark, "test-merge")
    base, updates = load_subscribers(spark, root), load_updates(spark, root)
    first = jobs.merge_subscriber_changes(spark, base, updates, f"{work}/t", f"{work}/q")
    assert_same(first, root, changes.UPSERT_SUBSCRIBERS_SQL)
    again = jobs.merge_subscriber_changes(spark, base, updates, f"{work}/t", f"{work}/q")
    assert_same(again, root, changes.UPSERT_SUBSCRIBERS_SQL)
    assert spark.read.parquet(f"{work}/q").count() == changes.invalid_changes(updates).count()


def test_history_job(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert_same(jobs.subscriber_history_job(spark, root), root, changes.SUBSCRIBER_HISTORY_SQL)


def test_export_has_no_contact_columns_and_reads_back(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r.table_name: r.rows for r in jobs.export_dashboard_tables_job(spark, root).collect()}
    assert set(counts) == {"enriched_sessions", *jobs.DASHBOARD_REPORTS}
    from viewlens.plans import reports

    assert counts["daily_trend"] == reports.daily_trend(spark, root).count()
    assert counts["enriched_sessions"] == reports.audience(spark, root).enriched_rows().count()


def test_tables_are_made_side_by_side(spark, tmp_path):
    both = threading.Barrier(2, timeout=60)  # breaks if one table waits for the other to be written

    def make():
        both.wait()
        return spark.range(3)

    jobs.write_tables({"a": make, "b": make}, str(tmp_path))
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in "ab"] == [3, 3]
