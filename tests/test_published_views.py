"""Published names answer like the jobs, in other sessions too, and follow rows staged later."""

from __future__ import annotations

import os

import pytest

from compare import sort_key, spark_rows
from statemint import jobs
from statemint.schemas import STAGED_SCHEMAS

VIEWS = ("billing_cycles", "all_transactions", "all_installments", "monthly_credit_summary")


def rows(df):
    return sorted(spark_rows(df), key=sort_key)


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    spark.catalog.setCurrentDatabase("dashboards")
    yield "dashboards"
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_other_sessions_read_what_the_jobs_give(spark, request, database, tables):
    folder = request.getfixturevalue(tables)
    published = {r.name: (r.kind, r.row_count) for r in jobs.publish_dashboard_catalog(spark, folder).collect()}
    other = spark.newSession()
    for name in VIEWS:
        expected = getattr(jobs, name)(spark, folder)
        got = other.table(f"{database}.{name}")
        assert got.dtypes == expected.dtypes
        assert rows(got) == rows(expected), name
        assert published[name] == ("view", expected.count())
    for name in STAGED_SCHEMAS:
        assert published[name] == ("table", spark.read.parquet(f"{folder}/{name}.parquet").count())


def test_views_follow_rows_staged_later(spark, sf_tiny, database, scratch_dir):
    for name in STAGED_SCHEMAS:
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    jobs.publish_dashboard_catalog(spark, scratch_dir)
    jobs.register_statement_views(spark, scratch_dir)
    before = spark.table("billing_cycles").count()
    one = spark.read.parquet(f"{sf_tiny}/statement_summaries.parquet").where("card_type = 'Gold' and payment_due_date is not null").limit(1)
    one.write.mode("append").parquet(os.path.join(scratch_dir, "statement_summaries.parquet"))
    after = jobs.billing_cycles(spark, scratch_dir)
    assert after.count() > before
    assert rows(spark.table("billing_cycles")) == rows(spark.table(f"{database}.billing_cycles")) == rows(after)
    assert rows(spark.table("all_transactions")) == rows(jobs.all_transactions(spark, scratch_dir))
    assert jobs.publish_dashboard_catalog(spark, scratch_dir).count() == 7
