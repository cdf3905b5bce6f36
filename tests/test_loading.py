"""Loading jobs: what the staged tables hold after loads, reruns, stops, merges and rebuilds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import norm, sort_key
from statemint import jobs
from statemint.operators import extract, ledger, reports
from statemint.plans import loading, pipelines, publish
from statemint.schemas import LANDING_FILES, SHEET_ROWS
from statemint.sinks.store import StatementStore
from statemint.sources.staged import read_table
from statemint.streaming import jobs as streams

TABLES = ("statement_txns", "statement_summaries", "installment_lines")


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def landing(spark, d):
    return read_table(spark, d, "landing_files"), read_table(spark, d, "sheet_rows")


def counts(store):
    return {t: store.read(t).count() for t in TABLES}


def test_directory_load_appends_exactly_the_extracted_rows(spark, sf_small, scratch_dir):
    store = StatementStore(spark, os.path.join(scratch_dir, "store"), base_dir=sf_small)
    listing, grid = landing(spark, sf_small)
    status = pipelines.load_statement_directory(store, listing, grid)
    totals = status.agg(*[F.sum(c).alias(c) for c in ("txn_rows", "summary_rows", "installment_rows")]).first()
    base = {t: read_table(spark, sf_small, t).count() for t in TABLES}
    now = counts(store)
    assert now["statement_txns"] == base["statement_txns"] + totals.txn_rows
    assert now["statement_summaries"] == base["statement_summaries"] + totals.summary_rows
    assert now["installment_lines"] == base["installment_lines"] + totals.installment_rows
    loaded = status.where("status = 'loaded'").select("source_path")
    expected = (extract.extract_transactions(grid).join(loaded, "source_path", "left_semi").drop("file_name")
                .join(listing.select("source_path", "account_id", "file_name"), "source_path")
                .select("account_id", "file_name", "transaction_date", "value_date", "description", "signed_amount"))
    added = store.read("statement_txns", with_load_id=True).where("load_id <> ''").drop("load_id")
    assert rows(added) == rows(expected)
    rejected = status.where("status = 'rejected'")
    assert rows(store.read_log("quarantine").drop("load_id")) == rows(rejected.select("source_path", "account_id",
                                                                                    "reason"))


def test_load_reads_the_sheets_once_and_each_table_its_own_cells(spark, sf_small):
    listing, grid = landing(spark, sf_small)
    plan = loading.plan_load(listing, grid)
    sheets = set(grid.inputFiles())
    assert sheets and not any(sheets & set(df.inputFiles()) for df in [plan.status, *plan.tables.values()])
    read = plan.tables["installment_lines"]._jdf.queryExecution().executedPlan().toString()
    assert "cell_35" in read and "cell_33" not in read
    plan.release()


def test_incremental_load_never_repeats_rows_after_reruns_and_stops(spark, sf_small, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    listing, grid = landing(spark, sf_small)
    # A run that stopped before committing: its table parts exist, its commit does not.
    stopped = loading.plan_load(listing, grid)
    partial = StatementStore(spark, root, base_dir=sf_small)
    partial._write("statement_txns", "00000000T000000000000-stopped", stopped.tables["statement_txns"])
    first = pipelines.incremental_statement_load(StatementStore(spark, root, sf_small), listing, grid)
    after_first = counts(StatementStore(spark, root, sf_small))
    second = pipelines.incremental_statement_load(StatementStore(spark, root, sf_small), listing, grid)
    after_second = counts(StatementStore(spark, root, sf_small))
    assert after_first == after_second
    loaded = {r.source_path for r in first.where("status = 'loaded'").collect()}
    again = {r.source_path for r in second.where("status = 'already_loaded'").collect()}
    assert loaded and loaded == again
    assert second.where("status = 'already_loaded'").agg(F.sum("txn_rows")).first()[0] == 0
    base = read_table(spark, sf_small, "statement_txns").count()
    assert after_first["statement_txns"] == base + first.agg(F.sum("txn_rows")).first()[0]


def test_merge_twice_equals_merge_once(spark, sf_small, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    listing, grid = landing(spark, sf_small)
    first = pipelines.merge_statement_loads(StatementStore(spark, root, sf_small), listing, grid)
    once = {t: rows(StatementStore(spark, root, sf_small).read(t)) for t in TABLES}
    second = pipelines.merge_statement_loads(StatementStore(spark, root, sf_small), listing, grid)
    twice = {t: rows(StatementStore(spark, root, sf_small).read(t)) for t in TABLES}
    assert once == twice
    assert {r.action for r in second.collect()} == {"replaced"}
    assert first.count() == second.count()
    # One winner per statement key: the latest modified copy.
    winners = first.groupBy("account_id", "file_name").count().where("count > 1").count()
    assert winners == 0


def test_merge_replaces_earlier_rows_of_the_key(spark, sf_small, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    listing, grid = landing(spark, sf_small)
    pipelines.load_statement_directory(StatementStore(spark, root, sf_small), listing, grid)
    loaded_twice = StatementStore(spark, root, sf_small)
    pipelines.load_statement_directory(loaded_twice, listing, grid)
    doubled = counts(loaded_twice)
    actions = pipelines.merge_statement_loads(StatementStore(spark, root, sf_small), listing, grid)
    merged = StatementStore(spark, root, sf_small)
    dup = (merged.read("statement_summaries").join(actions.select("account_id", "file_name"),
                                                    ["account_id", "file_name"], "left_semi")
           .groupBy("account_id", "file_name").count().where("count > 1").count())
    assert dup == 0
    assert counts(merged)["statement_summaries"] < doubled["statement_summaries"]


def test_replace_keeps_only_the_rebuilt_rows(spark, sf_small, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    listing, grid = landing(spark, sf_small)
    status = pipelines.replace_statement_tables(StatementStore(spark, root, sf_small), listing, grid)
    store = StatementStore(spark, root, sf_small)
    assert counts(store)["statement_txns"] == status.agg(F.sum("txn_rows")).first()[0]
    assert counts(store)["statement_summaries"] == status.where("status = 'loaded'").count()


def test_end_to_end_ledger_covers_new_and_staged_statements(spark, sf_small, scratch_dir):
    listing, grid = landing(spark, sf_small)
    out = pipelines.statements_to_dated_ledger(StatementStore(spark, os.path.join(scratch_dir, "s"), sf_small),
                                               listing, grid)
    check = StatementStore(spark, os.path.join(scratch_dir, "check"), sf_small)
    pipelines.load_statement_directory(check, listing, grid)
    expected = ledger.all_transactions(check.read("statement_txns"), check.read("statement_summaries"))
    assert rows(out) == rows(expected)


def test_end_to_end_report_covers_new_and_staged_statements(spark, sf_small, scratch_dir):
    listing, grid = landing(spark, sf_small)
    out = pipelines.statements_to_monthly_report(StatementStore(spark, os.path.join(scratch_dir, "s"), sf_small),
                                                 listing, grid)
    check = StatementStore(spark, os.path.join(scratch_dir, "check"), sf_small)
    pipelines.load_statement_directory(check, listing, grid)
    assert rows(out) == rows(reports.monthly_credit_summary(check.read("statement_summaries")))


def test_single_statement_touches_only_that_file(spark, sf_small, scratch_dir):
    listing, grid = landing(spark, sf_small)
    path = listing.where("file_name like 'Gold%'").agg(F.min("source_path")).first()[0]
    store = StatementStore(spark, os.path.join(scratch_dir, "s"), sf_small)
    status = pipelines.load_single_statement(store, listing, grid, path)
    assert [r.source_path for r in status.collect()] == [path]
    full = jobs.load_statement_directory(spark, sf_small, os.path.join(scratch_dir, "all"))
    assert rows(status) == rows(full.where(F.col("source_path") == path))


def test_export_reads_back_as_the_ledger(spark, sf_small, scratch_dir):
    txns, summaries = read_table(spark, sf_small, "statement_txns"), read_table(spark, sf_small, "statement_summaries")
    out = os.path.join(scratch_dir, "export")
    per_month = publish.export_ledger_by_month(spark, txns, summaries, out)
    back = publish.read_exported_ledger(spark, out)
    expected = ledger.all_transactions(txns, summaries)
    assert rows(back.drop("month")) == rows(expected)
    assert per_month.agg(F.sum("row_count")).first()[0] == expected.count()
    assert per_month.where("month is null").count() == 1
    # A second export replaces the first for readers.
    publish.export_ledger_by_month(spark, txns, summaries, out)
    assert publish.read_exported_ledger(spark, out).count() == expected.count()
    assert rows(spark.read.parquet(os.path.join(out, "ledger")).drop("month")) == rows(expected)


def test_materialized_counts_match_tables(spark, sf_small, scratch_dir):
    out = jobs.materialize_report_tables(spark, sf_small, os.path.join(scratch_dir, "reports"))
    got = {r.table_name: r.row_count for r in out.collect()}
    assert got["all_transactions"] == jobs.all_transactions(spark, sf_small).count()
    assert got["all_installments"] == jobs.all_installments(spark, sf_small).count()
    assert got["monthly_credit_summary"] == jobs.monthly_credit_summary(spark, sf_small).count()


def test_registered_views_answer_sql(spark, sf_small):
    names = {r.view_name for r in jobs.register_statement_views(spark, sf_small).collect()}
    assert names == {"billing_cycles", "all_transactions", "all_installments"}
    assert rows(spark.sql("SELECT * FROM all_transactions")) == rows(jobs.all_transactions(spark, sf_small))
    assert rows(spark.sql("SELECT * FROM all_installments")) == rows(jobs.all_installments(spark, sf_small))
    assert rows(spark.sql("SELECT * FROM billing_cycles")) == rows(jobs.billing_cycles(spark, sf_small))


def test_streams_survive_a_restart(spark, sf_tiny, scratch_dir):
    root = os.path.join(scratch_dir, "stream")
    first = rows(streams.stream_monthly_credit_summary(spark, sf_tiny, root, n_buckets=4))
    again = rows(streams.stream_monthly_credit_summary(spark, sf_tiny, root, n_buckets=4))
    other_count = rows(streams.stream_monthly_credit_summary(spark, sf_tiny, root, n_buckets=6))
    assert first == again == other_count == rows(jobs.monthly_credit_summary(spark, sf_tiny))
    ingest_root = os.path.join(scratch_dir, "ingest")
    once = rows(streams.stream_statement_ingest(spark, sf_tiny, ingest_root))
    assert rows(streams.stream_statement_ingest(spark, sf_tiny, ingest_root)) == once


def test_compaction_keeps_the_visible_rows(spark, sf_small, scratch_dir):
    from statemint.sinks.store import compact_store
    root = os.path.join(scratch_dir, "store")
    listing, grid = landing(spark, sf_small)
    pipelines.load_statement_directory(StatementStore(spark, root, sf_small), listing, grid)
    pipelines.merge_statement_loads(StatementStore(spark, root, sf_small), listing, grid)
    before = {t: rows(StatementStore(spark, root, sf_small).read(t)) for t in TABLES}
    compact_store(StatementStore(spark, root, sf_small))
    after_store = StatementStore(spark, root, sf_small)
    assert {t: rows(after_store.read(t)) for t in TABLES} == before
    visible, include_base = after_store._visible()
    assert [c.kind for c in visible] == ["snapshot"] and not include_base
    again = pipelines.incremental_statement_load(after_store, listing, grid)
    assert again.where("status = 'loaded'").count() == 0


def test_store_exports_a_tables_folder_that_jobs_read(spark, sf_small, scratch_dir):
    from statemint.sinks.store import export_staged
    from statemint.sources.staged import register_tables
    listing, grid = landing(spark, sf_small)
    store = StatementStore(spark, os.path.join(scratch_dir, "store"), sf_small)
    pipelines.load_statement_directory(store, listing, grid)
    out = os.path.join(scratch_dir, "tables")
    export_staged(StatementStore(spark, os.path.join(scratch_dir, "store"), sf_small), out)
    expected = ledger.all_transactions(store.read("statement_txns"), store.read("statement_summaries"))
    assert rows(jobs.all_transactions(spark, out)) == rows(expected)
    register_tables(spark, out, ["statement_summaries"])
    assert spark.sql("SELECT count(*) FROM statement_summaries").first()[0] == store.read("statement_summaries").count()


def test_streams_over_many_batches_end_as_the_batch_results(spark, sf_tiny, scratch_dir):
    # Each table is split into several files so that rows arrive over many
    # micro-batches, summaries of a card after some of its lines.
    tables = os.path.join(scratch_dir, "tables")
    for name in ("statement_txns", "statement_summaries"):
        (read_table(spark, sf_tiny, name).orderBy(F.rand(3)).repartition(4)
         .write.parquet(os.path.join(tables, f"{name}.parquet")))
    report = streams.stream_monthly_credit_summary(spark, tables, os.path.join(scratch_dir, "r"), n_buckets=4,
                                                   max_files_per_trigger=1)
    assert rows(report) == rows(jobs.monthly_credit_summary(spark, sf_tiny))
    dated = streams.stream_dated_ledger(spark, tables, os.path.join(scratch_dir, "l"), n_buckets=4,
                                        max_files_per_trigger=1)
    assert rows(dated) == rows(jobs.all_transactions(spark, sf_tiny))
    from statemint.streaming.state import BucketedState
    assert len(BucketedState(spark, os.path.join(scratch_dir, "r", "state"), 4).commits()) >= 4
    assert len(BucketedState(spark, os.path.join(scratch_dir, "l", "state"), 4).commits()) >= 4


def test_a_batch_is_recomputed_from_its_written_rows(spark, scratch_dir):
    from statemint.streaming.state import BucketedState
    state = BucketedState(spark, os.path.join(scratch_dir, "state"), 4)
    row, totals = (spark.createDataFrame([], f"account_id string, n {kind}").schema for kind in ("int", "long"))
    plans = []

    def total(tables):
        plans.append(tables["t"]._jdf.queryExecution().optimizedPlan().toString())
        return tables["t"].groupBy("account_id").agg(F.sum("n").alias("n"))

    for batch_id, n in ((0, 1), (1, 10), (1, 100), (2, 1000)):
        state.process_batch(batch_id, {"t": spark.createDataFrame([("a", n), ("b", n)], row)}, total, {"t": row})
    assert sorted(map(tuple, state.read_result(totals).collect())) == [("a", 1011), ("b", 1011)]
    assert len(plans) == 3 and all("parquet" in plan and "InMemoryRelation" not in plan for plan in plans)


@pytest.mark.parametrize("files_per_batch,batches", [(1, 4), (None, 1)])
def test_ingest_over_many_batches_loads_each_file_once(spark, sf_tiny, scratch_dir, files_per_batch, batches):
    tables = os.path.join(scratch_dir, "tables")
    read_table(spark, sf_tiny, "landing_files").repartition(4).write.parquet(
        os.path.join(tables, "landing_files.parquet"))
    for name in ("sheet_rows", "statement_txns", "statement_summaries", "installment_lines"):
        read_table(spark, sf_tiny, name).write.parquet(os.path.join(tables, f"{name}.parquet"))
    root = os.path.join(scratch_dir, "ingest")
    status = streams.stream_statement_ingest(spark, tables, root, files_per_batch)
    expected = jobs.load_statement_directory(spark, sf_tiny, os.path.join(scratch_dir, "once"))
    assert rows(status) == rows(expected)
    assert len({c.batch_id for c in StatementStore(spark, root + "/store").commits()}) == batches
    added = StatementStore(spark, root + "/store").read("statement_txns", with_load_id=True).where("load_id <> ''")
    assert added.count() == expected.agg(F.sum("txn_rows")).first()[0]


def test_report_then_incremental_load_holds_every_file_once(spark, sf_tiny, scratch_dir):
    store = StatementStore(spark, os.path.join(scratch_dir, "s"), sf_tiny)
    listing, grid = (read_table(spark, sf_tiny, t) for t in ("landing_files", "sheet_rows"))
    pipelines.statements_to_monthly_report(store, listing, grid)
    counts = {t: store.read(t).count() for t in ("statement_txns", "statement_summaries", "installment_lines")}
    assert counts["statement_txns"] > read_table(spark, sf_tiny, "statement_txns").count()
    pipelines.statements_to_dated_ledger(store, listing, grid)
    status = pipelines.incremental_statement_load(store, listing, grid)
    assert status.where("status = 'loaded'").count() == 0
    assert counts == {t: store.read(t).count() for t in counts}


def test_file_left_out_of_a_rebuild_loads_again(spark, sf_tiny, scratch_dir):
    store = StatementStore(spark, os.path.join(scratch_dir, "s"), sf_tiny)
    listing, grid = (read_table(spark, sf_tiny, t) for t in ("landing_files", "sheet_rows"))
    path = pipelines.incremental_statement_load(store, listing, grid).where("status = 'loaded'").first().source_path
    pipelines.replace_statement_tables(store, listing.where(F.col("source_path") != path), grid)
    status = pipelines.incremental_statement_load(store, listing, grid).where("status = 'loaded'").collect()
    assert [r.source_path for r in status] == [path]


def test_rejected_and_unknown_single_files_write_nothing(spark, sf_tiny, scratch_dir):
    store = StatementStore(spark, os.path.join(scratch_dir, "s"), sf_tiny)
    listing, grid = landing(spark, sf_tiny)
    path = listing.where("file_name like 'Gold%'").first().source_path
    status = pipelines.load_single_statement(store, listing, grid.where("false"), path).collect()
    assert [(r.status, r.reason) for r in status] == [("rejected", "undecodable")]
    with pytest.raises(ValueError):
        pipelines.load_single_statement(store, listing, grid, "/no/such/file")
    assert store.commits() == []


def test_merge_then_incremental_load_takes_nothing_again(spark, sf_small, scratch_dir):
    store = StatementStore(spark, os.path.join(scratch_dir, "s"), sf_small)
    listing, grid = landing(spark, sf_small)
    pipelines.merge_statement_loads(store, listing, grid)
    logged = store.read_log("load_status").agg(F.sum("txn_rows")).first()[0]
    assert logged == store.read("statement_txns", with_load_id=True).where("load_id <> ''").count()
    assert pipelines.incremental_statement_load(store, listing, grid).where("status = 'loaded'").count() == 0


def test_only_later_loads_look_for_sheets_to_leave_out(spark, scratch_dir, monkeypatch):
    listing, grid = spark.createDataFrame([], LANDING_FILES), spark.createDataFrame([], SHEET_ROWS)
    store, plans = StatementStore(spark, scratch_dir), []
    plan_load = pipelines.plan_load

    def planned(files, sheets, layout):
        plans.append(sheets._jdf.queryExecution().analyzed().toString())
        return plan_load(files, sheets, layout)

    monkeypatch.setattr(pipelines, "plan_load", planned)
    for _ in range(2):
        pipelines.incremental_statement_load(store, listing, grid)
    assert ["Join" in plan for plan in plans] == [False, True]
