"""Stored builds and incremental loaders: restarts, replays and refreshes end where one
uninterrupted run ends."""

import contextlib
import datetime as dt
import io
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.functions.marks import marks_of
from martkit.jobs import builds as JB
from martkit.operators.merge import merge_latest, read_state
from martkit.plans import builds as B
from martkit.plans import current as CUR
from martkit.plans import differences as D
from martkit.plans import erasure as ER
from martkit.plans import incremental as INC
from martkit.plans import marts as M
from martkit.plans import staging as STG
from martkit.sources import schemas as SC
from martkit.sources.reader import read_source
from martkit.sources.tables import TableStore
from tests.support import normalise, source_frame


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_full_build_twice_gives_identical_tables(spark, data_root, store_root):
    sf = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.row_count for r in JB.build_all_models(spark, sf, root=store_root).collect()}
    assert len(first) == 10 and first["customer_360"] == first["stg_accounts"]
    store = TableStore(spark, f"{store_root}/tables")
    before = {name: rows(store.read(name)) for name in first}
    JB.build_all_models(spark, sf, root=store_root)
    after = {name: rows(store.read(name)) for name in first}
    assert before == after


def test_resume_finishes_a_stopped_build_with_its_clock(spark, data_root, store_root):
    sf = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, f"{store_root}/tables")
    sources = {n: read_source(spark, sf, n) for n in SC.SYNCED_SOURCES}
    # A full build that stops after its first table, as a source is missing.
    with pytest.raises(KeyError):
        B.run_build(store, {"accounts": sources["accounts"]}, B.STAGED + B.MARTS, "2024-01-15 00:00:00", build_id="stopped")
    # Neither another job's newer tables nor a build of some tables may get mixed up with it.
    store.write("stg_accounts", STG.stg_accounts(sources["accounts"], "2024-02-01 00:00:00"))
    JB.build_engineering_selected(spark, sf, "2024-01-10 00:00:00", root=store_root)
    out = {r.table_name: r.row_count for r in JB.resume_build(spark, sf, root=store_root).collect()}
    assert len(out) == 10
    assert set(store.completed("stopped")) == set(B.STAGED + B.MARTS)
    rebuilt = M.customer_360(STG.stg_accounts(sources["accounts"], "2024-01-15 00:00:00"),
                               stg_feedback=STG.stg_feedback(sources["feedback"]),
                               stg_sessions=STG.stg_sessions(sources["sessions"]))
    assert rows(store.read("customer_360")) == rows(rebuilt)


T0 = dt.datetime(2024, 1, 1)


def fb(row, synced_days, rating=5, deleted=None, comment="ok"):
    return dict(_row=row, rating=rating, comment=comment, product_id="P", customer_id="C",
                _loader_synced=T0 + dt.timedelta(days=synced_days), _loader_deleted=deleted)


def test_feedback_increments_survive_replay_and_restart(spark, tmp_path):
    all_rows = [fb(1, 1), fb(2, 2), fb(1, 40, rating=1), fb(3, 41), fb(3, 41),
                fb(2, 100, deleted=True), fb(4, 101, comment=None), fb(5, 200, rating=None)]
    full = source_frame(spark, SC.FEEDBACK, all_rows)
    expected = rows(INC.feedback_incremental_load(spark, full, str(tmp_path / "once")))
    root = str(tmp_path / "stepwise")
    INC.feedback_incremental_load(spark, full, root, max_batches=1)   # stops after one batch
    INC.feedback_incremental_load(spark, full, root, max_batches=1)
    # Replaying an already applied batch changes nothing.
    state = INC.feedback_state_path(root)
    merge_latest(spark, state, full.where(F.col("_loader_synced") < T0 + dt.timedelta(days=30)), ["_row"],
                 ["_loader_synced"])
    final = INC.feedback_incremental_load(spark, full, root)
    assert rows(final) == expected
    got = {r.feedback_row_id: r for r in final.collect()}
    assert set(got) == {1, 3, 4, 5} and got[1].rating == 1


def test_rows_that_land_late_are_loaded(spark, tmp_path):
    early = [dict(_row=1, rating=5, _loader_synced=T0 + dt.timedelta(days=9))]
    late = [dict(_row=2, rating=4, _loader_synced=T0 + dt.timedelta(days=9)),  # the same sync time
            dict(_row=3, rating=3, _loader_synced=T0)]  # an older one
    root = str(tmp_path)
    INC.feedback_incremental_load(spark, source_frame(spark, SC.FEEDBACK, early), root)
    full = source_frame(spark, SC.FEEDBACK, early + late)
    assert {r.feedback_row_id for r in INC.feedback_incremental_load(spark, full, root).collect()} == {1, 2, 3}


def test_account_versions_may_land_in_any_order(spark, tmp_path):
    newer = [dict(id="a", name="new", _loader_synced=T0 + dt.timedelta(days=9))]
    older = [dict(id="a", name="old", _loader_synced=T0), dict(id="b", name="other", _loader_synced=T0)]
    root = str(tmp_path)
    CUR.stored_accounts_history(spark, source_frame(spark, SC.ACCOUNTS, newer), root)
    full = source_frame(spark, SC.ACCOUNTS, newer + older)
    assert CUR.stored_accounts_history(spark, full, root).count() == 3
    assert CUR.stored_accounts_history(spark, full, root).count() == 3


def test_deduplicated_copies_hold_no_token(spark, tmp_path):
    secret = "made-up-token"  # invented for the test
    rows_ = [dict(_id="a", jwt=secret, _loader_synced=T0)] * 2 + [dict(_id="a", jwt=secret + "2", _loader_synced=T0)]
    store = TableStore(spark, str(tmp_path))
    report = CUR.write_deduplicated(store, {"sessions": source_frame(spark, SC.SESSIONS, rows_)}).first()
    assert (report.rows_in, report.rows_out) == (3, 2) and "jwt" not in store.read("sessions_deduplicated").columns


def test_sessions_upsert_never_stores_the_token(spark, tmp_path):
    secret = "made-up-token-" + "x" * 30  # invented for the test
    ss = source_frame(spark, SC.SESSIONS, [
        dict(_id="a", user_id="u", jwt=secret, _loader_synced=T0),
        dict(_id="a", user_id="u", jwt=secret, _loader_synced=T0 + dt.timedelta(days=100), _loader_deleted=True),
        dict(_id="b", user_id="v", jwt=secret, _loader_synced=T0 + dt.timedelta(days=1)),
    ])
    out = INC.sessions_upsert(spark, ss, str(tmp_path))
    assert [(r.session_id, r.jwt_masked) for r in out.collect()] == [("b", "[REDACTED]")]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "incremental/sessions/state/data"))
    assert "jwt" not in stored.columns and stored.count() > 0


def test_customer_360_refresh_equals_a_rebuild(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    acc, fbk, ses = (read_source(spark, sf, n) for n in ("accounts", "feedback", "sessions"))
    cut = F.col("_loader_synced") <= F.lit(dt.datetime(2023, 9, 1))
    root = str(tmp_path)
    INC.customer_360_refresh(spark, acc.where(cut), fbk.where(cut), ses.where(cut), root)
    refreshed = INC.customer_360_refresh(spark, acc, fbk, ses, root)
    rebuilt = M.customer_360(STG.stg_accounts(acc), stg_feedback=STG.stg_feedback(fbk),
                             stg_sessions=STG.stg_sessions(ses))
    assert rows(refreshed) == rows(rebuilt.select(*INC.REFRESH_COLUMNS))
    stored = read_state(spark, f"{root}/incremental/customer_360/state", rebuilt.schema)
    assert stored.columns == rebuilt.columns and rows(stored) == rows(rebuilt)


def test_forgotten_customers_are_in_no_table(spark, data_root, store_root):
    sf = os.path.join(data_root, "odd")
    accounts = read_source(spark, sf, "accounts")
    gone = ER.deleted_customers(accounts)
    ids = {r.account_id for r in gone.collect()}
    live = {r.account_id for r in CUR.accounts_current(accounts).collect()}
    assert ids and ids == {r.id for r in accounts.where("id is not null").collect()} - live
    report = {r.table_name: (r.rows_before, r.rows_after) for r in JB.forget_customers(spark, sf, root=store_root).collect()}
    assert set(report) == set(B.STAGED + B.MARTS)
    store = TableStore(spark, f"{store_root}/tables")
    build_id = store.builds().where(F.array_contains("tables", "stg_accounts")).first().build_id
    tables = {name: store.read(name, build_id) for name in report}
    assert {name: t.count() for name, t in tables.items()} == {name: after for name, (_, after) in report.items()}
    for t in tables.values():
        for column in {"account_id", "parent_account_id", "customer_id", "user_id"} & set(t.columns):
            assert not ids & {r[0] for r in t.select(column).distinct().collect()}
    users = [r.user_id for r in STG.stg_sessions(read_source(spark, sf, "sessions")).collect()]
    assert report["stg_sessions"] == (len(users), sum(u not in ids for u in users))
    rebuilt = M.customer_360(tables["stg_accounts"], stg_feedback=tables["stg_feedback"], stg_sessions=tables["stg_sessions"])
    assert rows(tables["customer_360"]) == rows(rebuilt)
    again = ER.forget_customers(store, build_id, accounts, gone).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again)


def test_padded_and_shortened_ids_are_forgotten(spark):
    ids = ["AAAAAAAAAAAAAAA001", "BBBBBBBBBBBBBBB001", "aaaaaaaaaaaaaaa001"]
    known = spark.createDataFrame([(i,) for i in ids], "account_id string")
    staged = {
        "stg_accounts": spark.createDataFrame([(ids[1], ids[0]), (ids[2], ids[1]), (None, None)], "account_id string, parent_account_id string"),
        "stg_feedback": spark.createDataFrame(enumerate([ids[0], f" {ids[0]} ", ids[0][:15], ids[1], ids[2], None, "", "never"]),
                                              "feedback_row_id long, customer_id string"),
        "stg_sessions": spark.createDataFrame([(ids[0],), (ids[1],), (None,)], "user_id string"),
    }
    kept = ER.without_customers(staged, known, spark.createDataFrame([(ids[0],), ("never",), (None,)], "account_id string"))
    assert rows(kept["stg_accounts"]) == normalise([(ids[1], None), (ids[2], ids[1]), (None, None)])
    assert {r.feedback_row_id for r in kept["stg_feedback"].collect()} == {3, 4, 5, 6}
    assert rows(kept["stg_sessions"]) == normalise([(ids[1],), (None,)])


def test_partitioned_write_replaces_only_present_months(spark, tmp_path):
    one = source_frame(spark, SC.FEEDBACK, [dict(_row=1, feedback_date=dt.date(2023, 1, 5), _loader_synced=T0),
                                            dict(_row=2, feedback_date=dt.date(2023, 2, 5), _loader_synced=T0),
                                            dict(_row=3, feedback_date=None, _loader_synced=T0)])
    two = source_frame(spark, SC.FEEDBACK, [dict(_row=4, feedback_date=dt.date(2023, 2, 9), _loader_synced=T0),
                                            dict(_row=5, feedback_date=dt.date(2023, 2, 9), _loader_synced=T0)])
    empty_sessions = source_frame(spark, SC.SESSIONS, [])
    root = str(tmp_path)
    INC.partitioned_staging(spark, STG.stg_feedback(one), STG.stg_sessions(empty_sessions), root)
    out = INC.partitioned_staging(spark, STG.stg_feedback(two), STG.stg_sessions(empty_sessions), root)
    got = {(r.table_name, r.month): r.row_count for r in out.collect()}
    assert got == {("stg_feedback", "2023-01"): 1, ("stg_feedback", "2023-02"): 2, ("stg_feedback", None): 1}


@pytest.fixture()
def large_tables(spark):
    """Spark joins small tables as if they were too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_secret_leak_scan_finds_embedded_tokens(spark):
    token = "eyJmadeup." + "k" * 25 + ".sig0123456789abcdef"  # invented for the test
    secrets = spark.createDataFrame([(token,), ("short",), (None,)], "secret string")
    t = spark.createDataFrame([("clean text that is long enough to scan",),
                               (f"prefix {token} suffix",), (token,), (token[:-1],)], "c string")
    leaks = {(r.table_name, r.column_name): r.leaks for r in B.secret_leaks({"t": t}, secrets).collect()}
    assert leaks == {("t", "c"): 2}


def test_secret_leak_scan_shuffles_only_texts_with_a_secret(spark, large_tables):
    """Texts and secrets of random hex digits, made up for the test."""
    texts = spark.range(500).select(F.concat(*[F.sha2(F.concat("id", F.lit(f"t{k}")), 256) for k in range(20)]).alias("c"))
    secrets = spark.range(500).select(F.concat(*[F.sha2(F.concat("id", F.lit(f"s{k}")), 256) for k in range(3)]).alias("secret"))
    leaky = secrets.limit(1).select(F.concat(F.lit("found: "), "secret").alias("c"))
    leaks = B.secret_leaks({"t": texts.union(leaky)}, secrets)
    assert [tuple(r) for r in leaks.collect()] == [("t", "c", 1)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        leaks.explain("formatted")
    sizes = re.findall(r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan.getvalue())
    unit = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}
    assert sizes and sum(float(n) * unit[u] for n, u in sizes) < 4 * 500 * 20 * 64


def test_marks_of_a_text_hold_those_of_every_passage():
    text = "an übermäßig long line, cut at every place: 0123456789 " * 2
    texts = [text, None, "", text[3:30], "short", text]
    whole, *_, again = marks = marks_of(pa.array(texts), 20).to_pylist()
    assert marks[1:3] == [[], []] and marks[4] == [] and whole == again
    for start in range(len(text) - 20):
        passage = marks_of(pa.array([text[start:start + 20]]), 20).to_pylist()[0]
        assert passage and set(passage) <= set(whole)


def test_differences_pair_off_repeated_rows(spark):
    schema = "a int, b string, c double"
    before = spark.createDataFrame([(1, "x", 0.1), (1, "x", 0.1), (1, "x", 0.1), (2, None, None), (3, "y", 1.0)], schema)
    after = spark.createDataFrame([(1, "x", 0.1 + 1e-9), (1, "x", 0.1), (2, None, None), (3, "Y", 1.0), (4, "z", -0.0)], schema)
    sizes, changed = D.changed_rows(before, after)
    assert tuple(sizes.first()) == (5, 5)
    assert sorted((r.a, r.b, r._build, r._copies) for r in changed.collect()) == [
        (1, "x", "before", 1), (3, "Y", "after", 1), (3, "y", "before", 1), (4, "z", "after", 1)]
    assert D.changed_rows(before, before)[1].isEmpty()


def test_differences_of_two_builds_add_up(spark, data_root, store_root):
    found = {r.table_name: r for r in JB.build_differences(spark, os.path.join(data_root, "odd"), "2023-10-01 00:00:00").collect()}
    assert len(found) == 10
    for r in found.values():
        assert r.rows_before - r.only_before == r.rows_after - r.only_after
    assert found["stg_sessions"].only_before == 0 < found["stg_sessions"].only_after
