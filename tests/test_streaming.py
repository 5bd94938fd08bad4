"""Streaming jobs over files that land in several arrivals, out of order and with a
restart in between, end where the batch jobs end."""

import datetime as dt
import os

import pyarrow.parquet as pq

from martkit.jobs import core, reports
from martkit.plans import current as CUR
from martkit.sources.reader import read_source
from martkit.streaming import streams as ST
from martkit.streaming.bursts import join_runs
from martkit.jobs import streams as JS
from tests.support import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def land(data_root, landing, name, parts, order):
    """Split one test table into ``parts`` files and land those listed in ``order``."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    n = table.num_rows
    size = -(-n // parts)
    for i in order:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_streams_with_restart_match_batch(spark, data_root, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = str(tmp_path / "state")
    for name in ("sessions", "issues", "feedback"):
        land(data_root, landing, name, 4, [3, 1])
    JS.stream_stage_sessions(spark, landing, root)
    JS.stream_user_session_summary(spark, landing, root)
    JS.stream_issue_current_state(spark, landing, root=root)
    JS.stream_product_feedback_counts(spark, landing, root)
    JS.stream_hourly_signins(spark, landing, root=root)
    # The rest lands later; the queries restart from their checkpoints.
    for name in ("sessions", "issues", "feedback"):
        land(data_root, landing, name, 4, [2, 0])
    sf = os.path.join(data_root, "sf0.01")
    assert rows(JS.stream_stage_sessions(spark, landing, root)) == rows(core.staged_sessions(spark, sf))
    assert rows(JS.stream_user_session_summary(spark, landing, root)) == rows(core.user_session_summary(spark, sf))
    assert rows(JS.stream_issue_current_state(spark, landing, root=root)) == rows(reports.issues_current(spark, sf))
    counts = {r.product_id: r for r in JS.stream_product_feedback_counts(spark, landing, root).collect()}
    staged_first = CUR.latest_version(
        read_source(spark, sf, "feedback").where("_loader_deleted is not true")
        .selectExpr("_row", "product_id", "rating", "-unix_micros(_loader_synced) as e"), ["_row"], ["e"])
    expected = {r.product_id: r.n for r in staged_first.groupBy("product_id").count().withColumnRenamed("count", "n").collect()}
    assert {p: r.reviews for p, r in counts.items()} == expected
    hourly = JS.stream_hourly_signins(spark, landing, root=root, min_sessions=1)
    ids = read_source(spark, sf, "sessions").where("_id is not null").select("_id").distinct().count()
    assert hourly.agg({"sessions": "sum"}).first()[0] == ids


def test_stream_files_per_batch(spark, data_root, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    land(data_root, landing, "sessions", 5, [4, 0, 2, 1, 3])
    out = ST.stage_sessions_stream(spark, landing, str(tmp_path / "state"), files_per_batch=1)
    assert rows(spark.read.parquet(out)) == rows(core.staged_sessions(spark, os.path.join(data_root, "sf0.01")))


def test_product_counts_move_when_an_earlier_version_arrives_late(spark, tmp_path):
    import datetime as dt
    from martkit.sources.schemas import FEEDBACK
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = str(tmp_path / "state")

    def land(name, rows):
        import pyarrow as pa
        table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in FEEDBACK.fields} for r in rows],
                                     schema=pa.schema([("_row", pa.int64()), ("feedback_id", pa.string()),
                                                       ("customer_id", pa.string()), ("product_id", pa.string()),
                                                       ("rating", pa.int32()), ("comment", pa.string()),
                                                       ("feedback_date", pa.date32()),
                                                       ("_loader_synced", pa.timestamp("us", tz="UTC")),
                                                       ("_loader_deleted", pa.bool_())]))
        pq.write_table(table, os.path.join(landing, f"feedback-{name}.parquet"))

    t = dt.datetime(2024, 1, 10)
    land("1", [dict(_row=1, product_id="A", rating=5, _loader_synced=t),
               dict(_row=2, product_id="A", rating=2, _loader_synced=t)])
    first = {r.product_id: r.reviews for r in JS.stream_product_feedback_counts(spark, landing, root).collect()}
    assert first == {"A": 2}
    # Row 1 was synced earlier under product B; it lands later and takes over the count.
    land("2", [dict(_row=1, product_id="B", rating=4, _loader_synced=t - dt.timedelta(days=3)),
               dict(_row=3, product_id=None, rating=None, _loader_synced=t),
               dict(_row=2, product_id="C", rating=1, _loader_synced=t + dt.timedelta(days=1))])
    out = {r.product_id: (r.reviews, r.rated, r.rating_sum, r.positive)
           for r in JS.stream_product_feedback_counts(spark, landing, root).collect()}
    assert out == {"A": (1, 1, 2, 0), "B": (1, 1, 4, 1), None: (1, 0, 0, 0)}


def test_bursts_don_t_depend_on_the_order_of_arrival(spark, data_root, tmp_path):
    """Parts landed in any order, with restarts and some rows twice, end with the same runs as one arrival."""
    found = []
    for k, arrivals in enumerate(([[0, 1, 2, 3]], [[3, 1], [2, 0]])):
        landing = str(tmp_path / f"landing{k}")
        os.makedirs(landing)
        for order in arrivals:
            land(data_root, landing, "sessions", 4, order)
            bursts = JS.stream_session_bursts(spark, landing, root=str(tmp_path / f"state{k}"))
        found.append(rows(bursts))
    assert found[0] == found[1] and found[0]


def test_late_sign_in_joins_two_runs(spark):
    t = dt.datetime(2024, 1, 1, 23, 40)
    runs = [("u", t + dt.timedelta(minutes=a), t + dt.timedelta(minutes=b), n) for a, b, n in
            [(0, 10, 3), (35, 35, 1), (65, 70, 2), (99, 99, 1)]] + [(None, t, t, 1)]
    joined = join_runs(spark.createDataFrame(runs, "user_id string, burst_start timestamp, burst_end timestamp, signins long"), 1800)
    assert sorted((str(r.user_id), r.signins) for r in joined.collect()) == [("None", 1), ("u", 3), ("u", 4)]
