"""The reusable operators on small tables built here, including NULL keys and ties."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import joins as J
from martkit.operators import metrics as A
from martkit.operators import versions as V
from martkit.operators import windows as W
from martkit.plans import checks as Q


def test_means_and_shares_with_null_groups(spark):
    df = spark.createDataFrame([("x", 5), ("x", None), (None, 1), (None, 3), ("y", 4)], "g string, v int")
    got = {r.g: (r.pct, r.avg) for r in df.groupBy("g").agg(
        A.share_pct(F.col("v") >= 4).alias("pct"), A.exact_avg("v", 2).alias("avg")).collect()}
    assert got == {"x": (50.0, 5.0), None: (0.0, 2.0), "y": (100.0, 4.0)}


def test_growth_keeps_the_sign_of_its_base(spark):
    df = spark.createDataFrame([(1, "150.00", "100.00"), (2, "-30.00", "150.00"), (3, "5.00", "0.00"), (4, "5.00", None)],
                               "k int, v string, p string")
    growth = W.growth_pct(F.col("v").cast("decimal(18,2)"), F.col("p").cast("decimal(18,2)"))
    assert {r.k: r.g for r in df.select("k", growth.alias("g")).collect()} == {1: 50.0, 2: -120.0, 3: None, 4: None}


def test_ratio_of_sums_is_null_on_zero_revenue(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00")), (Decimal("-1.00"), Decimal("0.00"))],
                               "p decimal(18,2), r decimal(18,2)")
    assert df.agg(A.ratio_of_sums("p", "r")).first()[0] is None


def test_anti_join_not_in(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "v string")
    other = spark.createDataFrame([("A",)], "w string")
    assert [r.v for r in J.anti_join_not_in(df, "v", other, "w").collect()] == ["B"]
    with_null = other.unionByName(spark.createDataFrame([(None,)], "w string"))
    assert J.anti_join_not_in(df, "v", with_null, "w").count() == 0


def test_global_lag_breaks_date_ties_by_the_second_key(spark):
    rows = [(dt.date(2024, 1, 1), "b", 2), (dt.date(2024, 1, 1), "a", 1), (None, "a", 7),
            (dt.date(2024, 1, 2), None, 3), (dt.date(2024, 1, 2), "c", 4)]
    df = spark.createDataFrame(rows, "d date, t string, v bigint").repartition(3)
    out = W.global_lag_and_running(df, "d", "t", ["v"], ["v"])
    got = {(r.d, r.t): (r.prev_v, r.cumulative_v) for r in out.collect()}
    assert got == {(dt.date(2024, 1, 1), "a"): (None, 3), (dt.date(2024, 1, 1), "b"): (1, 3),
                   (dt.date(2024, 1, 2), "c"): (2, 10), (dt.date(2024, 1, 2), None): (4, 10),
                   (None, "a"): (3, 17)}


def test_latest_version_and_copies(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new"), ("k", 2, "new"), ("j", 1, None), ("j", 1, "x")],
                               "id string, t int, v string")
    latest = {r.id: r.v for r in V.latest_version(df, ["id"], ["t"]).collect()}
    assert latest == {"k": "new", "j": "x"}
    counts = V.copy_counts(df).first()
    assert (counts.rows_in, counts.rows_out) == (5, 4)
    dups = {r.key_value: (r.row_count, r.distinct_versions) for r in V.duplicate_keys(df, F.col("id")).collect()}
    assert dups == {"k": (3, 2), "j": (2, 2)}


def test_check_operators(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", None), (None, 2)], "k string, n bigint")
    assert [(r.n, r.occurrences) for r in Q.check_unique(df, "n").collect()] == [(1, 2)]
    assert [r.k for r in Q.check_not_null(df, "n", ["k", "n"]).collect()] == ["c"]


def test_schema_validation():
    landed = T.StructType([T.StructField("_id", T.StringType()), T.StructField("user_id", T.LongType())])
    found = {r[1]: r[4] for r in Q.validate_source_schema("sessions", landed)}
    assert found["_id"] == "ok" and found["user_id"] == "castable" and found["jwt"] == "missing"


def test_source_and_sink_entry_points(spark, data_root, tmp_path):
    import os
    from martkit.sources.reader import SourceSchemaError, scan_source
    from martkit.sources.schemas import SESSIONS
    from martkit.sources.tables import TableStore
    sessions = scan_source(spark, os.path.join(data_root, "sf0.001", "sessions.parquet"), SESSIONS)
    assert sessions.columns == [f.name for f in SESSIONS.fields]
    bad = T.StructType(list(SESSIONS.fields) + [T.StructField("not_there", T.StringType())])
    try:
        scan_source(spark, os.path.join(data_root, "sf0.001", "sessions.parquet"), bad)
        raise AssertionError("a missing column must fail")
    except SourceSchemaError:
        pass
    store = TableStore(spark, str(tmp_path / "store"))
    rows = store.write("ids", sessions.select("_id"))
    assert rows == sessions.count() and store.read("ids").count() == rows


def test_merged_table_takes_more_buckets_as_it_grows(spark, tmp_path):
    from martkit.operators.merge import current_buckets, merge_latest, read_state, replace_keys
    path, schema = str(tmp_path / "state"), "id long, seen long, note string"
    expected = {}
    for version, (start, end) in enumerate([(0, 20), (10, 200), (190, 195), (0, 0)]):
        batch = [(i, version, f"{i}-{version}") for i in range(start, end)]
        expected |= {row[0]: row for row in batch}
        merge_latest(spark, path, spark.createDataFrame(batch, schema), ["id"], ["seen"], rows_per_bucket=4)
        state = read_state(spark, path, spark.createDataFrame([], schema).schema)
        assert sorted(map(tuple, state.collect())) == sorted(expected.values())
        if version == 0:
            first = current_buckets(spark, path)[0]["buckets"]
    entries = current_buckets(spark, path)
    assert first == 16 and {e["buckets"] for e in entries} == {64} and sum(e["row_count"] for e in entries) == 200
    # The small batch changed at most five buckets.
    assert len({e["folder"].rsplit("/", 1)[0] for e in entries}) == 2
    # Keys can be replaced by any number of rows, also those that are null.
    changed = spark.createDataFrame([(None,), (3,), (4,)], "id long")
    for rows in ([(None, 1, "a"), (None, 1, "a"), (3, 9, "b")], [(None, 2, "c")]):
        replace_keys(spark, path, changed, spark.createDataFrame(rows, schema), "id", rows_per_bucket=4)
        kept = [row for key, row in expected.items() if key not in (3, 4)]
        got = read_state(spark, path, spark.createDataFrame([], schema).schema).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, kept + rows))


def test_versions_that_differ_in_where_a_null_stands_are_distinct(spark):
    from martkit.operators.versions import duplicate_keys
    rows = spark.createDataFrame([(1, None, "x"), (1, "x", None), (1, "x", None), (2, "x", "x")], "id int, a string, b string")
    assert [tuple(r) for r in duplicate_keys(rows, F.col("id")).collect()] == [(1, 3, 2)]
