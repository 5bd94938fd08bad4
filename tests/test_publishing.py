"""Profiles and published schemas of a build, and repaired customer references."""

import os

import pytest

from martkit.jobs import builds
from martkit.plans.customers import repair_feedback_customers
from martkit.plans.publishing import publish_relation


def test_profile_counts_match_exact_ones(spark, data_root, store_root):
    found = {(r.table_name, r.column_name): r for r in
             builds.profile_stored_tables(spark, os.path.join(data_root, "odd"), root=store_root).collect()}
    assert len({table for table, _ in found}) == 10
    from martkit.jobs.storage import table_store
    store = table_store(spark, os.path.join(data_root, "odd"), store_root)
    for name in ("stg_feedback", "customer_360"):
        rows = store.read(name).collect()
        for column in rows[0].asDict():
            values = [r[column] for r in rows if r[column] is not None]
            got, exact = found[name, column], len(set(values))
            assert (got.row_count, got.null_count) == (len(rows), len(rows) - len(values))
            assert abs(got.distinct_count - exact) <= max(2, 0.05 * exact)
    assert found["stg_financials", "revenue"].data_type.startswith("decimal(")


def test_relations_are_published_again_in_place(spark, data_root, store_root):
    folder = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        rows = builds.publish_reporting_schemas(spark, folder, "Reports", {"customer_360": " Customers "}, root=store_root).collect()
    assert {r.table_type for r in rows if r.table_name.startswith("stg_")} == {"VIEW"}
    assert {r.table_name: r.table_schema for r in rows}["customer_360"] == "Customers"
    assert len(rows) == 10 and sum(r.table_type == "BASE TABLE" for r in rows) == 5
    counts = {r.table_name: r.row_count for r in rows}
    assert spark.table("customers.customer_360").count() == counts["customer_360"] == counts["stg_accounts"]
    assert "jwt" not in spark.table("reports.stg_sessions").columns


def test_relations_of_others_are_left_alone(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(3).write.parquet(path)
    spark.sql("CREATE SCHEMA IF NOT EXISTS shared")
    spark.catalog.createTable("shared.others_table", path=path, source="parquet")
    spark.sql(f"CREATE VIEW shared.others_view AS SELECT * FROM parquet.`{path}`")
    for as_view, kind in ((False, "table"), (True, "view")):
        with pytest.raises(ValueError, match="not published"):
            publish_relation(spark, "shared", f"others_{kind}", path, as_view)
        assert spark.table(f"shared.others_{kind}").count() == 3
        for _ in range(2):
            assert publish_relation(spark, "shared", f"own_{kind}", path, as_view).first().row_count == 3
        with pytest.raises(ValueError, match="not published"):
            publish_relation(spark, "shared", f"own_{kind}", path, not as_view)


def test_short_ids_must_name_one_account(spark):
    # Made-up ids: two accounts share their first 15 characters.
    accounts = spark.createDataFrame([("A" * 15 + "xyz",), ("B" * 15 + "one",), ("B" * 15 + "two",), ("A" * 15 + "xyz",), (None,)],
                                     "account_id string")
    refs = ["A" * 15 + "xyz", " " + "A" * 15 + "xyz ", "A" * 15 + " ", "B" * 15, "a" * 15, None, "\t" + "A" * 15]
    feedback = spark.createDataFrame(list(enumerate(refs)), "feedback_row_id long, customer_id string")
    found = {r.feedback_row_id: (r.match, r.account_id) for r in repair_feedback_customers(accounts, feedback).collect()}
    right = "A" * 15 + "xyz"
    assert found == {0: ("exact", right), 1: ("trimmed", right), 2: ("short", right),
                     **{i: ("none", None) for i in (3, 4, 5, 6)}}
