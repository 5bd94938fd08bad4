"""Edge cases of the reports and of the settings they rest on, on small rows built here."""

import datetime as dt
from types import SimpleNamespace

import pytest

from martkit.config import shared_root
from martkit.jobs import core
from martkit.plans import reports as R
from martkit.sources import schemas as SC
from tests.support import source_frame

T0 = dt.datetime(2024, 1, 1)


def session(**settings):
    settings = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)))


def test_a_cluster_never_stores_tables_on_a_local_disk():
    disk = "file:/opt/work/spark-warehouse"
    assert shared_root(session(spark_master="local[8]", spark_sql_warehouse_dir=disk)) == disk
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session(spark_master="yarn", spark_sql_warehouse_dir=disk))
    assert shared_root(session(spark_master="yarn", spark_sql_warehouse_dir="hdfs://data/wh")) == "hdfs://data/wh"
    assert shared_root(session(spark_master="yarn", spark_checkpoint_dir="/mnt/shared/")) == "/mnt/shared"


def test_backlog_before_the_first_ticket_is_empty(spark):
    issues = spark.createDataFrame([(T0, None)], "created_at timestamp, resolved_at timestamp")
    assert R.issue_backlog_daily(issues, "2023-12-01 00:00:00").collect() == []
    assert [r.open_at_end for r in R.issue_backlog_daily(issues, "2024-01-03 00:00:00").collect()] == [1, 1]


def test_padded_short_customer_reference_looks_fixable(spark):
    accounts = spark.createDataFrame([("001ABCDEFGHIJKLAAA",)], "account_id string")
    feedback = spark.createDataFrame([(" 001ABCDEFGHIJKL ",), ("other",)], "customer_id string")
    sessions = spark.createDataFrame([], "user_id string")
    found = R.unmatched_customer_refs(accounts, feedback, sessions).collect()
    assert {r.customer_ref: r.looks_fixable for r in found} == {" 001ABCDEFGHIJKL ": True, "other": False}


def test_customer_id_with_a_final_line_break_is_malformed(spark):
    rows = [dict(_row=i, customer_id=c, _loader_synced=T0) for i, c in enumerate(["A" * 18, "A" * 18 + "\n"])]
    assert R.feedback_quality_report(source_frame(spark, SC.FEEDBACK, rows)).first().malformed_customer == 1


def test_source_that_has_not_landed_is_reported(spark, tmp_path):
    source_frame(spark, SC.FEEDBACK, []).write.parquet(str(tmp_path / "feedback.parquet"))
    found = core.validate_source_schemas(spark, str(tmp_path)).toPandas()
    assert (found[found.source_name != "feedback"].status == "missing").all()
    assert (found[found.source_name == "feedback"].status == "ok").all()
