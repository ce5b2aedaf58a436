"""Streaming jobs end where their batch counterparts are, and resume without loss or repeats."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from relkit.plans import supply
from relkit.plans.loading import check_shipments
from relkit.streaming import grants as GS
from relkit.streaming import shipments as S
from relkit.streaming.runner import append_batch, read_batches
from tests.helpers import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables not present")
    return path


@pytest.fixture(scope="module")
def accepted(spark, base):
    return check_shipments(spark, base).passing.select(*S.OUT_COLS)


def test_ingest_equals_batch_check(spark, base, accepted):
    assert bag(S.stream_shipment_ingest(spark, base).collect()) == bag(accepted.collect())


def test_one_pass_also_writes_the_quarantine(spark, base, tmp_path):
    shipments, quarantine = S.ingest_shipments(spark, base, str(tmp_path))
    refused = check_shipments(spark, base).failing.select(*S.OUT_COLS, "reason")
    assert bag(quarantine.collect()) == bag(refused.collect()) and quarantine.count() > 0
    assert os.listdir(tmp_path / "_checkpoints") == ["checked"]


def test_replayed_and_stopped_batches_count_once(spark, tmp_path):
    rows = spark.range(3)
    append_batch(rows, 0, str(tmp_path))
    append_batch(rows, 0, str(tmp_path))
    append_batch(rows.where("id = 2"), 1, str(tmp_path))
    # an attempt that ended before it was listed
    rows.withColumn("_attempt", F.lit("a0")).write.mode("append").partitionBy("_attempt").parquet(f"{tmp_path}/rows")
    assert sorted(r.id for r in read_batches(spark, str(tmp_path), rows.schema).collect()) == [0, 1, 2, 2]


def test_totals_and_daily(spark, base, accepted):
    totals = accepted.groupBy("jno").agg(F.count(F.lit(1)), F.sum("qty"))
    assert bag(S.stream_project_quantity_totals(spark, base).collect()) == bag(totals.collect())
    daily = accepted.groupBy(F.to_date("recorded_at"), "jno").agg(F.count(F.lit(1)), F.sum("qty"))
    assert bag(S.stream_daily_shipped_quantity(spark, base).collect()) == bag(daily.collect())


def test_match_counts(spark, base):
    got = S.stream_project_match_counts(spark, base)
    assert bag(got.select("jno", "matched").collect()) == bag(supply.project_match_counts(spark, base).collect())
    covering = {r.jno for r in supply.projects_using_all_supplier_parts(spark, base).collect()}
    assert {r.jno for r in got.where("covers_all").collect()} == covering


def _split_feed(spark, base, folder, parts):
    """Copy the dimension tables and cut the shipment and grant feeds into ``parts`` files each,
    written out of order so that late rows arrive after later ones."""
    for t in ("table_s", "table_p", "table_j", "role_grants"):
        shutil.copy(f"{base}/{t}.parquet", f"{folder}/{t}.parquet")
    for t, order in (("table_spj", "load_seq"), ("grant_log", "stmt_seq")):
        df = spark.read.parquet(f"{base}/{t}.parquet")
        pieces = df.randomSplit([1.0] * parts, seed=3)
        os.makedirs(f"{folder}/{t}.parquet")
        yield t, [(i, p.orderBy(F.desc(order))) for i, p in enumerate(pieces)]


def test_streams_over_an_empty_feed(spark, tmp_path):
    from tests.helpers import write_tables

    base = write_tables(spark, str(tmp_path / "t"), {
        "table_s": [(1, "S1", "a", 1, "c")], "table_p": [(1, "P1", "a", "red", 1)], "table_j": [(1, "J1", "a", "c")],
    })
    os.makedirs(f"{base}/table_spj.parquet")
    os.makedirs(f"{base}/grant_log.parquet")
    assert S.stream_shipment_ingest(spark, base).count() == 0
    assert S.stream_project_quantity_totals(spark, base).count() == 0
    assert S.stream_daily_shipped_quantity(spark, base).count() == 0
    assert S.stream_project_match_counts(spark, base).count() == 0
    assert GS.stream_current_grants(spark, base).count() == 0
