"""Incremental folds from file streams equal the batch reductions, across arrival orders,
batch splits and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.operators.cdc import latest_extra_info, latest_items, latest_purchases
from tidemark.operators.gmv import gmv_series
from tidemark.plans import logs
from tidemark.schemas import LOG_SCHEMAS
from tidemark.sources.tables import tables_at
from tidemark.streaming import cdc_fold, gmv_stream
from tidemark.streaming.state import LatestState


def _split(spark, table, folder, pieces, seed):
    """Write ``table`` as ``pieces`` files whose order scrambles the log's time order."""
    os.makedirs(folder, exist_ok=True)
    parts = table.withColumn("_piece", (F.abs(F.xxhash64(*table.columns, F.lit(seed))) % pieces).cast("int"))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{(i * 7 + seed) % pieces:03d}")
        parts.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fold_survives_restart_and_any_order(spark, sf001, tmp_path):
    purchase = tables_at(spark, sf001).purchase()
    staging = str(tmp_path / "staging")
    _split(spark, purchase, staging, 6, 3)
    # Make-up arrival: the same log delivered twice, the copy landing after a restart.
    arrived = tmp_path / "in" / "purchase"
    arrived.mkdir(parents=True)
    names = sorted(os.listdir(staging))
    store = str(tmp_path / "store")
    for name in names[:3]:
        os.rename(os.path.join(staging, name), arrived / name)
    cdc_fold.start_fold(spark, str(tmp_path / "in"), "purchase", store, max_files_per_trigger=1).awaitTermination()
    for name in names[3:]:
        os.rename(os.path.join(staging, name), arrived / name)
    cdc_fold.start_fold(spark, str(tmp_path / "in"), "purchase", store, max_files_per_trigger=2).awaitTermination()
    purchase.coalesce(1).write.parquet(str(arrived / "replay"))
    cdc_fold.start_fold(spark, str(tmp_path / "in"), "purchase", store).awaitTermination()
    got = cdc_fold.latest_state(spark, store, "purchase")
    assert _same(got, latest_purchases(purchase))


def test_registered_fold_reads_the_table(spark, sf001):
    got = cdc_fold.cdc_incremental(spark, sf001)
    assert _same(got, latest_purchases(tables_at(spark, sf001).purchase()))


def test_gmv_stream_equals_batch_series(spark, sf001, tmp_path):
    t = tables_at(spark, sf001)
    src = tmp_path / "logs"
    for name, df in [("purchase", t.purchase()), ("product_item", t.product_item()), ("purchase_extra_info", t.extra_info())]:
        _split(spark, df, str(src / name), 3, 5)
    store = str(tmp_path / "gmv")
    gmv_stream.start_gmv_stream(spark, str(src), store, max_files_per_trigger=2, compact_every=2).awaitTermination()
    got = gmv_stream.current_series(spark, store)
    assert _same(got, gmv_series(t.purchase(), t.product_item(), t.extra_info()))
    assert set(LOG_SCHEMAS) == {"purchase", "product_item", "purchase_extra_info"}


def test_stored_state_survives_compaction_and_retries(spark, sf0001, tmp_path):
    purchase = tables_at(spark, sf0001).purchase()
    state = LatestState(spark, str(tmp_path / "state"), "purchase", compact_every=2)
    for i, path in enumerate(_split(spark, purchase, str(tmp_path / "src"), 4, 11)):
        for _ in range(2):
            state.add(spark.read.parquet(path), i)
    assert _same(state.latest(), latest_purchases(purchase))


def test_no_state_before_the_first_file(spark, tmp_path):
    (tmp_path / "in" / "purchase").mkdir(parents=True)
    assert cdc_fold.cdc_incremental(spark, str(tmp_path / "in"), store_root=str(tmp_path / "store")).count() == 0


def test_items_and_subsidiaries_fold_alike(spark, odd):
    t = tables_at(spark, odd)
    for name, whole in (("product_item", latest_items(t.product_item())), ("purchase_extra_info", latest_extra_info(t.extra_info()))):
        assert _same(cdc_fold.cdc_incremental(spark, odd, name), whole)


def test_gmv_stream_resumes_after_a_stop(spark, sf001, tmp_path):
    t = tables_at(spark, sf001)
    staging = tmp_path / "staging"
    for name, df in [("purchase", t.purchase()), ("product_item", t.product_item()), ("purchase_extra_info", t.extra_info())]:
        _split(spark, df, str(staging / name), 2, 9)
    src = tmp_path / "src"
    store = str(tmp_path / "gmv")
    for name in ("purchase", "product_item", "purchase_extra_info"):
        (src / name).mkdir(parents=True)
        first = sorted(os.listdir(staging / name))[0]
        os.rename(staging / name / first, src / name / first)
    gmv_stream.start_gmv_stream(spark, str(src), store).awaitTermination()
    partial = gmv_stream.current_series(spark, store).count()
    for name in ("purchase", "product_item", "purchase_extra_info"):
        for rest in sorted(os.listdir(staging / name)):
            os.rename(staging / name / rest, src / name / rest)
    gmv_stream.start_gmv_stream(spark, str(src), store).awaitTermination()
    assert partial > 0
    assert _same(gmv_stream.current_series(spark, store), gmv_series(t.purchase(), t.product_item(), t.extra_info()))


def test_streams_read_tables_stored_as_folders_of_files(spark, sf0001, tmp_path):
    for name in ("purchase", "product_item", "purchase_extra_info"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folded = cdc_fold.cdc_incremental(spark, str(tmp_path))
    assert folded.count() > 0
    assert folded.exceptAll(logs.cdc_latest(spark, sf0001)).count() == 0
    assert logs.cdc_latest(spark, sf0001).exceptAll(folded).count() == 0
    series = gmv_stream.gmv_streaming(spark, str(tmp_path))
    columns = series.columns
    assert series.exceptAll(logs.gmv_accumulated(spark, sf0001).select(*columns)).count() == 0
    assert series.count() == logs.gmv_accumulated(spark, sf0001).count()
