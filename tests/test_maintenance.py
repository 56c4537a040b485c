"""Partition writes, schema evolution, compaction, Z-order layout and retention."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, zorder_value
from tidemark.operators.gmv import build_snapshot
from tidemark.plans import maintenance
from tidemark.plans.jobs import open_store
from tidemark.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidemark.sources.tables import tables_at


def _same_rows(a, b):
    return a.select(*HISTORY_COLUMNS).exceptAll(b.select(*HISTORY_COLUMNS)).count() == 0 and b.select(
        *HISTORY_COLUMNS
    ).exceptAll(a.select(*HISTORY_COLUMNS)).count() == 0


def test_snapshot_write_replaces_only_its_partition(spark, sf001, tmp_path):
    t = tables_at(spark, sf001)
    d, ts = dt.date(2023, 12, 31), dt.datetime(2024, 1, 1, 6)
    root = str(tmp_path / "w")
    first = maintenance.snapshot_write(spark, sf001, d, ts, store_root=root)
    expected = t.history().where(F.col("snapshot_date") != date_lit(d)).unionByName(
        build_snapshot(t.purchase(), t.product_item(), t.extra_info(), d, ts)
    )
    assert _same_rows(first, expected)
    again = maintenance.snapshot_write(spark, sf001, d, ts, store_root=root)
    assert _same_rows(again, expected)


def test_empty_snapshot_clears_only_its_partition(spark, sf001, tmp_path):
    t = tables_at(spark, sf001)
    root = str(tmp_path / "e")
    maintenance.snapshot_write(spark, sf001, store_root=root)
    store = open_store(spark, "x", root)
    d = dt.date(2023, 6, 30)
    store.write_snapshot(spark.createDataFrame([], HISTORY_SCHEMA), d)
    after = store.read_snapshots()
    assert after.where(F.col("snapshot_date") == date_lit(d)).count() == 0
    others = t.history().where((F.col("snapshot_date") != date_lit(d)) & (F.col("snapshot_date") != date_lit(dt.date(2023, 12, 31))))
    assert others.exceptAll(after).count() == 0


def test_schema_evolution_reads_old_and_new_rows(spark, sf001, tmp_path):
    t = tables_at(spark, sf001)
    both = maintenance.schema_evolution_read(spark, sf001, store_root=str(tmp_path / "s"))
    n_hist = t.history().count()
    assert both.where(F.col("job_version").isNull()).count() == n_hist
    new = both.where(F.col("job_version") == "v2").drop("job_version")
    snap = build_snapshot(t.purchase(), t.product_item(), t.extra_info(), dt.date(2024, 6, 30), dt.datetime(2024, 7, 1, 6))
    assert _same_rows(new, snap)
    assert _same_rows(both.where(F.col("job_version").isNull()).drop("job_version"), t.history())


def test_compaction_keeps_rows_and_bounds_files(spark, sf001, tmp_path):
    m = 40
    root = str(tmp_path / "c")
    out = maintenance.compact_partitions(spark, sf001, rows_per_file=m, store_root=root)
    assert _same_rows(out, tables_at(spark, sf001).history())
    loc = open_store(spark, "x", root).current_location()
    files = maintenance.file_ranges(loc, spark, "reference_date").collect()
    assert max(f.rows for f in files) <= m
    per_partition = tables_at(spark, sf001).history().groupBy("snapshot_date").count().collect()
    assert len(files) == sum(math.ceil(r["count"] / m) for r in per_partition)


def test_zorder_keeps_rows_and_narrows_files(spark, sf001, tmp_path):
    root = str(tmp_path / "z")
    out = maintenance.cluster_zorder(spark, sf001, store_root=root)
    hist = tables_at(spark, sf001).history()
    assert _same_rows(out, hist)
    loc = open_store(spark, "x", root).current_location()
    files = maintenance.file_ranges(loc, spark, F.datediff("reference_date", F.lit("2021-01-01"))).collect()
    spans = [f.hi - f.lo for f in files if f.lo is not None]
    full = hist.agg(F.max(F.datediff("reference_date", F.lit("2021-01-01"))) - F.min(F.datediff("reference_date", F.lit("2021-01-01")))).first()[0]
    assert sum(spans) / len(spans) < full / 2


def test_retention_keeps_open_and_late_closed_versions(spark, sf001, tmp_path):
    h = dt.date(2023, 6, 30)
    out = maintenance.snapshot_retention(spark, sf001, h, store_root=str(tmp_path / "r"))
    hist = tables_at(spark, sf001).history()
    assert _same_rows(out, maintenance.retained(hist, h))
    assert _same_rows(maintenance.retained(out, h), out)


def test_history_table_ddl_creates_partitioned_table(spark, sf001, tmp_path):
    from tidemark.plans import jobs

    root = str(tmp_path / "ddl")
    table = jobs.history_table_ddl(spark, sf001, table="gmv_history_ddl_test", store_root=root)
    assert _same_rows(table, tables_at(spark, sf001).history())
    again = jobs.history_table_ddl(spark, sf001, table="gmv_history_ddl_test", store_root=root)
    assert again.count() == table.count()
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE gmv_history_ddl_test").collect()}
    assert "partition" in (described.get("snapshot_date") or "")
    assert "# Partition Information" in described


def test_register_points_catalog_table_at_current_history(spark, sf001, tmp_path):
    store = open_store(spark, "x", str(tmp_path / "reg"))
    hist = tables_at(spark, sf001).history()
    store.import_history(hist)
    store.register("gmv_history_registered")
    assert spark.table("gmv_history_registered").count() == hist.count()
    store.replace_history(maintenance.retained(store.read_history(), dt.date(2023, 6, 30)))
    store.register("gmv_history_registered")
    assert spark.table("gmv_history_registered").count() == maintenance.retained(hist, dt.date(2023, 6, 30)).count()


def test_dense_ranks_match_a_single_window(spark, sf001, tmp_path):
    from pyspark.sql import Window

    from tidemark.operators.rank import dense_ranks

    hist = tables_at(spark, sf001).history()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        for c in ["reference_date", "subsidiary", "sk_gmv"]:
            got = dense_ranks(hist, c, str(tmp_path / c))
            want = hist.select(F.col(c).alias("value")).distinct().select(
                "value", (F.row_number().over(Window.orderBy(F.col("value").asc_nulls_first())) - 1).alias("rank")
            )
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_compaction_of_scattered_files_is_exact(spark, sf001, tmp_path):
    m = 25
    store = open_store(spark, "x", str(tmp_path / "scatter"))
    hist = tables_at(spark, sf001).history()
    store.replace_history(hist, layout=lambda rows: rows.repartition(7))
    assert len(maintenance.file_ranges(store.current_location(), spark, "reference_date").collect()) > 30
    store.replace_history(store.read_history(), max_records_per_file=m, layout=maintenance.in_file_groups(m))
    files = maintenance.file_ranges(store.current_location(), spark, "reference_date").collect()
    per_partition = hist.groupBy("snapshot_date").count().collect()
    assert max(f.rows for f in files) <= m
    assert len(files) == sum(math.ceil(r["count"] / m) for r in per_partition)
    assert _same_rows(store.read_history(), hist)


def test_zorder_value_keeps_every_bit_of_wide_columns(spark):
    bits, rng = 17, random.Random(5)
    rows = [tuple(rng.getrandbits(bits) for _ in range(4)) for _ in range(60)]
    rows += [(r[0], r[1], r[2] ^ 1, r[3]) for r in rows] + [(r[0], r[1], r[2], r[3] ^ 1) for r in rows]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")

    def whole(row):
        return int("".join(str(v >> b & 1) for b in reversed(range(bits)) for v in row), 2)

    ordered = df.orderBy(zorder_value([F.col(c) for c in df.columns], bits)).collect()
    assert [whole(r) for r in ordered] == sorted(whole(r) for r in rows)
    assert df.select(zorder_value([F.col(c) for c in df.columns], bits).alias("z")).distinct().count() == len(set(rows))
