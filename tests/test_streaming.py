"""Streaming jobs over a small landing folder, with restarts, against batch results."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from tierhouse.schemas import RAW_SCHEMAS
from tierhouse.streaming import daily_revenue_stream, ingest_sales_stream, weekly_revenue_watermarked

# Made-up order lines for the test: (file, order date, amount); one row with a bad date.
FILES = {
    1: [("20240301", "10.00"), ("20240201", "5.00"), ("20240201", "5.00")],
    2: [("20240131", "1.00"), ("20240130", "2.00"), ("20240305", "3.00"), ("2024-03-05", "4.00")],
    3: [("20240203", "7.50"), ("20240204", None), ("20230101", "9.00")],
}


def _land(spark, landing, file_ids):
    for i in file_ids:
        rows = [("SO%d%d" % (i, n), "PK-1", "11000", d, d, d, amt, "1", "1.00", i) for n, (d, amt) in enumerate(FILES[i])]
        out = os.path.join(landing, f"file_id={i}")
        spark.createDataFrame(rows, RAW_SCHEMAS["sales_details_raw"]).drop("file_id").coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))


def test_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [1])
    assert ingest_sales_stream(spark, landing, target, ckpt).count() == 3
    _land(spark, landing, [2, 3])
    rows = ingest_sales_stream(spark, landing, target, ckpt)
    assert rows.count() == 10
    assert rows.groupBy("file_id").count().orderBy("file_id").collect()[1]["count"] == 4


def test_daily_revenue_updates_late_days(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [1, 2])
    daily_revenue_stream(spark, landing, target, ckpt)
    _land(spark, landing, [3])
    out = {r.order_date: (r.lines, r.revenue) for r in daily_revenue_stream(spark, landing, target, ckpt).collect()}
    assert out[date(2024, 2, 1)][0] == 2
    assert out[None][0] == 1
    assert sum(v[0] for v in out.values()) == 10


def _brute_force_weeks(lateness):
    mark, kept, dropped = None, {}, {}
    for i in sorted(FILES):
        batch = [(date(int(d[:4]), int(d[4:6]), int(d[6:])), a) for d, a in FILES[i] if d.isdigit() and len(d) == 8]
        for d, a in batch:
            week = d - timedelta(days=d.weekday())
            if mark is not None and d < mark - timedelta(days=lateness):
                dropped[week] = dropped.get(week, 0) + 1
            else:
                kept.setdefault(week, [0, 0.0])
                kept[week][0] += 1
                kept[week][1] += float(a) if a is not None else 1.00  # the unit price stands in
        batch_max = max(d for d, _ in batch)
        mark = batch_max if mark is None else max(mark, batch_max)
    weeks = set(kept) | set(dropped)
    return {w: (kept.get(w, [0, 0.0])[0], round(kept.get(w, [0, 0.0])[1], 2), dropped.get(w, 0)) for w in weeks}


def test_weekly_watermark_matches_brute_force_and_restart(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [1])
    weekly_revenue_watermarked(spark, landing, target, ckpt, lateness_days=30)
    _land(spark, landing, [2, 3])
    out = weekly_revenue_watermarked(spark, landing, target, ckpt, lateness_days=30)
    got = {r.week_start: (r.kept_lines, float(r.kept_revenue), r.dropped_lines) for r in out.collect()}
    assert got == _brute_force_weeks(30)
    assert sum(v[2] for v in got.values()) == 3


def _batches(folder):
    return len([name for name in os.listdir(folder) if name.isdigit()])


def test_small_files_share_a_batch_of_ingestion(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [1, 2, 3])
    assert ingest_sales_stream(spark, landing, target, ckpt).count() == 10
    assert _batches(f"{ckpt}/commits") == 1


def test_small_files_share_a_batch_of_daily_revenue(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [1, 2, 3])
    assert sum(r.lines for r in daily_revenue_stream(spark, landing, target, ckpt).collect()) == 10
    assert _batches(f"{ckpt}/commits") == 1


def test_weekly_watermark_moves_between_files_of_one_batch(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("land", "table", "ckpt"))
    _land(spark, landing, [3, 1, 2])
    out = weekly_revenue_watermarked(spark, landing, target, ckpt, lateness_days=30)
    assert {r.week_start: (r.kept_lines, float(r.kept_revenue), r.dropped_lines) for r in out.collect()} == _brute_force_weeks(30)
    assert _batches(f"{ckpt}/commits") == 1
