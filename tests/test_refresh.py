"""The weekly refresh replaces its outputs and handles an empty batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from hirescope.operators.cleaning import clean_jobs
from hirescope.operators.numbering import number_rows
from hirescope.plans.jobs import refresh_batch
from hirescope.schema import RAW_SCHEMA
from hirescope.sources.sinks import read_raw_json_lines
from hirescope.sources.tables import raw_postings
from hirescope.sources.versions import stored_table


def report_text(out: str) -> str:
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/report/part-*")))


def test_refresh_replaces_and_reports(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "sf0.001"))
    out = tempfile.mkdtemp(prefix="hirescope-refresh-")
    when = dt.datetime(2026, 6, 1, 8, 0)
    first = refresh_batch(raw, out, when).count()
    again = refresh_batch(raw, out, when)
    assert again.count() == first == clean_jobs(raw).count()
    assert again.exceptAll(clean_jobs(raw)).count() == 0
    text = report_text(out)
    assert text.startswith("# ") and "As of 01 June 2026, 08:00." in text
    assert "| **Total Positions** | " in text and "## Internships" in text
    assert stored_table(spark, f"{out}/console/remote_ratio").count() == 1

    empty = refresh_batch(spark.createDataFrame([], RAW_SCHEMA), out, when)
    assert empty.count() == 0
    assert "*No jobs found matching criteria*" in report_text(out)
    assert spark.read.schema(RAW_SCHEMA).json(f"{out}/raw_backup").count() == 0


def test_new_batch_leaves_only_its_rows(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "sf0.001"))
    runs = [r["run_id"] for r in raw.select("run_id").distinct().orderBy("run_id").collect()]
    out = tempfile.mkdtemp(prefix="hirescope-refresh-")
    refresh_batch(raw.filter(raw.run_id == runs[0]), out)
    second = refresh_batch(raw.filter(raw.run_id == runs[1]), out)
    assert second.exceptAll(clean_jobs(raw.filter(raw.run_id == runs[1]))).count() == 0
    assert clean_jobs(raw.filter(raw.run_id == runs[1])).exceptAll(second).count() == 0


def test_refresh_keeps_its_backup_compressed_and_whole(spark, data_root):
    raw = raw_postings(spark, os.path.join(data_root, "odd"))
    out = tempfile.mkdtemp(prefix="hirescope-refresh-")
    refresh_batch(raw, out)
    back = read_raw_json_lines(spark, f"{out}/raw_backup")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert glob.glob(f"{out}/raw_backup/part-*.json.gz") and not glob.glob(f"{out}/raw_backup/part-*.json")


def test_row_numbers_store_only_what_is_kept(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "place int, line string")
    numbered = number_rows(rows, ["place"], "n", keep=["line"])
    assert sorted(map(tuple, numbered.collect())) == [("a", 1), ("b", 2), ("c", 3)]
