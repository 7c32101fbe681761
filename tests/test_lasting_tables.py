"""Tables that outlive a run: whole at every moment, readable later, laid out for lookups."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirescope.operators import aggregates as agg
from hirescope.operators import listings as lst
from hirescope.operators.cleaning import clean_jobs
from hirescope.plans import jobs as plans
from hirescope.schema import RAW_SCHEMA
from hirescope.sources import sinks, versions
from hirescope.sources.tables import raw_postings
from tests.test_io import fresh_dir


def test_a_load_that_fails_leaves_the_old_table(spark, monkeypatch):
    place = f"{fresh_dir()}/table"
    assert not versions.has_table(spark, place)
    with pytest.raises(FileNotFoundError):
        versions.stored_table(spark, place)
    versions.replace_table(spark.range(10), place)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        versions.replace_table(broken, place)
    assert versions.stored_table(spark, place).count() == 10

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the rows are written, their marker is not
        m.setattr(versions, "_versions", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.replace_table(spark.range(3), place)
    assert versions.stored_table(spark, place).count() == 10
    assert versions.replace_table(versions.stored_table(spark, place).limit(3), place).count() == 3
    assert versions.stored_table(spark.newSession(), place).count() == 3


def test_old_versions_go_but_those_of_others_stay(spark):
    place = f"{fresh_dir()}/table"
    before = versions.replace_table(spark.range(1), place)
    for n in range(2, 6):
        frame = versions.replace_table(spark.range(n), place)
        assert before.count() == n - 1 and frame.count() == n
        before = frame
    assert len(glob.glob(f"{place}/rows-*")) == 2 and versions.superseded(spark, place) == []
    versions._own.clear()  # as in another process
    versions.replace_table(spark.range(9), place)
    assert len(glob.glob(f"{place}/rows-*")) == 3 and len(versions.superseded(spark, place)) == 1


def test_the_jobs_table_serves_later_sessions(spark, data_root):
    folder, place = os.path.join(data_root, "odd"), f"{fresh_dir()}/jobs"
    jobs = clean_jobs(raw_postings(spark, folder))
    plans.lasting_jobs_table(spark, folder, place)
    plans.lasting_jobs_table(spark, folder, place)
    later = spark.newSession()
    stored = versions.stored_table(later, place)
    want = jobs.withColumn("applicant_count", F.regexp_extract("applicant_count", "[0-9]+", 0).try_cast("long"))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, want.collect()))
    assert agg.summary_stats(stored).collect() == agg.summary_stats_parsed(jobs).collect()
    parsed = lst.with_parsed_applicants(jobs)
    assert lst.low_competition(stored, 50, 15).collect() == lst.low_competition(parsed, 50, 15).collect()
    assert plans.query_jobs(later, place, "SELECT max(applicant_count) + 1 FROM jobs").first()[0] > 1
    plans.report_jobs(later, place, f"{place}-report", dt.datetime(2026, 6, 1))
    assert "| **Total Positions** | " in "".join(r[0] + "\n" for r in spark.read.text(f"{place}-report").collect())

    plans.load_jobs(spark.createDataFrame([], RAW_SCHEMA), place)
    assert versions.stored_table(later, place).count() == 0


def test_a_query_leaves_the_callers_view(spark):
    jobs = spark.range(3).withColumnRenamed("id", "job_id")
    spark.range(7).createOrReplaceTempView("jobs")
    assert sinks.run_sql(spark, jobs, "SELECT job_id FROM jobs WHERE job_id > :low", {"low": 0}).count() == 2
    assert spark.table("jobs").count() == 7
    spark.catalog.dropTempView("jobs")
    assert sinks.run_sql(spark, jobs, "SELECT sum(job_id) FROM jobs").first()[0] == 3
    assert spark.catalog.listTables(pattern="jobs") == []


def test_lookups_skip_most_files(spark, data_root):
    jobs = clean_jobs(raw_postings(spark, os.path.join(data_root, "sf0.01"))).persist()
    path = fresh_dir()
    assert sinks.write_clustered_jobs(jobs, path, 32).count() == jobs.count()
    files = []
    for file in glob.glob(f"{path}/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        stats = {c.path_in_schema: c.statistics for g in range(groups.num_row_groups) for c in (groups.row_group(g).column(i) for i in range(groups.num_columns))}
        files.append(stats)
    may_hold = lambda column, low, high: [not (s[column].has_min_max and (s[column].max < low or s[column].min > high)) for s in files]
    companies = [r["company"] for r in jobs.where("company IS NOT NULL").groupBy("company").count().orderBy(F.desc("count")).limit(40).collect()]
    read = [sum(may_hold("company", c, c)) / len(files) for c in companies]
    assert max(read) <= 0.6 and sum(read) / len(read) <= 0.4
    week = may_hold("posted_date", dt.datetime(2026, 4, 6), dt.datetime(2026, 4, 12))
    assert sum(a and b for a, b in zip(may_hold("country", "Poland", "Poland"), week)) <= 0.4 * len(files)


@pytest.mark.parametrize(
    "text, number",
    [("25 applicants", 25), ("2.5 applicants", 2.5), (".5", 0.5), ("1e3", 1000), ("1,200", 1), ("over 100 applicants", 0), ("-3", -3), ("\t+7.", 7), ("2e", 2), ("", 0), (".", 0)],
)
def test_leading_numbers_of_applicant_texts(spark, text, number):
    from hirescope.functions.columns import leading_number

    assert spark.createDataFrame([(text,)], "t string").select(leading_number("t")).first()[0] == number
