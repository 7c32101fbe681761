"""Hand-built raw rows with nulls, repeated ids, odd locations and applicant texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.operators import aggregates as agg
from hirescope.operators import listings as lst
from hirescope.operators.cleaning import clean_jobs, dedup_postings

# Invented postings for the test; rows are named by ingest_seq.
ROWS = [
    (0, "a", "Data Intern", "Acme", "Lyon, Rhone, France", None, "2024-03-05 10:00:00", ["Internship"], "20 applicants", "u0"),
    (1, "a", "Later Copy", "Acme", "Nice, France", "Remote", "2024-03-06 10:00:00", ["Full-time"], "5 applicants", "u1"),
    (2, "b", "International Buyer", "Acme", "Europe", "Remote", "2024-03-05 10:00:00", ["Remote", "Full-time"], "100 applicants", "u2"),
    (3, "c", "PRAKTIKANT Büro", "Zeta", "Remote, France", None, "not a date", [], "over 100 applicants", ""),
    (4, "d", "Werkstudent (Remote)", "Zeta", "Graz,Austria", "Hybrid", "2024-03-07 08:30:00", None, "6 applicants", None),
    (5, "e", None, None, "", None, None, ["€900/month"], None, "u5"),
    (6, None, "Analyst", "beta", None, "On-site", "2024-03-05 10:00:00", ["On-site"], "50 applicants", "u6"),
    (7, None, "Second Null Key", "beta", "Oslo, Norway", None, "2024-03-08 09:00:00", ["On-site"], None, "u7"),
]
SCHEMA = (
    "ingest_seq bigint, job_id string, job_title string, company string, location string, work_type string, "
    "posted_at string, job_insights array<string>, applicant_count string, job_url string"
)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def jobs(raw):
    return clean_jobs(raw).cache()


def by_seq(df, col):
    return {r["ingest_seq"]: r[col] for r in df.collect()}


def test_dedup_keeps_first_arrival_and_one_null_id(raw):
    kept = sorted(r["ingest_seq"] for r in dedup_postings(raw).collect())
    assert kept == [0, 2, 3, 4, 5, 6]


def test_dedup_is_idempotent(raw):
    once = dedup_postings(raw)
    assert sorted(once.collect()) == sorted(dedup_postings(once).collect())


def test_city_and_country_split(jobs):
    city, country = by_seq(jobs, "city"), by_seq(jobs, "country")
    assert (city[0], country[0]) == ("Lyon", "France")
    assert (city[2], country[2]) == ("Europe", "Europe")
    assert (city[3], country[3]) == ("Remote", "France")
    assert (city[4], country[4]) == ("Graz,Austria", "Graz,Austria")
    assert city[5] is None and country[5] is None and city[6] is None and country[6] is None


def test_trailing_separator_gives_empty_country(spark):
    raw = spark.createDataFrame([(1, "x", "t", "c", "Berlin, ", None, None, None, None, None)], SCHEMA)
    row = clean_jobs(raw).first()
    assert (row["city"], row["country"]) == ("Berlin", "")


def test_dates_and_employment_type(jobs):
    date, etype = by_seq(jobs, "posted_date"), by_seq(jobs, "employment_type")
    assert date[3] is None and date[5] is None
    assert date[4] == dt.datetime(2024, 3, 7, 8, 30)
    assert etype[3] is None and etype[4] is None and etype[2] == "Remote"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-02", dt.datetime(2026, 1, 2)),
        ("2026-01-02T15:17:26.000Z", dt.datetime(2026, 1, 2, 15, 17, 26)),
        ("2026-01-02T15:17:26+02:00", dt.datetime(2026, 1, 2, 15, 17, 26)),
        ("2026-01-02 15:17:26.5", dt.datetime(2026, 1, 2, 15, 17, 26, 500000)),
        ("02.01.2026", None),
        ("3 days ago", None),
        ("2026-1-2", None),
        ("2026", None),
        ("2026-02-30", None),
        ("", None),
        ("2026-01-02\n", None),
    ],
)
def test_posted_date_formats(spark, text, expected):
    raw = spark.createDataFrame([(1, "x", "t", "c", "l", None, text, None, None, None)], SCHEMA)
    assert clean_jobs(raw).first()["posted_date"] == expected


def test_flags(jobs):
    intern, remote = by_seq(jobs, "is_internship"), by_seq(jobs, "is_remote")
    assert sorted(k for k, v in intern.items() if v) == [0, 2, 3]
    assert sorted(k for k, v in remote.items() if v) == [2, 3]
    assert all(v is not None for v in list(intern.values()) + list(remote.values()))


def test_search_is_ascii_case_insensitive_with_wildcards(jobs):
    def hits(keyword):
        return [r["title"] for r in lst.search_jobs(jobs, keyword).collect()]

    assert hits("BüRO") == ["PRAKTIKANT Büro"]
    assert hits("BÜRO") == []
    assert hits("d_ta") == ["Data Intern"]


def test_posting_trends(jobs):
    rows = {r["date"]: r["posts"] for r in agg.posting_trends(jobs).collect()}
    assert rows == {dt.date(2024, 3, 5): 3, dt.date(2024, 3, 7): 1}


def test_remote_ratio(jobs):
    assert tuple(agg.remote_ratio(jobs).first()) == (2, 4, 6, 33.3)


def test_summary_stats_text_and_parsed(jobs):
    assert tuple(agg.summary_stats(jobs).first()) == (6, 3, 2, 3, 3, 35.2)
    assert agg.summary_stats_parsed(jobs).first()["avg_applicants"] == 55.2


def test_top_companies_city_order(jobs):
    rows = [tuple(r) for r in agg.top_companies(jobs, 10).collect()]
    assert rows == [
        (1, "Zeta", 2, "Remote,Graz,Austria"),
        (2, "Acme", 2, "Lyon,Europe"),
        (3, "beta", 1, None),
        (4, None, 1, None),
    ]


def _titles_to_seq(jobs, df):
    seq = {r["title"]: r["ingest_seq"] for r in jobs.collect()}
    return [seq[r["title"]] for r in df.orderBy("rank").collect()]


def test_top_opportunities_order(jobs):
    assert _titles_to_seq(jobs, lst.top_opportunities(jobs, 20)) == [4, 2, 0, 6, 5, 3]
    parsed = lst.top_opportunities(lst.with_parsed_applicants(jobs), 20)
    assert _titles_to_seq(jobs, parsed) == [4, 0, 6, 2, 5, 3]


def test_low_competition_compares_text(jobs):
    assert _titles_to_seq(jobs, lst.low_competition(jobs, 50, 15)) == [2, 0]
    parsed = lst.low_competition(lst.with_parsed_applicants(jobs), 50, 15)
    assert _titles_to_seq(jobs, parsed) == [4, 0, 6]


def test_country_breakdown_sums_to_total(jobs):
    rows = agg.country_breakdown(jobs).collect()
    assert sum(r["job_count"] for r in rows) == jobs.count()
    assert all(r["internships"] <= r["job_count"] and r["remote_jobs"] <= r["job_count"] for r in rows)


def test_missing_optional_columns(spark):
    raw = spark.createDataFrame(
        [(1, "x", "Sales Intern", "Acme", "Remote, Germany", "2024-01-01", ["On-site"])],
        "ingest_seq bigint, job_id string, job_title string, company string, location string, "
        "posted_at string, job_insights array<string>",
    )
    row = clean_jobs(raw).first()
    assert row["is_remote"] is True and row["applicant_count"] is None and row["url"] is None


def test_numeric_applicants_compare_as_numbers(spark):
    jobs = clean_jobs(spark.createDataFrame(ROWS, SCHEMA)).withColumn(
        "applicant_count", F.regexp_extract("applicant_count", "^([0-9]+)", 1).try_cast("long")
    )
    assert all(r["applicant_count"] <= 50 for r in lst.low_competition(jobs, 50, 15).collect())


def test_pay_labels_become_monthly_ranges(spark):
    from hirescope.operators.insights import parse_pay, pay_label

    # Invented insight lists with the pay label in different places.
    df = spark.createDataFrame(
        [(["On-site", "€900/month - €1,400/month"],), (["€45K/yr - €60K/yr", "Full-time"],),
         (["€18/hr"],), (["CHF 2,500/month"],), (["Internship"],), (None,)],
        "job_insights array<string>",
    )
    got = [tuple(r["p"]) if r["p"]["low_monthly"] is not None else None
           for r in df.select(parse_pay(pay_label("job_insights")).alias("p")).collect()]
    assert got == [("€", 900.0, 1400.0), ("€", 3750.0, 5000.0), ("€", 2880.0, 2880.0),
                   ("CHF", 2500.0, 2500.0), None, None]
