"""Insights beyond the standing counts: pay, company spellings, how long postings stay.

Scraped postings carry pay, when they show it at all, as one insight label
such as "€900/month - €1,400/month", "€45K/yr - €60K/yr", "€18/hr" or
"CHF 2,500/month". The label is parsed with one pattern into a currency and
a low and high amount, each turned into a monthly figure, and summarised per
country, currency and internship flag with mergeable quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.columns import elapsed_micros, extract_country, flag_internship, parse_applicants
from hirescope.operators.cleaning import first_arrival
from hirescope.schema import conform_raw

# A pay label: currency, amount, optional K, unit; optionally " - " and a second amount.
_AMOUNT = r"([0-9][0-9,]*(?:\.[0-9]+)?)(K?)/(hr|month|yr)"
PAY_PATTERN = rf"^(€|CHF |\$|£){_AMOUNT}(?: - (?:€|CHF |\$|£){_AMOUNT})?$"

# Hours in a working month, for turning an hourly rate into a monthly figure.
HOURS_PER_MONTH = 160.0


def pay_label(insights: str | Column) -> Column:
    """The first insight label that reads as pay, or null."""
    col = F.col(insights) if isinstance(insights, str) else insights
    return F.get(F.filter(col, lambda x: x.rlike(PAY_PATTERN)), 0)


def _monthly(label: Column, amount_group: int) -> Column:
    digits = F.regexp_replace(F.regexp_extract(label, PAY_PATTERN, amount_group), ",", "")
    value = F.when(digits != "", digits.try_cast("double"))
    thousands = F.when(F.regexp_extract(label, PAY_PATTERN, amount_group + 1) == "K", 1000.0).otherwise(1.0)
    unit = F.regexp_extract(label, PAY_PATTERN, amount_group + 2)
    per_month = (
        F.when(unit == "month", 1.0).when(unit == "yr", 1.0 / 12.0).when(unit == "hr", HOURS_PER_MONTH)
    )
    return value * thousands * per_month


def parse_pay(label: str | Column) -> Column:
    """A struct of currency, low_monthly and high_monthly from a pay label (high = low if single)."""
    col = F.col(label) if isinstance(label, str) else label
    low = _monthly(col, 2)
    high = F.coalesce(_monthly(col, 5), low)
    return F.struct(
        F.trim(F.regexp_extract(col, PAY_PATTERN, 1)).alias("currency"),
        low.alias("low_monthly"),
        high.alias("high_monthly"),
    )


def salary_ranges(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median monthly pay range of first-arrival postings that show pay.

    ``country, currency, is_internship, postings, p50_low_monthly,
    p50_high_monthly``; country and the internship flag are derived as the
    cleaning defines them. Amounts stay in their own currency.
    """
    firsts = first_arrival(conform_raw(raw), "job_id", ["ingest_seq"])
    paid = firsts.select(
        extract_country("location").alias("country"),
        flag_internship("job_title").alias("is_internship"),
        parse_pay(pay_label("job_insights")).alias("pay"),
    ).filter(F.col("pay.low_monthly").isNotNull())
    return paid.groupBy("country", F.col("pay.currency").alias("currency"), "is_internship").agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("pay.low_monthly", 0.5, accuracy).alias("p50_low_monthly"),
        F.percentile_approx("pay.high_monthly", 0.5, accuracy).alias("p50_high_monthly"),
    )


def company_variants(jobs: DataFrame) -> DataFrame:
    """Spellings of one company name: ``company_group, company, job_count``.

    Names belong together when they differ only by case or trailing spaces.
    Groups with a single spelling are left out. The spellings are counted
    first, so a company with very many postings is one row when grouped.
    """
    counts = jobs.filter(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("job_count"))
    grouped = counts.withColumn("company_group", F.rtrim(F.lower("company")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("company_group"))
    return grouped.withColumn("spellings", spellings).filter("spellings > 1").select("company_group", "company", "job_count")


def time_to_fill(raw: DataFrame) -> DataFrame:
    """How long each company's postings stay visible: ``company, postings, resighted, avg_days, median_days``.

    A posting is visible from its first to its last sighting, 0 days when seen
    once; the median covers only those seen in two or more runs. The company
    is that of the posting's first arrival.
    """
    postings = raw.filter(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min_by("company", "ingest_seq").alias("company"),
        (F.min("run_id") != F.max("run_id")).alias("again"),
        (elapsed_micros(F.min("scraped_at"), F.max("scraped_at")) / 86_400_000_000).alias("days"),
    )
    return postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if("again").alias("resighted"),
        F.avg("days").alias("avg_days"),
        F.percentile(F.when(F.col("again"), F.col("days")), F.lit(0.5)).alias("median_days"),
    )


def applicant_growth(raw: DataFrame) -> DataFrame:
    """How fast applicants gather: ``job_id, first_applicants, last_applicants, days, per_day``.

    Compares the first and the last sighting that show a number of applicants;
    postings without two such times are left out.
    """
    counted = raw.select("job_id", "scraped_at", "ingest_seq", parse_applicants("applicant_count").alias("applicants"))
    order, seen = F.struct("scraped_at", "ingest_seq"), F.struct("applicants", "scraped_at")
    ends = (
        counted.filter(F.col("job_id").isNotNull() & F.col("applicants").isNotNull())
        .groupBy("job_id")
        .agg(F.min_by(seen, order).alias("first"), F.max_by(seen, order).alias("last"))
        .filter(F.col("first.scraped_at") < F.col("last.scraped_at"))
    )
    days = elapsed_micros(F.col("first.scraped_at"), F.col("last.scraped_at")) / 86_400_000_000
    return ends.select(
        "job_id",
        F.col("first.applicants").alias("first_applicants"),
        F.col("last.applicants").alias("last_applicants"),
        days.alias("days"),
        ((F.col("last.applicants") - F.col("first.applicants")) / days).alias("per_day"),
    )


WORKPLACES = ["On-site", "Hybrid", "Remote"]
CONTRACTS = ["Full-time", "Part-time", "Contract", "Temporary", "Internship", "Working student"]


def posting_attributes(raw: DataFrame) -> DataFrame:
    """Each posting's insight labels by kind: ``job_id, workplace, contract_type, company_size, skills``.

    The first label of a kind counts, whatever its case. Skills come from every
    "Skills: a, b, +3 more" label, each once, without the "+N more".
    """
    trimmed = F.transform(F.filter("job_insights", lambda x: x.isNotNull()), lambda x: F.trim(x))
    labels = F.coalesce(trimmed, F.array().cast("array<string>"))

    def one_of(names: list[str]) -> Column:
        known = F.array(*[F.lit(n) for n in names])
        fits = F.transform("labels", lambda x: F.get(F.filter(known, lambda n: F.lower(n) == F.lower(x)), 0))
        return F.get(F.filter(fits, lambda n: n.isNotNull()), 0)

    size = F.get(F.filter("labels", lambda x: F.lower(x).endswith(" employees")), 0)
    lists = F.filter("labels", lambda x: F.lower(x).startswith("skills:"))
    items = F.flatten(F.transform(lists, lambda x: F.transform(F.split(F.substr(x, F.lit(8)), ","), lambda y: F.trim(y))))
    named = F.filter(items, lambda x: (x != "") & ~x.rlike(r"(?i)^\+[0-9]+ more$"))
    lowered = F.transform("named", F.lower)
    firsts = first_arrival(conform_raw(raw), "job_id", ["ingest_seq"]).select("job_id", labels.alias("labels"))
    return firsts.withColumn("named", named).select(
        "job_id",
        one_of(WORKPLACES).alias("workplace"),
        one_of(CONTRACTS).alias("contract_type"),
        F.regexp_replace(size, "(?i) employees$", "").alias("company_size"),
        F.filter("named", lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1).alias("skills"),
    )
