"""Schemas of the raw feed, the landed JSON files and the cleaned jobs table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One scraped record; ingest_seq is the arrival order, run_id the scrape run.
RAW_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("run_id", LongType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("job_id", StringType()),
        StructField("job_title", StringType()),
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("work_type", StringType()),
        StructField("posted_at", StringType()),
        StructField("job_insights", ArrayType(StringType())),
        StructField("applicant_count", StringType()),
        StructField("job_url", StringType()),
    ]
)

# The posting keys a scraper delivers, as they appear in landed JSON objects.
POSTING_FIELDS = StructType(
    [f for f in RAW_SCHEMA.fields if f.name not in ("ingest_seq", "run_id", "scraped_at")]
)

# A landed file body: a JSON array of posting objects.
JSON_BODY_SCHEMA = ArrayType(POSTING_FIELDS)

# Columns of the cleaned jobs table, in stored order.
CLEAN_COLUMNS = [
    "job_id",
    "title",
    "company",
    "city",
    "country",
    "posted_date",
    "employment_type",
    "is_internship",
    "is_remote",
    "applicant_count",
    "url",
    "ingest_seq",
]

# Columns shown in report listings.
LISTING_COLUMNS = [
    "title",
    "company",
    "city",
    "country",
    "posted_date",
    "is_internship",
    "is_remote",
    "applicant_count",
    "url",
]


def conform_raw(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Select the raw posting columns with their declared types.

    A column the input lacks becomes a typed null, so feeds that omit an
    optional key (``work_type``, ``applicant_count``) still clean. Extra
    columns are dropped. Numbers delivered for text fields are cast to text.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
