"""Writers for the jobs table, the raw backup and the CSV export.

Every writer replaces its target; none appends. Tables that later reads rely on are
kept by :mod:`hirescope.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.cleaning import with_jobs
from hirescope.schema import CLEAN_COLUMNS, RAW_SCHEMA
from hirescope.sources.layout import curve_key

# Microsecond timestamps without zone in JSON Lines backups.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV text conventions of the export: fields quoted only when they hold a
# comma, quote or line break, inner quotes doubled, white space kept, null
# and empty text both written as nothing. The comment marker is set to NUL
# so that a field starting with "#" is not quoted.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "comment": "\u0000",
}

CSV_COLUMNS = [c for c in CLEAN_COLUMNS if c != "ingest_seq"]


def backup_raw_json(raw: DataFrame, path: str, compression: str = "none") -> None:
    """Write the untouched raw batch as JSON Lines, one object per row, nulls explicit.

    ``compression`` may name one that Spark reads back, such as gzip.
    """
    (
        raw.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .json(path)
    )


def read_raw_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw postings from JSON Lines, with the explicit raw schema (no inference)."""
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def csv_fields(jobs: DataFrame) -> DataFrame:
    """The export's text fields: booleans as True/False, timestamps to the second."""
    def text(c: str):
        col = F.col(c)
        kind = dict(jobs.dtypes)[c]
        if kind == "boolean":
            return F.when(col, F.lit("True")).when(~col, F.lit("False")).alias(c)
        if kind.startswith("timestamp"):
            return F.substring(col.cast("string"), 1, 19).alias(c)
        return col.cast("string").alias(c)

    return jobs.select(*[text(c) for c in CSV_COLUMNS], "ingest_seq")


def export_clean_csv(jobs: DataFrame, path: str) -> DataFrame:
    """Write the cleaned postings as CSV with a header line in each file.

    Returns ``ingest_seq, line``: each posting's data line, rendered by the
    same CSV generator that wrote the files.
    """
    fields = csv_fields(jobs)
    fields.select(*CSV_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path)
    return fields.select("ingest_seq", F.to_csv(F.struct(*CSV_COLUMNS), CSV_OPTIONS).alias("line"))


def write_clustered_jobs(jobs: DataFrame, path: str, files: int | None = None, company_ndv: int = 1_000_000) -> DataFrame:
    """Store the jobs table laid out for lookups by country and date, and by company.

    Rows follow a curve through country, company and date (see
    :mod:`hirescope.sources.layout`), so a filter on any of them skips most files by
    their smallest and largest values; a bloom filter on company lets the others skip
    row groups. There is deliberately no folder per country: country is free text, and
    an empty value would read back as null from a partition folder. ``files`` fixes the
    number of files; by default adaptive execution sizes them from the data.
    """
    keys = ["curve", "company", "country", "posted_date", "ingest_seq"]  # the last ones split crowded places of the curve
    placed = jobs.withColumn("curve", curve_key(jobs, ["country", "company", "posted_date"]))
    ranged = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
    (
        ranged.sortWithinPartitions("company", "country", "posted_date")
        .drop("curve")
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#company", "true")
        .option("parquet.bloom.filter.expected.ndv#company", str(company_ndv))
        .parquet(path)
    )
    return jobs.sparkSession.read.parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as UTF-8 text, lines in order across ordered part files."""
    report.orderBy("section", "line_no").select("line").write.mode("overwrite").text(path)


JOBS_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  job_id STRING, title STRING, company STRING, city STRING, country STRING,
  posted_date TIMESTAMP_NTZ, employment_type STRING, is_internship BOOLEAN, is_remote BOOLEAN,
  applicant_count STRING, url STRING, ingest_seq BIGINT,
  created_at TIMESTAMP DEFAULT current_timestamp()
) USING parquet
"""


def create_jobs_table(spark: SparkSession, name: str = "jobs") -> None:
    """Create the empty catalog table for cleaned postings if it is not there yet.

    ``created_at`` is filled at load time when an insert leaves it out. Loads
    with :mod:`hirescope.sources.versions` replace files instead; this table is for users
    who keep the jobs in the session's catalog.
    """
    spark.sql(JOBS_TABLE_DDL.format(name=name))


def run_sql(spark: SparkSession, jobs: DataFrame, query: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the jobs table, visible to it as the view ``jobs``.

    Values go in as named parameters (``:name``) so quotes in them are safe. A view
    ``jobs`` of the caller's own is back in place afterwards.
    """
    own = spark.table("jobs") if any(t.isTemporary for t in spark.catalog.listTables(pattern="jobs")) else None
    jobs.createOrReplaceTempView("jobs")
    try:
        return spark.sql(query, args or {})
    finally:
        if own is None:
            spark.catalog.dropTempView("jobs")
        else:
            own.createOrReplaceTempView("jobs")


def _csv_cell_sql(expr: str) -> str:
    return (
        f"CASE WHEN ({expr}) IS NULL THEN '' "
        f"WHEN regexp_matches({expr}, '[,\"\\r\\n]') THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' "
        f"ELSE {expr} END"
    )


# Check SQL (DuckDB) for the CSV export lines, over a raw_postings view.
EXPORT_CLEAN_CSV_SQL = with_jobs(
    "SELECT ingest_seq, "
    + " || ',' || ".join(
        _csv_cell_sql(e)
        for e in [
            "job_id", "title", "company", "city", "country",
            "strftime(posted_date, '%Y-%m-%d %H:%M:%S')", "employment_type",
            "CASE WHEN is_internship THEN 'True' ELSE 'False' END",
            "CASE WHEN is_remote THEN 'True' ELSE 'False' END",
            "applicant_count", "url",
        ]
    )
    + " AS line FROM jobs"
)
