"""Readers for the scraped-posting tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A named Parquet table (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))


def raw_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_postings")


def raw_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_batches")


def scrape_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "scrape_runs")


def search_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "search_phrases")


def posting_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "posting_reviews")


def place_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "place_names")
