"""The market over time: how many postings are open in each country, and how long they last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.columns import elapsed_micros, extract_country
from hirescope.operators.places import find_places


def week_of(time: Column) -> Column:
    """The Monday that starts a time's week."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def open_postings_by_week(raw: DataFrame) -> DataFrame:
    """``week_start, country, open_postings, opened, closed`` for weeks with an open posting.

    A posting is open from its first to its last sighting, gaps included, in the country
    of its first arrival. Only the two ends of each posting are counted; a running sum
    over a country's weeks gives what is open between them, so a posting that stays open
    for years costs as much as one seen once.
    """
    postings = raw.where("job_id IS NOT NULL").groupBy("job_id").agg(
        F.min_by(F.struct("location"), "ingest_seq")["location"].alias("location"),
        week_of(F.min("scraped_at")).alias("first"),
        week_of(F.max("scraped_at")).alias("last"),
    )
    ends = F.explode(F.array(
        F.struct(F.col("first").alias("week_start"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last").alias("week_start"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))
    weeks = (
        postings.select(extract_country("location").alias("country"), ends.alias("end"))
        .groupBy("country", "end.week_start")
        .agg(F.sum("end.opened").alias("opened"), F.sum("end.closed").alias("closed"))
    )
    by_week = Window.partitionBy("country").orderBy("week_start")
    after = F.sum(F.col("opened") - F.col("closed")).over(by_week)
    swept = weeks.withColumn("after", after).withColumn("next", F.lead("week_start").over(by_week))
    # Weeks without an event until the next one, where postings stay open.
    quiet = F.when(F.col("after") > 0, F.sequence(F.date_add("week_start", 7), F.col("next"), F.expr("INTERVAL 7 DAYS")))
    own = F.struct("week_start", (F.col("after") + F.col("closed")).alias("open_postings"), "opened", "closed")
    none = F.lit(0).cast("long")
    later = F.transform(
        F.filter(quiet, lambda w: w < F.col("next")),
        lambda w: F.struct(w.alias("week_start"), F.col("after").alias("open_postings"), none.alias("opened"), none.alias("closed")),
    )
    rows = swept.select("country", F.explode(F.concat(F.array(own), F.coalesce(later, F.array().cast(f"array<{_WEEK}>")))).alias("w"))
    return rows.select("w.week_start", "country", "w.open_postings", "w.opened", "w.closed")


_WEEK = "struct<week_start:date,open_postings:bigint,opened:bigint,closed:bigint>"


def posting_survival(raw: DataFrame, place_names: DataFrame, window_days: int = 30) -> DataFrame:
    """``country, days, at_risk, closed, still_open``: the share of postings still open after so many days.

    A posting lasts from its first to its last sighting. If that lies within the last
    ``window_days`` of the feed, it may still be open: such a posting counts among those at
    risk for as long as it was seen, and never as closed (the Kaplan-Meier estimate). Leaving it
    out would make postings look shorter than they are. Countries are real places.
    """
    seen = raw.where("job_id IS NOT NULL")
    newest = seen.agg(F.max("scraped_at").alias("newest"))
    postings = seen.groupBy("job_id").agg(
        F.min_by(F.struct("location"), "ingest_seq")["location"].alias("location"), F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last")
    )
    day = 86_400_000_000
    lasting = postings.crossJoin(F.broadcast(newest)).select(  # one row
        "location",
        F.floor(elapsed_micros(F.col("first"), F.col("last")) / day).alias("days"),
        (elapsed_micros(F.col("last"), F.col("newest")) > window_days * day).alias("over"),
    )
    by_text = lasting.groupBy("location", "days").agg(F.count("*").alias("postings"), F.count_if("over").alias("over"))
    placed = by_text.join(find_places(by_text, place_names), "location", "left")
    by_days = placed.groupBy("country", "days").agg(F.sum("postings").alias("postings"), F.sum("over").alias("closed"))
    country = Window.partitionBy("country")
    at_risk = by_days.withColumn("at_risk", F.sum("postings").over(country.orderBy(F.desc("days")))).where("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(country.orderBy("days"))
    return at_risk.select("country", "days", "at_risk", "closed", still_open.alias("still_open"))
