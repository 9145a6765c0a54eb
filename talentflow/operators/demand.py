"""Skill demand at past moments, from the history of postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_starts(pages: DataFrame) -> list[dt.datetime]:
    """00:00 UTC on the first of each month after the first landing and up to the last."""
    first, last = pages.agg(F.unix_seconds(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    moments = []
    if first is not None:
        day = dt.datetime.fromtimestamp(first, dt.timezone.utc).replace(day=1, hour=0, minute=0, second=0)
        while True:
            day = (day + dt.timedelta(days=32)).replace(day=1)
            if day.timestamp() * 1e6 > last:
                break
            moments.append(day)
    return moments


def skill_demand_as_of(versions: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """(as_of, skill_name, postings, known_postings, share_pct) at each of ``times``.

    A version adds one at the first moment of its time and takes it back at the
    first moment after; sums over earlier moments then give the demand. So a
    version counts twice at most, however long it was valid.
    """
    spark = versions.sparkSession
    moments = sorted({t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc) for t in times})
    if not moments:
        return spark.createDataFrame([], "as_of timestamp, skill_name string, postings bigint, known_postings bigint, share_pct double")
    given = F.array(*[F.timestamp_micros(F.lit(round(t.timestamp() * 1e6))) for t in moments])
    earlier = lambda c: F.when(F.col(c).isNull(), len(moments)).otherwise(F.size(F.filter("moments", lambda t: t < F.col(c))))
    steps = (versions.withColumn("moments", given).select(earlier("valid_from").alias("start"), earlier("valid_to").alias("end"), "extracted_skills")
             .filter("start < end"))
    # The null skill stands for the posting itself.
    names = F.array_append(F.array_distinct(F.coalesce(F.array_compact("extracted_skills"), F.array().cast("array<string>"))), F.lit(None).cast("string"))
    both = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = steps.select("start", "end", F.explode(names).alias("skill_name")).select("skill_name", F.inline(both))
    summed = changes.groupBy("skill_name", "at").agg(F.sum("change").alias("change"))
    per_skill = summed.groupBy("skill_name").agg(F.collect_list(F.struct("at", "change")).alias("changes"))
    at = F.explode(F.sequence(F.lit(0), F.lit(len(moments) - 1))).alias("at")
    counts = (per_skill.select("skill_name", "changes", at)
              .select("skill_name", "at", F.aggregate("changes", F.lit(0).cast("long"), lambda n, c: n + F.when(c["at"] <= F.col("at"), c["change"]).otherwise(0))
                      .alias("postings")).filter("postings > 0"))
    known = counts.filter("skill_name IS NULL").select("at", F.col("postings").alias("known_postings"))
    return (counts.filter("skill_name IS NOT NULL").join(F.broadcast(known), "at")
            .select(F.get(given, F.col("at")).alias("as_of"), "skill_name", "postings", "known_postings",
                    (100.0 * F.col("postings") / F.col("known_postings")).alias("share_pct")))
