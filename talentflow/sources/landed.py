"""Landed search-result pages: the raw input of ingestion.

A landed page is one row per pulled file: where it came from (file name,
country, page, fetch time, search term, pull date) and its untouched JSON body.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that identify a record: its landed file and its position in it.
RECORD_KEY = ("file_name", "country_code", "page_number", "fetched_at", "position")
FILE_KEY = ("file_name", "country_code", "page_number", "fetched_at")
# First-occurrence order of records within one batch.
ARRIVAL_ORDER = ("fetched_at", "file_name", "country_code", "page_number", "position")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Landed rows equal in every column are one landing."""
    return pages.dropDuplicates()


def _marked_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with ``_marked``: a VARIANT array of the body's value and
    a mark, NULL when the body is not valid JSON.

    The parser stops at the end of the first value. The body is therefore read
    as the first of two elements of an array: only if the second is the mark
    put there is the body one JSON value and nothing else. The mark is drawn
    anew each time, so that no body can hold it. Of a repeated key
    the last value counts, which is a setting of the session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{mark}"]')))
    # A projection of its own, so that each body is parsed once.
    parsed = distinct_pages(pages).withColumn("_wrapped", wrapped)
    whole = F.try_variant_get("_wrapped", "$[1]", "string") == mark
    return parsed.withColumn("_marked", F.when(whole, F.col("_wrapped"))).drop("_wrapped")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with the body parsed to VARIANT (``doc``; NULL when the
    body is not valid JSON)."""
    return _marked_pages(pages).withColumn("doc", F.try_variant_get("_marked", "$[0]", "variant")).drop("_marked")


def scan_landed_records(pages: DataFrame) -> DataFrame:
    """One row per record a landed page carries.

    An object body yields the elements of its ``results`` array (none when
    that is absent or not an array); an array body yields its own elements;
    other JSON values and invalid JSON yield nothing. ``position`` is the
    0-based index; ``record`` the element as VARIANT, JSON null included.
    """
    # Taken from the parsed body directly: a VARIANT of the whole body would be one more copy of it.
    elements = F.coalesce(
        F.try_variant_get("_marked", "$[0].results", "array<variant>"),
        F.try_variant_get("_marked", "$[0]", "array<variant>"),
    )
    return _marked_pages(pages).select(
        "file_name", "country_code", "page_number", "fetched_at", "query_term", "pull_date",
        F.posexplode(elements).alias("position", "record"),
    ).select(*RECORD_KEY, "query_term", "pull_date", "record")


def unreadable_landings(pages: DataFrame) -> DataFrame:
    """Landed files whose body is not valid JSON, with the body length."""
    bad = parsed_pages(pages).filter(F.col("doc").isNull())
    return (bad.groupBy(*FILE_KEY)
            .agg(F.max(F.length("body")).cast("bigint").alias("body_length")))
