"""Record enrichment: plain text, skill tags, location parts, posting time.

All of it is column expressions over one projection, so a batch of records is
enriched in a single narrow stage without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions import variant as V
from talentflow.functions.isotime import iso_date, iso_wall_clock
from talentflow.functions.text import strip_ws, with_clean_html
from talentflow.sources.landed import RECORD_KEY
from talentflow.taxonomy import Taxonomy

def _company_text(rec: Column) -> Column:
    company = V.field(rec, "$.company")
    return F.when(V.is_object(company), V.as_text(V.field(company, "$.display_name"))).otherwise(V.as_text(company))


def raw_text_columns(rec: Column) -> dict[str, Column]:
    """Title, employer name and description of a record as text, before
    cleaning (JSON text for non-string values, NULL when absent)."""
    return {
        "title": V.as_text(V.field(rec, "$.title")),
        "company": _company_text(rec),
        "description": V.as_text(V.field(rec, "$.description")),
    }


def clean_html_text(records: DataFrame) -> DataFrame:
    """Cleaned title, company and description of every object record."""
    objects = records.filter(V.is_object(F.col("record"))).select(*RECORD_KEY, "record")
    return with_clean_text(objects).select(*RECORD_KEY, "title", "company", "description")


def tag_skills(records: DataFrame, taxonomy: Taxonomy | None = None) -> DataFrame:
    """Skills and categories matched in the cleaned title and description."""
    taxonomy = taxonomy or Taxonomy.default()
    objects = with_clean_text(records.filter(V.is_object(F.col("record"))).select(*RECORD_KEY, "record"))
    tagged = taxonomy.with_tags(objects, F.concat_ws(" ", "title", "description"))
    return tagged.select(*RECORD_KEY, F.col("tags.skill").alias("skills"),
                         F.col("tags.category").alias("categories"))


def location_columns(rec: Column) -> dict[str, Column]:
    """Raw display name, country (area[0]), state (area[1]) and city (last of 3+)."""
    loc = V.field(rec, "$.location")
    area = F.try_variant_get(loc, "$.area", "array<variant>")
    is_obj = V.is_object(loc)
    n = F.size(area)
    raw = F.when(is_obj, V.as_text(V.field(loc, "$.display_name"))).when(V.is_string(loc), V.string_or_null(loc))
    return {
        "location_raw": raw,
        "country": F.when(is_obj & (n >= 1), V.as_text(F.get(area, 0))),
        "state": F.when(is_obj & (n >= 2), V.as_text(F.get(area, 1))),
        "city": F.when(is_obj & (n >= 3), V.as_text(F.get(area, n - 1))),
    }


def parse_location(records: DataFrame) -> DataFrame:
    objects = records.filter(V.is_object(F.col("record")))
    cols = location_columns(F.col("record"))
    return objects.select(*RECORD_KEY, *[cols[k].alias(k) for k in ("location_raw", "country", "state", "city")])


def posted_time_columns(rec: Column) -> dict[str, Column]:
    created = V.string_or_null(V.field(rec, "$.created"))
    return {"posted_date": iso_wall_clock(created), "date_id": iso_date(created)}


def normalize_posted_time(valid: DataFrame) -> DataFrame:
    cols = posted_time_columns(F.col("record"))
    return valid.select(*RECORD_KEY, cols["posted_date"].alias("posted_date"), cols["date_id"].alias("date_id"))


def with_clean_text(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Add cleaned ``title``, ``company`` and ``description`` columns.

    Kept as its own projection so that the cleaned text is computed once and
    reused by tagging (the optimizer does not inline non-trivial expressions
    that are referenced twice).
    """
    return with_clean_html(df, raw_text_columns(F.col(record_col)))


def normalize_records(valid: DataFrame, taxonomy: Taxonomy | None = None, keep=RECORD_KEY) -> DataFrame:
    """Staging-shaped row of each valid record, with the ``keep`` columns first.

    source_id is the stripped id text; title, company and description are
    cleaned; location and posting time are parsed; salaries are JSON numbers
    rounded to 2 decimals; extracted_skills are the taxonomy's matches in the
    cleaned title and description, never NULL.
    """
    taxonomy = taxonomy or Taxonomy.default()
    rec = F.col("record")
    loc = location_columns(rec)
    when = posted_time_columns(rec)
    cleaned = taxonomy.with_tags(with_clean_text(valid.select(*keep, "record")),
                                 F.concat_ws(" ", "title", "description"))
    skills = F.col("tags").getField("skill")
    return cleaned.select(
        *keep,
        strip_ws(V.as_text(V.field(rec, "$.id"))).alias("source_id"),
        "title", "company",
        loc["location_raw"].alias("location_raw"),
        loc["city"].alias("city"),
        loc["state"].alias("state"),
        loc["country"].alias("country"),
        when["posted_date"].alias("posted_date"),
        when["date_id"].alias("date_id"),
        V.number_as_decimal(V.field(rec, "$.salary_min")).alias("salary_min"),
        V.number_as_decimal(V.field(rec, "$.salary_max")).alias("salary_max"),
        "description",
        skills.alias("extracted_skills"),
    )
