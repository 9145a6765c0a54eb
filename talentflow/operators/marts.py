"""Star schema over staging: four dimensions, the posting fact and the bridge.

Dimension keys are MD5 hashes of normalised natural keys, so the fact and the
bridge compute their foreign keys in place and never join a dimension. The
current version of each posting is picked by one top-1-per-key ranking, which
is limited per partition before its shuffle; fact, bridge and the internal
``postings`` / ``mentions`` frames all derive from it by projection and
explode.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import initcap_words, normalize_name
from talentflow.taxonomy import Taxonomy

STG_COLUMNS = ("posting_sk", "batch_id", "source_id", "title", "company_name", "location_raw", "city",
               "state", "country", "posted_at", "post_date", "salary_min", "salary_max", "description",
               "extracted_skills", "loaded_at")
FACT_COLUMNS = ("posting_sk", "source_id", "batch_id", "title", "company_sk", "location_sk", "date_id",
                "posted_at", "salary_min", "salary_max", "salary_midpoint", "skill_count", "description",
                "loaded_at")
BRIDGE_COLUMNS = ("posting_sk", "skill_sk", "company_sk", "location_sk", "date_id", "skill_name",
                  "skill_position")
MART_NAMES = ("dim_company", "dim_location", "dim_date", "dim_skill", "fct_postings", "fct_posting_skills")


def stg_postings(raw: DataFrame) -> DataFrame:
    """Staging under the marts' names; rows without source_id or title dropped."""
    return (raw.filter(F.col("source_id").isNotNull() & F.col("title").isNotNull())
            .select(F.col("id").alias("posting_sk"), F.col("pull_batch_id").alias("batch_id"), "source_id",
                    "title", F.col("company").alias("company_name"), "location_raw", "city", "state",
                    "country", F.col("posted_date").alias("posted_at"), F.col("date_id").alias("post_date"),
                    "salary_min", "salary_max", "description", "extracted_skills", "loaded_at"))


def company_key(name: Column) -> Column:
    """Normalised company name and its key; NULL for null or empty names."""
    n = normalize_name(name)
    return F.when(n != F.lit(""), n)


def location_parts(city: Column, state: Column, country: Column) -> list[Column]:
    """Normalised (city, state, country): lower-cased, trimmed, NULL as 'unknown'."""
    return [F.coalesce(normalize_name(c), F.lit("unknown")) for c in (city, state, country)]


def location_key(city: Column, state: Column, country: Column) -> Column:
    return F.md5(F.concat_ws("|", city, state, country))


def skill_elements(skills: Column) -> Column:
    """Array of (skill_position, skill_name): 1-based positions counted before
    null and blank elements are dropped; names lower-cased and trimmed."""
    numbered = F.transform(skills, lambda x, i: F.struct((i + 1).alias("skill_position"),
                                                          normalize_name(x).alias("skill_name")))
    return F.filter(numbered, lambda e: e["skill_name"].isNotNull() & (e["skill_name"] != F.lit("")))


def skill_names(skills: Column) -> Column:
    """The different normalised skill names of a posting; none for a null array."""
    return F.coalesce(F.array_distinct(F.transform(skill_elements(skills), lambda e: e["skill_name"])), F.array().cast("array<string>"))


def posting_skills_unnested(raw: DataFrame) -> DataFrame:
    """One row per non-blank skill element of each staging row."""
    return (raw.select(F.col("id").alias("posting_sk"), "source_id", F.col("pull_batch_id").alias("batch_id"),
                       F.explode(skill_elements(F.col("extracted_skills"))).alias("e"))
            .select("posting_sk", "source_id", "batch_id", "e.skill_name", "e.skill_position"))


def dim_company(raw: DataFrame) -> DataFrame:
    names = raw.select(company_key(F.col("company")).alias("company_name")).filter("company_name IS NOT NULL")
    return (names.distinct()
            .select(F.md5("company_name").alias("company_sk"), "company_name",
                    initcap_words(F.col("company_name")).alias("company_display_name")))


def dim_location(raw: DataFrame) -> DataFrame:
    parts = location_parts(F.col("city"), F.col("state"), F.col("country"))
    grouped = (raw.select(*[p.alias(n) for p, n in zip(parts, ("city", "state", "country"))], "location_raw")
               .groupBy("city", "state", "country")
               .agg(F.min("location_raw").alias("location_raw")))
    return grouped.select(
        location_key(F.col("city"), F.col("state"), F.col("country")).alias("location_sk"),
        "city", "state", "country",
        initcap_words(F.col("city")).alias("city_display"),
        initcap_words(F.col("state")).alias("state_display"),
        F.upper("country").alias("country_display"),
        "location_raw")


def dim_date(raw: DataFrame) -> DataFrame:
    d = F.col("date_id")
    dow = F.dayofweek(d) - 1
    return (raw.select("date_id").filter(d.isNotNull()).distinct()
            .select("date_id",
                    F.year(d).alias("year"),
                    F.month(d).alias("month_num"),
                    F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
                    F.quarter(d).alias("quarter"),
                    F.weekofyear(d).alias("iso_week"),
                    dow.alias("day_of_week"),
                    F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
                    F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
                    F.date_format(d, "yyyy-MM").alias("year_month"),
                    dow.isin(0, 6).alias("is_weekend")))


def skill_attributes(name: Column, taxonomy: Taxonomy) -> list[Column]:
    """skill_sk, skill_display_name and skill_category of a normalised name."""
    return [F.md5(name).alias("skill_sk"), initcap_words(name).alias("skill_display_name"),
            taxonomy.category_of(name, "other").alias("skill_category")]


def dim_skill(raw: DataFrame, taxonomy: Taxonomy | None = None) -> DataFrame:
    taxonomy = taxonomy or Taxonomy.default()
    names = posting_skills_unnested(raw).select("skill_name").distinct()
    sk, display, category = skill_attributes(F.col("skill_name"), taxonomy)
    return names.select(sk, "skill_name", display, category)


def current_postings(raw: DataFrame) -> DataFrame:
    """The current version of each posting (greatest loaded_at, then batch id)
    with its fact columns plus the normalised names and skills it carries."""
    stg = stg_postings(raw)
    # Top-1 per source_id as a ranking filter: the optimizer keeps only the
    # columns a query uses (no description scan for skill reports) and plans a
    # per-partition group limit before the shuffle, so a source_id with many
    # versions sends at most one row per map task.
    newest = Window.partitionBy("source_id").orderBy(F.desc("loaded_at"), F.desc("batch_id"))
    latest = stg.withColumn("_version", F.row_number().over(newest)).filter(F.col("_version") == 1).drop("_version")
    city, state, country = location_parts(F.col("city"), F.col("state"), F.col("country"))
    both = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    midpoint = F.when(both, ((F.col("salary_min") + F.col("salary_max")) / 2).cast("decimal(14,3)"))
    return latest.select(
        "posting_sk", "source_id", "batch_id", "title",
        F.md5(company_key(F.col("company_name"))).alias("company_sk"),
        location_key(city, state, country).alias("location_sk"),
        F.col("post_date").alias("date_id"), "posted_at", "salary_min", "salary_max",
        midpoint.alias("salary_midpoint"),
        F.coalesce(F.size("extracted_skills"), F.lit(0)).cast("int").alias("skill_count"),
        "description", "loaded_at",
        company_key(F.col("company_name")).alias("company_name"),
        city.alias("city"), state.alias("state"), country.alias("country"),
        "extracted_skills")


@dataclass
class Marts:
    """The six mart tables and two derived frames, as lazy DataFrames.

    ``postings``: fact columns plus company_name, normalised city / state /
    country. ``mentions``: bridge columns plus the posting's salary figures,
    company_name and normalised location, the grain most reports aggregate.
    """

    dim_company: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    dim_skill: DataFrame
    fct_postings: DataFrame
    fct_posting_skills: DataFrame
    postings: DataFrame
    mentions: DataFrame
    skill_lists: DataFrame
    taxonomy: Taxonomy = field(default_factory=Taxonomy.default)

    @classmethod
    def from_staging(cls, raw: DataFrame, taxonomy: Taxonomy | None = None,
                     current: DataFrame | None = None) -> "Marts":
        """Derive every mart from the staging table.

        ``current`` may pass an already persisted result of
        :func:`current_postings` so that the fact and the bridge share it.
        """
        taxonomy = taxonomy or Taxonomy.default()
        cur = current if current is not None else current_postings(raw)
        postings = cur.drop("extracted_skills")
        exploded = (cur.select(*[c for c in cur.columns if c != "extracted_skills"],
                               F.explode(skill_elements(F.col("extracted_skills"))).alias("e"))
                    .select("*", "e.skill_name", "e.skill_position").drop("e")
                    .withColumn("skill_sk", F.md5("skill_name")))
        bridge = exploded.select(*BRIDGE_COLUMNS)
        empty = F.array().cast("array<struct<skill_sk:string,skill_name:string>>")
        lists = cur.select("posting_sk", F.coalesce(F.transform(
            skill_elements(F.col("extracted_skills")),
            lambda e: F.struct(F.md5(e["skill_name"]).alias("skill_sk"), e["skill_name"].alias("skill_name"))
        ), empty).alias("skills"))
        return cls(dim_company=dim_company(raw), dim_location=dim_location(raw), dim_date=dim_date(raw),
                   dim_skill=dim_skill(raw, taxonomy), fct_postings=postings.select(*FACT_COLUMNS),
                   fct_posting_skills=bridge, postings=postings, mentions=exploded, skill_lists=lists,
                   taxonomy=taxonomy)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], taxonomy: Taxonomy | None = None) -> "Marts":
        """Wrap stored mart tables; the derived frames join them back together."""
        taxonomy = taxonomy or Taxonomy.default()
        fct, bridge = tables["fct_postings"], tables["fct_posting_skills"]
        loc = tables["dim_location"].select("location_sk", "city", "state", "country")
        comp = tables["dim_company"].select("company_sk", "company_name")
        postings = fct.join(comp, "company_sk", "left").join(loc, "location_sk", "left")
        extra = postings.select("posting_sk", "source_id", "batch_id", "title", "posted_at", "salary_min",
                                "salary_max", "salary_midpoint", "skill_count", "description", "loaded_at",
                                "company_name", "city", "state", "country")
        mentions = bridge.join(extra, "posting_sk", "left")
        grouped = (bridge.groupBy("posting_sk")
                   .agg(F.array_sort(F.collect_list(F.struct("skill_position", "skill_sk", "skill_name"))).alias("l")))
        empty = F.array().cast("array<struct<skill_sk:string,skill_name:string>>")
        lists = (fct.select("posting_sk").join(grouped, "posting_sk", "left")
                 .select("posting_sk", F.coalesce(F.transform("l", lambda e: F.struct(
                     e["skill_sk"].alias("skill_sk"), e["skill_name"].alias("skill_name"))), empty).alias("skills")))
        return cls(dim_company=tables["dim_company"], dim_location=tables["dim_location"],
                   dim_date=tables["dim_date"], dim_skill=tables["dim_skill"], fct_postings=fct,
                   fct_posting_skills=bridge, postings=postings, mentions=mentions, skill_lists=lists,
                   taxonomy=taxonomy)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
