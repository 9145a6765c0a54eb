"""Record validation: the four required-field rules, quarantine and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions import variant as V
from talentflow.functions.isotime import iso_wall_clock
from talentflow.functions.text import strip_ws
from talentflow.sources.landed import FILE_KEY, RECORD_KEY, parsed_pages

# Failure reasons, in rule order. The date reason carries the offending value.
REASON_NOT_OBJECT = "Record is not a JSON object"
REASON_ID = "Missing or empty 'id' (source_id)"
REASON_TITLE = "Missing or empty 'title'"
REASON_COMPANY = "Missing 'company' object"
REASON_COMPANY_NAME = "Missing or empty 'company.display_name'"
REASON_CREATED = "Missing or empty 'created' timestamp"
REASON_DATE_PREFIX = "Invalid date format for 'created': '"


def _blank(text):
    return text.isNull() | (strip_ws(text) == F.lit(""))


def validate_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``source_id``, ``is_valid`` and ``failure_reasons`` to each record.

    Rules run without short-circuit and reasons keep rule order: id present and
    not blank (numbers pass); title a non-blank string; company an object with
    a non-blank display name; created a non-blank string in extended ISO-8601
    form with valid calendar values. A non-object record gets only
    'Record is not a JSON object'. ``source_id`` is the id text stripped of
    white space, NULL when there is no id.
    """
    rec = F.col(record_col)
    title = V.field(rec, "$.title")
    company = V.field(rec, "$.company")
    # The fields each rule reads, extracted once as columns of their own
    # projection; the rules below read them several times.
    fields = records.withColumns({
        "_obj": V.is_object(rec),
        "_id": V.as_text(V.field(rec, "$.id")),
        "_title": F.when(V.is_string(title), V.string_or_null(title)),
        "_company_obj": V.is_object(company),
        "_name": V.as_text(V.field(company, "$.display_name")),
        "_created": V.string_or_null(V.field(rec, "$.created")),
    })
    created = F.col("_created")
    # Each rule gives an array of one reason, or NULL. Joining these keeps the rules
    # compiled; inside array_compact() they would be interpreted.
    broken = [
        F.when(_blank(F.col("_id")), F.array(F.lit(REASON_ID))),
        F.when(_blank(F.col("_title")), F.array(F.lit(REASON_TITLE))),
        F.when(~F.col("_company_obj"), F.array(F.lit(REASON_COMPANY)))
         .when(_blank(F.col("_name")), F.array(F.lit(REASON_COMPANY_NAME))),
        F.when(_blank(created), F.array(F.lit(REASON_CREATED)))
         .when(iso_wall_clock(created).isNull(),
               F.array(F.concat(F.lit(REASON_DATE_PREFIX), created, F.lit("'")))),
    ]
    reasons = F.concat(*[F.coalesce(b, F.array().cast("array<string>")) for b in broken])
    failure_reasons = F.when(F.col("_obj"), reasons).otherwise(F.array(F.lit(REASON_NOT_OBJECT)))
    return (fields
            .withColumn("source_id", F.when(F.col("_obj"), strip_ws(F.col("_id"))))
            .withColumn("failure_reasons", failure_reasons)
            .withColumn("is_valid", F.size("failure_reasons") == 0)
            .drop("_obj", "_id", "_title", "_company_obj", "_name", "_created"))


def validation_result(records: DataFrame) -> DataFrame:
    """Record key, source id, validity and reasons of each record."""
    return validate_records(records).select(*RECORD_KEY, "source_id", "is_valid", "failure_reasons")


def quarantine_rows(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invalid records with reasons and the untouched record, batch = file stem,
    and the ``keep`` columns."""
    rec = F.col("record")
    return (validated.filter(~F.col("is_valid"))
            .select(*RECORD_KEY, *keep,
                    F.regexp_replace("file_name", "\\.json$", "").alias("batch"),
                    "source_id",
                    F.when(V.is_object(rec), V.string_or_null(V.field(rec, "$.title"))).alias("title"),
                    "failure_reasons",
                    rec.alias("raw_record")))


def validation_report(validated: DataFrame) -> DataFrame:
    """One row: totals, passes, failures and the pass rate (2 dp, 0.00 when empty)."""
    agg = validated.agg(F.count(F.lit(1)).alias("total_records"),
                        F.count_if(F.col("is_valid")).alias("passed"))
    rate = F.coalesce(
        F.round(F.try_divide(F.col("passed").cast("decimal(20,0)") * 100, F.col("total_records")), 2),
        F.lit(0))
    return agg.select(
        "total_records", "passed",
        (F.col("total_records") - F.col("passed")).alias("failed"),
        rate.cast("decimal(5,2)").alias("pass_rate_pct"))


def failure_reason_counts(validated: DataFrame) -> DataFrame:
    """How many records carry each distinct failure reason."""
    return (validated.select(F.explode("failure_reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


def validation_by_file(pages: DataFrame, validated: DataFrame) -> DataFrame:
    """Per landed file: whether the body parsed, and its record counts."""
    files = (parsed_pages(pages)
             .groupBy(*FILE_KEY)
             .agg(F.bool_and(F.col("doc").isNotNull()).alias("parse_ok")))
    counts = (validated.groupBy(*FILE_KEY)
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_valid")).alias("passed")))
    joined = files.join(counts, list(FILE_KEY), "left")
    return joined.select(
        *FILE_KEY, "parse_ok",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
        (F.coalesce("total", F.lit(0)) - F.coalesce("passed", F.lit(0))).cast("bigint").alias("failed"))
