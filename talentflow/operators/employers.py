"""Employers behind the spelling variants of their names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.operators.marts import Marts

# Legal forms that do not tell employers apart.
LEGAL_FORMS = ("ltd", "limited", "plc", "inc", "llc", "gmbh")


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFD", s) if isinstance(s, str) else None)


def employer_key(name: Column) -> Column:
    """A name without accents, punctuation and legal form; the name itself where nothing else is left.

    Pass a column reference. Only names with letters beyond ASCII reach Python.
    """
    is_ascii = F.octet_length(name) == F.length(name)
    plain = F.when(is_ascii, name).otherwise(_decomposed(F.when(~is_ascii, name)))
    plain = F.regexp_replace(F.regexp_replace(plain, r"\p{Mn}+", ""), "&", " and ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))
    # The forms at the end go, but never the first word.
    plain = F.regexp_replace(plain, rf"(?<=\S)(?: (?:{'|'.join(LEGAL_FORMS)}))+$", "")
    return F.when(plain != "", plain).otherwise(name)


def resolve_employers(marts: Marts) -> DataFrame:
    """One row per company of the dimension, with the employer that it belongs to.

    Companies with equal keys are one employer. It is named after the one with
    most current postings, and counts the postings of all.
    """
    counts = marts.fct_postings.groupBy("company_sk").agg(F.count(F.lit(1)).alias("n"))
    named = (marts.dim_company.select("company_sk", "company_name", employer_key(F.col("company_name")).alias("employer_key"))
             .join(counts, "company_sk", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    employers = named.groupBy("employer_key").agg(F.min_by("company_name", F.struct(-F.col("n"), "company_name")).alias("employer_name"),
                                                  F.sum("n").alias("employer_postings"))
    return (named.select("company_sk", "company_name", "employer_key").join(employers, "employer_key")
            .select("company_sk", "company_name", "employer_key", "employer_name", "employer_postings"))
