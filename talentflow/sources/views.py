"""Ad-hoc SQL over the warehouse: register its tables as views and run
parameterised statements against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentflow.operators.marts import MART_NAMES, Marts


def register_views(spark: SparkSession, tables: dict[str, DataFrame], marts: Marts | None = None) -> list[str]:
    """Register each table (and each mart, when given) as a temporary view
    under its name; returns the registered names."""
    named = dict(tables)
    if marts is not None:
        named.update({n: marts.table(n) for n in MART_NAMES})
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return sorted(named)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a statement with named parameters (``:name``) bound from ``args``;
    values are passed as literals, never spliced into the text."""
    return spark.sql(sql, args=args or {})
