"""Skill taxonomies: ordered (skill, category, pattern) entries.

A taxonomy is configuration, not data: it is small, fixed for a run, and is
compiled into Column expressions (one ``rlike`` per skill), so tagging needs no
join and no shuffle. Order matters: it fixes the order of tagged skills and so
the position of each skill in a posting's array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The default taxonomy, in tagging order: skill name, category and a
# case-insensitive whole-word regular expression. These 30 entries define which
# skills the tagger recognises and must stay exactly as written.
DEFAULT_ENTRIES: tuple[tuple[str, str, str], ...] = (
    ("python", "language", r"\bpython\b"),
    ("sql", "language", r"\bsql\b"),
    ("scala", "language", r"\bscala\b"),
    ("java", "language", r"\bjava\b(?!\s*script)"),
    ("r", "language", r"\br\b(?=\s*(?:programming|script|package|studio))"),
    ("bash", "language", r"\b(?:bash|shell)\b"),
    ("postgresql", "database", r"\bpostgres(?:ql)?\b"),
    ("mysql", "database", r"\bmysql\b"),
    ("snowflake", "warehouse", r"\bsnowflake\b"),
    ("bigquery", "warehouse", r"\bbigquery\b"),
    ("redshift", "warehouse", r"\bredshift\b"),
    ("mongodb", "database", r"\bmongodb\b"),
    ("clickhouse", "database", r"\bclickhouse\b"),
    ("airflow", "orchestration", r"\b(?:apache\s*)?airflow\b"),
    ("dbt", "transformation", r"\bdbt\b"),
    ("spark", "processing", r"\b(?:apache\s*)?spark\b"),
    ("kafka", "streaming", r"\b(?:apache\s*)?kafka\b"),
    ("flink", "streaming", r"\b(?:apache\s*)?flink\b"),
    ("prefect", "orchestration", r"\bprefect\b"),
    ("dagster", "orchestration", r"\bdagster\b"),
    ("aws", "cloud", r"\b(?:aws|amazon web services)\b"),
    ("gcp", "cloud", r"\b(?:gcp|google cloud(?: platform)?)\b"),
    ("azure", "cloud", r"\b(?:azure|microsoft azure)\b"),
    ("databricks", "platform", r"\bdatabricks\b"),
    ("docker", "platform", r"\bdocker\b"),
    ("kubernetes", "platform", r"\b(?:kubernetes|k8s)\b"),
    ("terraform", "iac", r"\bterraform\b"),
    ("git", "tool", r"\bgit\b"),
    ("tableau", "bi", r"\btableau\b"),
    ("power bi", "bi", r"\bpower\s*bi\b"),
)

# Lower-case literals of which every match of a default pattern contains at
# least one (skills not listed: the skill name itself). Used only as a cheap
# pre-filter before the regular expression runs.
DEFAULT_HINTS: dict[str, tuple[str, ...]] = {
    "r": ("programming", "script", "package", "studio"),
    "bash": ("bash", "shell"),
    "postgresql": ("postgres",),
    "aws": ("aws", "amazon web services"),
    "gcp": ("gcp", "google cloud"),
    "kubernetes": ("kubernetes", "k8s"),
    "power bi": ("power",),
}

# Categories a skill dimension may carry: the twelve default categories plus
# 'other' for skills outside the taxonomy.
ACCEPTED_CATEGORIES: tuple[str, ...] = (
    "language", "database", "warehouse", "orchestration", "transformation",
    "processing", "streaming", "cloud", "platform", "iac", "tool", "bi", "other",
)

@dataclass(frozen=True)
class Taxonomy:
    """An ordered list of (skill, category, pattern)."""

    entries: tuple[tuple[str, str, str], ...]
    hints: dict[str, tuple[str, ...]] | None = None

    def __post_init__(self):
        names = [e[0] for e in self.entries]
        if len(set(names)) != len(names):
            raise ValueError("taxonomy skill names must be unique")

    @classmethod
    def default(cls) -> "Taxonomy":
        hints = {s: DEFAULT_HINTS.get(s, (s,)) for s, _, _ in DEFAULT_ENTRIES}
        return cls(DEFAULT_ENTRIES, hints)

    @property
    def skills(self) -> list[str]:
        return [e[0] for e in self.entries]

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, s, c, p) for i, (s, c, p) in enumerate(self.entries)]
        return spark.createDataFrame(rows, "ordinal int, skill string, category string, pattern string")

    def category_of(self, name: Column, default: str | None = None) -> Column:
        """Category of an exact skill name, or ``default`` when it is not listed."""
        pairs = []
        for skill, category, _ in self.entries:
            pairs += [F.lit(skill), F.lit(category)]
        looked_up = F.try_element_at(F.create_map(*pairs), name) if pairs else F.lit(None).cast("string")
        return F.coalesce(looked_up, F.lit(default)) if default is not None else looked_up

    @staticmethod
    def fold(text: Column) -> Column:
        """Lower-cased text with the letters that case-insensitive matching
        equates with ASCII letters (long s, dotless i, dotted capital I)
        mapped to them; lower() alone keeps those apart. Few texts have any,
        and looking for them takes much less time than translating."""
        has_any = text.contains("\u0130") | text.contains("\u017f") | text.contains("\u0131")
        mapped = F.translate(F.lower(F.translate(text, "\u0130", "I")), "\u017f\u0131", "si")
        return F.when(has_any, mapped).otherwise(F.lower(text))

    def match_flags(self, text: Column, folded: Column | None = None) -> list[Column]:
        """One boolean Column per entry: does the pattern occur in ``text``.

        Patterns run case-insensitively with Unicode word characters and
        boundaries, as ``(?iU)`` gives Java regular expressions. With hints, a
        pattern runs only on text whose case-folded form (``folded``)
        contains one of its literals.
        """
        if not self.hints:
            return [text.rlike("(?iU)" + pattern) for _, _, pattern in self.entries]
        folded = folded if folded is not None else self.fold(text)
        flags = []
        for skill, _, pattern in self.entries:
            literals = self.hints.get(skill)
            regex = text.rlike("(?iU)" + pattern)
            if not literals:
                flags.append(regex)
                continue
            present = folded.contains(literals[0])
            for lit in literals[1:]:
                present = present | folded.contains(lit)
            flags.append(present & regex)
        return flags

    def tag(self, text: Column, folded: Column | None = None) -> Column:
        """Matched entries as ``array<struct<skill, category>>``, in taxonomy order.

        Pass column references: the expression mentions ``text`` (and
        ``folded``) once per entry. :meth:`with_tags` prepares both columns.
        Null text gives an empty array.
        """
        empty = F.array().cast("array<struct<skill:string,category:string>>")
        # Joined from arrays of one entry or none: array_compact() would have every
        # test inside it interpreted instead of compiled.
        hits = [F.when(flag, F.array(F.struct(F.lit(s).alias("skill"), F.lit(c).alias("category")))).otherwise(empty)
                for flag, (s, c, _) in zip(self.match_flags(text, folded), self.entries)]
        return F.concat(*hits) if hits else empty

    def with_tags(self, df: DataFrame, text: Column, name: str = "tags") -> DataFrame:
        """Add ``name``: the matched entries of ``text``.

        The text and its case-folded form are materialised as columns in a
        projection of their own first, so the per-entry tests read columns
        instead of re-deriving the text for every entry.
        """
        staged = df.withColumn("_tag_text", F.coalesce(text, F.lit(""))).withColumn(
            "_tag_folded", self.fold(F.col("_tag_text")))
        return staged.withColumn(name, self.tag(F.col("_tag_text"), F.col("_tag_folded"))).drop(
            "_tag_text", "_tag_folded")


def tag_with_table(df: DataFrame, text: str, taxonomy: DataFrame, name: str = "skills") -> DataFrame:
    """Add ``name``: the skills of a taxonomy table that ``text`` mentions, in order of ``ordinal``.

    ``taxonomy`` has (ordinal, skill, pattern) and any number of rows; a skill
    with several patterns stands at the first that matches. The table is folded
    into one row that every text sees, so it needs no place in the plan. A null
    or empty text has no skills.
    """
    entry = F.struct("ordinal", "skill", F.concat(F.lit("(?iU)"), "pattern").alias("pattern"))
    entries = taxonomy.filter(F.col("pattern").isNotNull()).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    found = F.filter("_entries", lambda e: F.rlike(F.col(text), e["pattern"]))
    skills = F.array_distinct(F.transform(found, lambda e: e["skill"]))
    return (df.crossJoin(F.broadcast(entries))
            .withColumn(name, F.when(F.col(text) != "", skills).otherwise(F.array().cast("array<string>"))).drop("_entries"))
