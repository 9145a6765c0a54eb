"""Column functions: HTML to text, white space, capitalisation, tagging."""

import pytest
from pyspark.sql import functions as F

from talentflow.functions.text import clean_html, collapse_ws, initcap_words, strip_ws, unescape_html
from talentflow.taxonomy import Taxonomy, tag_with_table


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw, expected", [
    ("Fast &amp; reliable<br>pipelines &lt;fast&gt;", "Fast & reliable pipelines <fast>"),
    (None, ""),
    ("a<br>b", "a b"),
    ("&amp;lt;", "&lt;"),
    ("a&nbsp;b", "a b"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("<p>SQL&nbsp;daily</p>", "SQL daily"),
    ("caf&eacute; &copy; &#233; &#x41; &amp", "café © é A &"),
    ("AT&T and R&D", "AT&T and R&D"),
    ("x  \x1cy\n\tz  ", "x y z"),
    ("<script>var a = 1;</script>text", "var a = 1; text"),
])
def test_clean_html(spark, raw, expected):
    assert one(spark, clean_html, raw) == expected


def test_unescape_decodes_once(spark):
    assert one(spark, unescape_html, "&amp;amp; &hellip; &ampx") == "&amp; … &x"


def test_whitespace(spark):
    assert one(spark, strip_ws, "　 a b \x1f") == "a b"
    assert one(spark, collapse_ws, " a    b ") == "a b"


def test_every_whitespace_character(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    blank = {r["c"] for r in df.filter(collapse_ws(F.col("c")) == "").collect()}
    assert blank == {c for c in chars if c.isspace()}


def test_tagging_folds_letters(spark):
    # The long s, the Kelvin sign and the dotted capital I match s, k and i, as in any case-insensitive search.
    tags = lambda c: Taxonomy.default().tag(c, Taxonomy.fold(c))["skill"]
    assert one(spark, tags, "\u017fQL, \u212aafka and G\u0130T or java") == ["sql", "java", "kafka", "git"]
    assert one(spark, tags, None) == []


@pytest.mark.parametrize("raw, expected", [
    ("stoke-on-trent", "Stoke-On-Trent"), ("at&t", "At&T"), ("power bi", "Power Bi"), ("sql", "Sql"),
    ("3m company", "3m Company"), ("MIXED case", "Mixed Case"), ("", ""),
])
def test_initcap(spark, raw, expected):
    assert one(spark, initcap_words, raw) == expected


def tags(spark, text, taxonomy=None):
    t = taxonomy or Taxonomy.default()
    return one(spark, lambda c: t.tag(c).getField("skill"), text)


@pytest.mark.parametrize("text, expected", [
    ("We use Python, SQL, Airflow, dbt and AWS daily", ["python", "sql", "airflow", "dbt", "aws"]),
    ("We want POSTGRESQL, Python or apache airflow", ["python", "postgresql", "airflow"]),
    ("JavaScript, Java script, PySpark, NoSQL, GitHub", []),
    ("R and D, RStudio", []),
    ("R programming", ["r"]),
    ("shell scripts", ["bash"]),
    ("k8s clusters", ["kubernetes"]),
    ("PowerBI dashboards", ["power bi"]),
    ("AWS then Python", ["python", "aws"]),
    ("MySQL only", ["mysql"]),
    ("postgres and ApacheSpark", ["postgresql", "spark"]),
    ("Java 17 and Scala", ["scala", "java"]),
    ("google cloud platform or Microsoft Azure", ["gcp", "azure"]),
    ("", []),
    (None, []),
])
def test_default_taxonomy(spark, text, expected):
    assert tags(spark, text) == expected


def test_unicode_word_boundaries(spark):
    # A letter outside ASCII is a word character, so 'sqlé' is not 'sql'.
    assert tags(spark, "sqlé and éPython") == []
    assert tags(spark, "sql—python") == ["python", "sql"]


def test_custom_taxonomy_from_table(spark):
    rows = [(2, "hive", r"\bhive\b(?!\s*mind)"), (1, "polars", r"\bpolars\b"), (3, "polars", r"\bpl\b"), (4, "any", "x*")]
    rows += [(10 + i, f"made{i}", rf"\bmade{i}\b") for i in range(2500)]  # more entries than one projection could hold
    taxonomy = spark.createDataFrame(rows, "ordinal int, skill string, pattern string")
    texts = ["Hive and POLARS, not hive mind", "pl made2499 made7", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"]: r["skills"] for r in tag_with_table(df, "text", taxonomy).collect()}
    assert found == {0: ["polars", "hive", "any"], 1: ["polars", "any", "made7", "made2499"], 2: [], 3: []}


def test_category_lookup(spark):
    t = Taxonomy.default()
    assert one(spark, lambda c: t.category_of(c, "other"), "power bi") == "bi"
    assert one(spark, lambda c: t.category_of(c, "other"), "excel") == "other"


@pytest.mark.parametrize("text", [
    "ſql and aırflow", "PYTHON İN SCRİPT", "R SCRİPT", "POWER BI", "Power BI", "Amazon Web Services",
    "Google Cloud", "K8S", "Kubernetes", "shell", "POSTGRES", "apache\tkafka", "RStudio, R studio",
])
def test_hints_never_change_matches(spark, text):
    from talentflow.taxonomy import DEFAULT_ENTRIES
    assert tags(spark, text) == tags(spark, text, Taxonomy(DEFAULT_ENTRIES))
