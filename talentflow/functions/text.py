"""Text Column functions: HTML to plain text, white space, word capitalisation."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.split()/str.strip() treat as white space: ASCII
# controls 9-13, the separators U+001C-U+001F, space, NEL, no-break space and
# the Unicode space separators, line and paragraph separators. Java's \s misses
# several of them, so the class is spelled out. Those below U+0100 are listed one
# by one and the others stand behind one range check: most characters of a text
# then fail two tests instead of one for each member, which takes a quarter of the time.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F\\x20\\x85\\xA0"
    "[\\u1680-\\u3000&&[\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]]]"
)

# Character references decoded inside the JVM: their exact HTML5 replacements.
# Text holding any other reference is decoded by Python's html.unescape in an
# Arrow-batched UDF instead. '&amp;' is replaced last, so that '&amp;lt;'
# decodes once to '&lt;'.
COMMON_ENTITIES: tuple[tuple[str, str], ...] = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&middot;", "·"),
    ("&eacute;", "é"),
    ("&hellip;", "…"),
    ("&ndash;", "–"),
    ("&mdash;", "—"),
    ("&copy;", "©"),
    ("&amp;", "&"),
)

_COMMON_NAMES = "|".join(e[0][1:-1] for e in COMMON_ENTITIES)
# An ampersand that may start a character reference other than the common
# ones: a name character, or '#' (numeric reference).
_RARE_REFERENCE = "&(?!(?:" + _COMMON_NAMES + ");)[^\\t\\n\\f <&;]"


@F.pandas_udf(T.StringType())
def _unescape_udf(text: pd.Series) -> pd.Series:
    return text.map(lambda s: html.unescape(s) if isinstance(s, str) else None)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Replace every white-space run by one space and strip both ends."""
    return F.trim(F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " "))


def unescape_html(col: Column) -> Column:
    """Decode HTML5 character references once, as Python's ``html.unescape``.

    The common references are replaced inside the JVM. Only values that carry
    another reference reach the Python helper; all others pass it a NULL, which
    costs nothing, because Spark evaluates a UDF even under ``when``.
    """
    fast = col
    for ref, char in COMMON_ENTITIES:
        fast = F.replace(fast, F.lit(ref), F.lit(char))
    rare = col.rlike(_RARE_REFERENCE)
    slow = _unescape_udf(F.when(rare, col))
    return F.when(~col.contains("&"), col).when(rare, slow).otherwise(fast)


def clean_html(col: Column) -> Column:
    """HTML fragment to plain text.

    Each ``<...>`` tag becomes a space, character references are decoded once,
    white-space runs become one space and the ends are stripped. Script and
    style contents stay as text; NULL gives ''.
    """
    detagged = F.regexp_replace(F.coalesce(col, F.lit("")), "<[^>]+>", " ")
    return collapse_ws(unescape_html(detagged))


def with_clean_html(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add one cleaned column per entry of ``columns`` (name -> raw text).

    Same result as :func:`clean_html`, computed in stages that are separate
    projections: raw text, then tag-stripped text (read several times by the
    decoding step), then decoded and collapsed text. Each stage reads the
    previous one as a column instead of re-deriving it.
    """
    raw = {f"_raw_{n}": F.coalesce(c, F.lit("")) for n, c in columns.items()}
    staged = df.withColumns(raw)
    staged = staged.withColumns({f"_det_{n}": F.regexp_replace(F.col(f"_raw_{n}"), "<[^>]+>", " ")
                                 for n in columns})
    staged = staged.withColumns({n: collapse_ws(unescape_html(F.col(f"_det_{n}"))) for n in columns})
    return staged.drop(*[f"_raw_{n}" for n in columns], *[f"_det_{n}" for n in columns])


def normalize_spaces(col: Column) -> Column:
    """Lower-case, white-space runs made one space, trimmed."""
    return collapse_ws(F.lower(col))


def initcap_words(col: Column) -> Column:
    """Capitalise words, where a word starts after any non-letter, non-digit.

    The first letter of each word is upper-cased and the rest lower-cased, so
    'stoke-on-trent' gives 'Stoke-On-Trent' and 'at&t' gives 'At&T'.
    """
    pieces = F.split(F.lower(col), "(?<=[^\\p{L}\\p{N}])")
    capitalised = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def space_trim(col: Column) -> Column:
    """SQL ``trim``: strip leading and trailing spaces only."""
    return F.regexp_replace(col, "^ +| +$", "")


def normalize_name(col: Column) -> Column:
    """Lower-case and strip spaces, the normal form of dimension names."""
    return F.lower(space_trim(col))
