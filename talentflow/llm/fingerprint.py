"""Document fingerprints that survive edits: I-Match with randomised lexicons.

Very frequent terms say little about a document and very rare ones change with
any edit, so only terms within a band of document frequencies count. The sorted
distinct terms of a document are hashed once for each of several random subsets
of that lexicon; an edit leaves the subsets alone that hold none of the changed
terms. Subsets are thinned by the number of terms a document has, so that each
holds about one of them in a short text and in a long one. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Subsets at one density; a fingerprint has two densities, each half the one before.
SUBSETS = 16
#: Slots of the table in which expressions look terms up.
SLOTS = 1 << 15


def terms_of(text: Column) -> Column:
    """Sorted distinct hashes of a text's terms: runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def learn_lexicon(docs: DataFrame, rarest: float = 0.002, commonest: float = 0.05, text: str = "text") -> Column:
    """The terms that between these shares of all documents have, as a table for lookups in a session variable.

    A share of at least ``rarest`` bounds their number by the mean number of
    terms in a document divided by it, however many documents there are.
    """
    spark, name = docs.sparkSession, f"lexicon_{uuid.uuid4().hex}"
    total = docs.count()
    counts = docs.select(F.explode(terms_of(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    band = counts.filter(F.col("n").between(rarest * total, commonest * total))
    slots = band.groupBy(F.pmod("term", F.lit(SLOTS)).alias("id")).agg(F.collect_list("term").alias("terms"))
    filled = spark.range(SLOTS).join(slots, "id", "left").select("id", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms"))
    table = filled.agg(F.sort_array(F.collect_list(F.struct("id", "terms"))).alias("slots")).select("slots.terms")
    table.createOrReplaceTempView(name)
    spark.sql(f"DECLARE VARIABLE {name} ARRAY<ARRAY<BIGINT>>")
    spark.sql(f"SET VARIABLE {name} = (SELECT terms FROM {name})")
    spark.catalog.dropTempView(name)
    return F.expr(f"system.session.{name}")


def fingerprint_of(text: Column, lexicon: Column) -> Column:
    """struct(density, first, second): the hashes of the subsets at two densities, 0 where a subset holds no term.

    A text without any term of the lexicon is described by all its terms. Null
    and empty texts have no terms; their hashes are all 0.
    """
    terms = terms_of(text)
    chosen = F.filter(terms, lambda t: F.array_contains(F.element_at(lexicon, (F.pmod(t, F.lit(SLOTS)) + 1).cast("int")), t))
    return _hashed(F.when(F.size(chosen) > 0, chosen).otherwise(terms))


def _hashed(terms: Column) -> Column:
    """Evaluated through nested one-element arrays, so that each step is computed once per row."""
    def subsets(thinned: Column) -> Column:
        """One hash a subset: terms are dealt to subsets by their own hash."""
        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.transform(
            F.array(F.filter(thinned, lambda t: F.pmod(F.shiftright(t, 40), F.lit(SUBSETS)) == k)),
            lambda own: F.when(F.size(own) > 0, F.xxhash64(own)).otherwise(F.lit(0).cast("long")))[0])

    def at(found: Column, density: Column) -> Column:
        mask = F.array((F.pow(F.lit(2.0), density).cast("long") - 1) * 65536)
        thinned = F.transform(mask, lambda m: F.filter(found, lambda t: t.bitwiseAND(m) == 0))
        return F.transform(thinned, subsets)[0]

    def whole(found: Column) -> Column:
        density = F.greatest(F.lit(0), F.ceil(F.log2((F.size(found) + 1) / F.lit(SUBSETS)))).cast("int")
        return F.struct(density.alias("density"), at(found, density).alias("first"), at(found, density + 1).alias("second"))

    return F.transform(F.array(terms), whole)[0]


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as a string; equal strings are equal fingerprints."""
    hashes = F.concat(fingerprint["first"], fingerprint["second"])
    return F.concat_ws(":", fingerprint["density"].cast("string"), F.array_join(F.transform(hashes, lambda h: F.hex(h)), "."))


def likeness(a: Column, b: Column) -> Column:
    """Share of subsets with equal hashes, of those in which either text has a term (0 to 1).

    Subsets are compared at the densities that both fingerprints have. Two
    fingerprints without any term are alike.
    """
    def shared(x: Column, y: Column) -> Column:
        return (F.when(x["density"] == y["density"], F.concat(x["first"], x["second"]))
                .when(x["density"] + 1 == y["density"], x["second"])
                .when(x["density"] == y["density"] + 1, x["first"]))

    same = F.filter(F.zip_with(shared(a, b), shared(b, a), lambda p, q: F.when((p != 0) | (q != 0), (p == q).cast("int"))),
                    lambda s: s.isNotNull())
    share = F.aggregate(same, F.lit(0), lambda n, s: n + s) / F.when(F.size(same) > 0, F.size(same))
    return F.when(a == b, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def fingerprint_documents(docs: DataFrame, lexicon: Column, text: str = "text") -> DataFrame:
    """The rows with ``fingerprint`` (a struct, see ``fingerprint_of``); a column of this name is replaced."""
    return docs.withColumn("fingerprint", fingerprint_of(F.col(text), lexicon))
