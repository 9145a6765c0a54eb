"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> tuple[list[Row], dict]:
    """At most ``per_label`` rows of each label, and the count of every label.

    Rows are chosen by a hash of ``key``, so the same table gives the same
    sample however it is partitioned. Two passes: one counts the labels, one
    keeps the share of hashes that is expected to give the wanted number (and
    a fifth more, cut off here), so only the sample itself leaves Spark. Rows
    with a null label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not counts:
        return [], {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.2 * per_label / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.withColumn("_draw", draw).filter(F.col("_draw") < share[F.col(label)]).collect()
    kept: dict = {}
    for row in sorted(drawn, key=lambda r: (r["_draw"], str(r[key]))):
        own = kept.setdefault(row[label], [])
        if len(own) < per_label:
            own.append(row)
    return [r for k in sorted(kept, key=str) for r in kept[k]], counts
