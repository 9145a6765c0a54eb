"""Streams over several files equal the batch result, also when all is known already."""

import os

from talentflow.plans import ingest, streams
from talentflow.sources.landed import scan_landed_records
from talentflow.sources.warehouse import read_table


def test_several_files(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    # The same pages in two files, the later pages in the file that is written first.
    pages = read_table(spark, root, "landed_pages")
    middle = pages.approxQuantile("page_number", [0.5], 0.0)[0]
    folder = os.path.join(workdir, "landed_pages.parquet")
    pages.filter(pages.page_number > middle).coalesce(1).write.parquet(folder)
    pages.filter(pages.page_number <= middle).coalesce(1).write.mode("append").parquet(folder)
    for name in ("raw_postings", "pipeline_runs"):
        read_table(spark, root, name).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    key = lambda df: sorted((r["source_id"], r["title"], str(r["posted_date"])) for r in df.collect())
    assert key(streams.streaming_ingest(spark, workdir)) == key(ingest.ingest_landed_pages(spark, workdir))
    totals = streams.streaming_validation_counts(spark, workdir).agg({"total": "sum"}).first()[0]
    assert totals == scan_landed_records(pages).count()
