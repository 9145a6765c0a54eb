"""Jobs and table-level entry points.

Each function here takes a SparkSession and the folder that holds the
warehouse's Parquet tables, reads what it needs, and returns a DataFrame (or
writes tables, for the jobs that load or rebuild data).

* ``landing``: scan, validation, cleaning, tagging and dedup views of landed pages.
* ``ingest``: incremental ingest and full replay into staging.
* ``modelling``: star schema, skill reports, distributions and trends.
* ``monitoring``: quality checks, declared data tests, run health, check log.
* ``mining``: skill stacks, association rules, duplicate postings.
* ``jobs``: mart build, audit with gate, raw landing store, run ledger, daily run.
* ``streams``: streaming ingest, running skill counts, running validation totals.
* ``cli``: the command line for the writing jobs.
* ``modelling_sql``, ``monitoring_sql``: reference SQL the tests compare with.
"""
