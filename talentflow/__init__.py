"""talentflow: job-posting analytics on Apache Spark.

Landed search-result pages are scanned, validated and quarantined, deduplicated,
cleaned and tagged with a skill taxonomy, loaded into an append-only staging
table, modelled into a star schema, and reported on. Data-quality checks and
run health are ordinary DataFrames over the run ledger and the check log.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except configuration (the taxonomy) and single scalar
gates. Jobs that write data live in :mod:`talentflow.plans` and
:mod:`talentflow.streaming`.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions used on executors (Arrow UDFs) travel with the job by
# value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
