import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from talentflow.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("talentflow-tests")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "4"}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="talentflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def page_rows(pages):
    """Landed-page rows from (file_name, body) pairs; bodies may be Python
    objects (dumped to JSON) or raw text."""
    import datetime as dt
    rows = []
    for i, (name, body) in enumerate(pages):
        text = body if isinstance(body, str) else json.dumps(body, indent=2)
        rows.append((name, dt.date(2026, 10, 5), dt.datetime(2026, 10, 5, 8, 0, i), "data engineer", "gb", 1, 50, text))
    return rows


PAGE_SCHEMA = ("file_name string, pull_date date, fetched_at timestamp, query_term string, country_code string, "
               "page_number int, results_per_page int, body string")


@pytest.fixture
def make_pages(spark):
    def make(pages):
        return spark.createDataFrame(page_rows(pages), PAGE_SCHEMA)
    return make


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="talentflow-work-")
