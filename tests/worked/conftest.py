"""Shared fixtures: each test module declares its inputs in ``TABLES`` and runs jobs with ``run``."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from safralake.storage import materialize
from tests.support import make_source
from tests.worked.rows import JOBS


@pytest.fixture(scope="module")
def source(request, tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("worked"), **request.module.TABLES)


@pytest.fixture(scope="module")
def run(spark, source) -> Callable[..., DataFrame]:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return lambda name, **options: materialize(JOBS[name](session, source, **options))
