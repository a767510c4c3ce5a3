"""The command line runs a named query and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from callgrid.__main__ import main, resolve
from callgrid.plans import calls


def test_cli_writes_the_query_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/busiest"
    main(["calls.busiest_minutes", sf001, out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, calls.busiest_minutes(spark, sf001).collect()))


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        resolve("calls.no_such_query")
    with pytest.raises(SystemExit):
        resolve("busiest_minutes")
