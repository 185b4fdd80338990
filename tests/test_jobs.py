"""Tests that compare every exact job with its reference SQL or the brute-force reference model."""

from __future__ import annotations

import json

import pytest

from millrace.cli import JOBS
from tests.model import ReferenceModel
from tests.support import SQL, assert_same_rows, collect_dicts

MODELLED_JOBS = [name for name in vars(ReferenceModel) if not name.startswith("_")]


@pytest.fixture(scope="session")
def model(data_dir):
    return ReferenceModel(data_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = duck.sql(SQL[name]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", MODELLED_JOBS)
def test_job_matches_reference_model(spark, data_dir, model, name):
    actual = collect_dicts(JOBS[name](spark, data_dir))
    for row in actual:
        if "record_json" in row:
            row["record_json"] = json.loads(row["record_json"])
    assert_same_rows(actual, getattr(model, name)())
