"""Query tests and helpers for the sample, edge-case (including hot keys) and empty datasets."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pytest

from orderwake.queries import (
    couriers,
    dispatch,
    routes,
)
from orderwake.queries.listing import QUERIES

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def result_of(ahead, spark, slicing, data_dirs):
    def run_query(query, data):
        session = slicing if data == "awkward" else spark.newSession()
        return query(session, data_dirs[data]).toArrow()

    return ahead("result_of", run_query)


def column_types(table):
    def normalise_type(data_type):
        if pa.types.is_list(data_type):
            return [normalise_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: normalise_type(field.type) for field in table.schema}


def test_docs_list_every_query_once():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == sorted(QUERIES)
