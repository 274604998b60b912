"""Tests for table declarations that persist across Spark sessions."""

from __future__ import annotations

import json

import pytest

from orderwake.plans import seeds
from orderwake.plans.catalog import Catalog, declare_table, drop_table
from tests.support.rows import values


def test_existing_and_new_sessions_see_new_messages(spark, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    topic = str(tmp_path / "routes")
    first_session = spark.newSession()
    declare_table(first_session, catalog_dir, "routes", "route", topic)
    declare_table(first_session, catalog_dir, "changes", "route", topic, full_log=True)
    assert first_session.sql("SELECT location, route, seq FROM routes").isEmpty()

    seeds.add_route(spark, "Pier", ["Ash"], topic)
    assert values(first_session.sql("SELECT * FROM routes"), "route") == [(["Ash"],)]
    Catalog(second_session := spark.newSession(), catalog_dir).open()
    seeds.add_route(spark, "Pier", ["Elm"], topic)
    for session in (first_session, second_session):
        assert values(session.sql("SELECT * FROM routes"), "route") == [(["Elm"],)]
        assert session.sql("SELECT * FROM changes").count() == 2


def test_drop_and_replace_preserve_topic_files(spark, tmp_path):
    catalog_dir = tmp_path / "catalog"
    topic = tmp_path / "couriers"
    session = spark.newSession()
    seeds.add_couriers(spark, ["Ada"], str(topic))
    original_files = sorted(topic.rglob("*"))
    for full_log in (True, False):
        declare_table(
            session, str(catalog_dir), "fleet", "courier", str(topic), full_log
        )
    (metadata,) = json.loads(max(catalog_dir.glob("*.json")).read_text())
    assert (
        metadata["key"] == ["bunnyName"]
        and metadata["columns"]["eventTime"] == "timestamp"
    )

    drop_table(session, str(catalog_dir), "fleet")
    assert not Catalog(
        spark, str(catalog_dir)
    ).tables() and not session.catalog.tableExists("fleet")
    assert sorted(topic.rglob("*")) == original_files
    with pytest.raises(ValueError, match="no table fleet"):
        drop_table(session, str(catalog_dir), "fleet")
