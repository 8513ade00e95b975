"""Listing and registering the tables of a folder."""

from __future__ import annotations

from conftest import data_dir
from runledger.sources import tables


def test_listing_through_spark_matches_local_listing(spark):
    folder = data_dir("sf0.001")
    assert tables.parquet_names(f"file://{folder}", spark) == tables.parquet_names(folder)


def test_registered_tables_resolve_like_catalog_tables(spark):
    folder = data_dir("sf0.001")
    names = tables.register_folder(spark, folder, ["region", "nation"])
    assert names == ["region", "nation"]
    assert spark.read.table("REGION").count() == 5
    assert spark.read.table("default.nation").count() == 25
    tables.register_folder(spark, folder, ["region"])
    assert spark.read.table("region").count() == 5
