"""Export-listing jobs over a dataset folder (``export_listing``, ``load_ledger``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift import tables
from botsift.functions import dates
from botsift.operators import listing as L


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "export_listing")


def filter_keys_by_date(spark: SparkSession, root: str) -> DataFrame:
    return L.filter_keys_by_date(_listing(spark, root), dates.WINDOW_START, dates.WINDOW_END).select("key", "size")


def path_lineage(spark: SparkSession, root: str) -> DataFrame:
    return L.path_lineage(_listing(spark, root))


def manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    return L.manifest_summary(_listing(spark, root))


def plan_ingest(spark: SparkSession, root: str) -> DataFrame:
    return L.plan_ingest(_listing(spark, root), tables.load(spark, root, "load_ledger"))


def export_backlog(spark: SparkSession, root: str) -> DataFrame:
    return L.export_backlog(_listing(spark, root), tables.load(spark, root, "load_ledger"))
