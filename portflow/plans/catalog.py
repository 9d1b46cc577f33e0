"""Jobs over saved catalog pages: offered years, links, manifest, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portflow.sources import catalog as cat
from portflow.sources.tables import catalog_pages


def catalog_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years offered by each saved page's last drop-down, in page order."""
    return cat.catalog_years(catalog_pages(spark, tables_dir))


def catalog_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of each saved page with position, visible text and absolute address."""
    return cat.catalog_links(catalog_pages(spark, tables_dir))


def download_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offered year, the first 'clique aqui.' link pointing to txt/<year>.zip."""
    return cat.download_manifest(catalog_pages(spark, tables_dir))


def catalog_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and offered year, how many valid download links the page carries."""
    return cat.catalog_year_coverage(catalog_pages(spark, tables_dir))
