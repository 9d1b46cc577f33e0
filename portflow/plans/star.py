"""The berthing fact as a star: a table of installations beside a slim table of berthings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portflow.operators.names import INSTALLATION_COLUMNS, installations
from portflow.plans.analytics import berthing_fact
from portflow.session import work_folder
from portflow.sources.tables import port_calls


def berthing_star_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Writes both tables under ``root`` and returns them joined: the berthing fact with one name for each installation."""
    target = root or work_folder(spark, "berthing-star")
    fact = berthing_fact(spark, tables_dir)
    paths = {name: os.path.join(target, name) for name in ("installations", "berthings")}
    installations(port_calls(spark, tables_dir)).write.parquet(paths["installations"])
    fact.drop(*INSTALLATION_COLUMNS).write.parquet(paths["berthings"])
    return spark.read.parquet(paths["berthings"]).join(spark.read.parquet(paths["installations"]), "cdtup", "left").select(*fact.columns)
