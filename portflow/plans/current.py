"""Lasting tables of current calls and distinct cargo movements, the common base of cargo reports.

Both take in deliveries of any size and rewrite only the parts that a delivery
touches (see ``sinks.merge``).  They keep the text as delivered, because it
decides which version of a call is the latest and which movements repeat; types
are given on reading.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portflow.functions.dates import parse_day_first
from portflow.operators.cargo_analytics import typed_cargo_fact, with_call
from portflow.plans.pipeline import deliveries
from portflow.session import work_folder
from portflow.sinks.merge import merge_batch, read_current
from portflow.sources.tables import CALL_DATE_COLUMNS, CARGO_MOVE_COLUMNS, cargo_moves, port_calls


def take_in(spark: SparkSession, root: str, calls: DataFrame | None = None, moves: DataFrame | None = None) -> None:
    """Merges a delivery of calls, movements or both into the tables under ``root``."""
    if calls is not None:
        merge_batch(spark, os.path.join(root, "calls"), calls)
    if moves is not None:
        merge_batch(spark, os.path.join(root, "moves"), moves.select(*CARGO_MOVE_COLUMNS), key="id_carga", combine=DataFrame.distinct)


def report(spark: SparkSession, root: str, cargo_report: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A report of ``operators.cargo_analytics`` on (movements, calls), from the tables under ``root``."""
    return cargo_report(read_current(spark, os.path.join(root, "moves")), read_current(spark, os.path.join(root, "calls")))


def moves_with_calls(moves: DataFrame, calls: DataFrame) -> DataFrame:
    """Typed movements, each with the installation, berth and dates of its call as it is known now."""
    dates = {c: parse_day_first(c) for c in CALL_DATE_COLUMNS}
    return with_call(typed_cargo_fact(moves), calls, "cdtup", "id_berco", *CALL_DATE_COLUMNS).withColumns(dates)


def current_port_tables(
    spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = ("2022-01-01",), root: str | None = None
) -> DataFrame:
    """Takes in all calls and movements, delivery by delivery (split at ``cutoffs`` by loaded_at), and joins the tables."""
    target = root or work_folder(spark, "current-tables")
    batches = [deliveries(table(spark, tables_dir), list(cutoffs)) for table in (port_calls, cargo_moves)]
    for calls, moves in zip(*batches):
        take_in(spark, target, calls, moves)
    return report(spark, target, moves_with_calls)
