"""Current calls and distinct movements, kept over many deliveries."""

import os

import pytest

from portflow.operators.cargo_analytics import monthly_port_throughput
from portflow.plans import analytics_sql as S
from portflow.plans.current import current_port_tables, moves_with_calls, report, take_in
from portflow.sources.tables import cargo_moves, port_calls
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_tables_match_reference_sql_however_rows_arrive(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    root = os.path.join(scratch, "one")
    assert_same_rows(current_port_tables(spark, tables, root=root), duck(tables), S.CURRENT_PORT_TABLES_SQL)
    assert_same_rows(report(spark, root, monthly_port_throughput), duck(tables), S.MONTHLY_PORT_THROUGHPUT_SQL)
    # Movements first, calls in two parts with the newer one first, one delivery twice.
    root, calls, moves = os.path.join(scratch, "two"), port_calls(spark, tables), cargo_moves(spark, tables)
    take_in(spark, root, moves=moves)
    for part in ("loaded_at >= '2021-01-01'", "loaded_at < '2021-01-01'"):
        take_in(spark, root, calls.where(part), moves.where(part))
    assert_same_rows(report(spark, root, moves_with_calls), duck(tables), S.CURRENT_PORT_TABLES_SQL)
