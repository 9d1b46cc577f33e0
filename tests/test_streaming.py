"""Streaming builds on small made-up batches, with a stop and restart between batches."""

import datetime as dt
import os
from collections import Counter

from portflow.operators.facts import cargo_fact
from portflow.sources.tables import CARGO_MOVE_COLUMNS
from portflow.streaming import keyed_join as kj
from portflow.streaming import totals

MOVE_SCHEMA = (
    "id_carga bigint, id_atracacao bigint, origem string, destino string, cd_mercadoria string, "
    "tipo_operacao_carga string, carga_geral_acondicionamento string, conteiner_estado string, "
    "tipo_navegacao string, flag_autorizacao string, flag_cabotagem int, flag_longo_curso int, "
    "flag_offshore int, natureza_carga string, sentido string, teu string, qt_carga string, "
    "vl_peso_carga_bruta string, file_year int, loaded_at timestamp_ntz"
)
LINE_SCHEMA = "id_carga bigint, cd_mercadoria_conteinerizada string, vl_peso_carga_conteinerizada string, file_year int"


def _move(i, code, weight, packaging, loaded):
    row = dict.fromkeys(CARGO_MOVE_COLUMNS)
    row.update(id_carga=i, cd_mercadoria=code, vl_peso_carga_bruta=weight,
               carga_geral_acondicionamento=packaging, file_year=2024, loaded_at=loaded)
    return tuple(row[c] for c in CARGO_MOVE_COLUMNS)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_totals_count_a_late_repeat_once(spark, scratch):
    src, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    jan, feb = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 3)
    a = _move(1, "0100", "10,50", "Solta", jan)
    batches = [[a, _move(2, "0100", "x", "Solta", jan)], [a, _move(3, "0200", "1,00", "Solta", feb)]]
    for rows in batches:
        spark.createDataFrame(rows, MOVE_SCHEMA).write.mode("append").parquet(src)
        _run(totals.start_monthly_cargo_totals(spark, src, state, lateness="60 days"))
    got = {(r.month_start, r.cd_mercadoria): (r.movements, str(r.gross_weight))
           for r in totals.read_monthly_totals(spark, state).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "0100"): (2, "10.50"),
        (dt.date(2024, 2, 1), "0200"): (1, "1.00"),
    }


def test_late_children_replace_the_unmatched_row(spark, scratch):
    pdir, cdir, root = (os.path.join(scratch, n) for n in ("p", "c", "state"))
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    moves = [_move(1, "0100", "90", "Conteinerizada", t0), _move(2, "0100", "90", "Solta", t0),
             _move(None, "0300", "5", "Solta", t0)]
    lines = [(1, "0201", "30", 2024), (1, "0901", "50", 2024), (None, "0999", "1", 2024)]
    # Round 1: movements only.  Round 2: their lines arrive.
    spark.createDataFrame(moves, MOVE_SCHEMA).write.mode("append").parquet(pdir)
    spark.createDataFrame([], LINE_SCHEMA).write.mode("append").parquet(cdir)
    _run(kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root))
    spark.createDataFrame(lines, LINE_SCHEMA).write.mode("append").parquet(cdir)
    _run(kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root))
    _run(kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root))

    m = spark.createDataFrame(moves, MOVE_SCHEMA)
    li = spark.createDataFrame(lines, LINE_SCHEMA)
    got = kj.read_joined(spark, kj.CARGO, root, m.schema, li.schema)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in cargo_fact(m, li).collect())
    assert got.count() == 4


def test_pairs_are_made_by_the_stream_join_with_state_on_disk(spark, scratch):
    pdir, cdir, root = (os.path.join(scratch, n) for n in ("p", "c", "state"))
    moves = [_move(i, "0100", "90", "Conteinerizada", dt.datetime(2024, 1, 1)) for i in (1, 1, 2)]
    spark.createDataFrame(moves, MOVE_SCHEMA).write.parquet(pdir)
    spark.createDataFrame([(1, "0201", "30", 2024)], LINE_SCHEMA).write.parquet(cdir)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root)
    _run(query)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    [state] = query.lastProgress.stateOperators
    assert state.operatorName == "symmetricHashJoin" and any("rocksdb" in name for name in state.customMetrics)


def test_a_partition_keeps_its_state_in_one_store(spark, scratch, monkeypatch):
    t0 = dt.datetime(2024, 1, 1)
    moves = spark.createDataFrame([_move(i, "0100", "90", "Conteinerizada", t0) for i in (1, 2)], MOVE_SCHEMA)
    lines = spark.createDataFrame([(1, "0201", "30", 2024)], LINE_SCHEMA)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stores(name, first_settings):
        pdir, cdir, root = (os.path.join(scratch, name, n) for n in ("p", "c", "state"))
        moves.write.parquet(pdir)
        lines.limit(0).write.parquet(cdir)
        with monkeypatch.context() as m:
            m.setattr(kj, "STATE_SETTINGS", kj.STATE_SETTINGS | first_settings)
            _run(kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root))
        lines.write.mode("append").parquet(cdir)
        query = kj.start_keyed_join(spark, kj.CARGO, pdir, cdir, root)
        _run(query)
        got = kj.read_joined(spark, kj.CARGO, root, moves.schema, lines.schema)
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in cargo_fact(moves, lines).collect())
        return query.lastProgress.stateOperators[0].numStateStoreInstances

    assert stores("new", {}) == partitions
    # A join that was begun with four stores for each partition goes on with them.
    assert stores("begun before", {"spark.sql.streaming.join.stateFormatVersion": "2"}) == 4 * partitions
