"""Fact rules on small made-up rows, including odd ones."""

import datetime as dt

from portflow.operators.facts import berthing_fact, cargo_fact
from portflow.sources.tables import CALL_TIME_COLUMNS, CARGO_MOVE_COLUMNS, PORT_CALL_COLUMNS

MOVE_SCHEMA = (
    "id_carga bigint, id_atracacao bigint, origem string, destino string, cd_mercadoria string, "
    "tipo_operacao_carga string, carga_geral_acondicionamento string, conteiner_estado string, "
    "tipo_navegacao string, flag_autorizacao string, flag_cabotagem int, flag_longo_curso int, "
    "flag_offshore int, natureza_carga string, sentido string, teu string, qt_carga string, "
    "vl_peso_carga_bruta string, file_year int, loaded_at timestamp_ntz"
)
LINE_SCHEMA = "id_carga bigint, cd_mercadoria_conteinerizada string, vl_peso_carga_conteinerizada string, file_year int"


def _move(i, packaging):
    row = dict.fromkeys(CARGO_MOVE_COLUMNS)
    row.update(id_carga=i, cd_mercadoria="0100", carga_geral_acondicionamento=packaging,
               vl_peso_carga_bruta="90", file_year=2020)
    return tuple(row[c] for c in CARGO_MOVE_COLUMNS)


def test_cargo_rules(spark):
    moves = spark.createDataFrame(
        [_move(1, "Conteinerizada"), _move(2, "Conteinerizada"), _move(3, "Solta"), _move(4, "Solta"),
         _move(5, None), _move(6, "conteinerizada"), _move(None, "Conteinerizada")],
        MOVE_SCHEMA,
    )
    lines = spark.createDataFrame(
        [(1, "0201", "30", 2020), (1, "0901", "50", 2020), (4, "0201", "30", 2020),
         (4, "0901", "50", 2020), (None, "0999", "1", 2020)],
        LINE_SCHEMA,
    )
    got = sorted(
        (r.id_carga or -1, r.carga_conteinerizada, r.cd_mercadoria, r.peso_liquido)
        for r in cargo_fact(moves, lines).collect()
    )
    assert got == sorted([
        (1, True, "0201", "30"), (1, True, "0901", "50"), (2, True, None, None),
        (3, False, "0100", "90"), (4, False, "0100", "90"), (4, False, "0100", "90"),
        (5, False, "0100", "90"), (6, False, "0100", "90"), (-1, True, None, None),
    ])
    assert cargo_fact(moves, lines).columns[-3:] == ["carga_conteinerizada", "vl_peso_carga_conteinerizada", "peso_liquido"]


def _call(i, start, berth="01/01/2024 00:10:00"):
    row = dict.fromkeys(PORT_CALL_COLUMNS)
    row.update(id_atracacao=i, data_atracacao=berth, data_inicio_operacao=start, file_year=2024,
               loaded_at=dt.datetime(2025, 1, 1), berco=" Berço 1 ")
    return tuple(row[c] for c in PORT_CALL_COLUMNS)


def test_berthing_join_and_period(spark):
    calls = spark.createDataFrame(
        [_call(1, "01/01/2024 00:30:00", "31/12/2023 23:00:00"), _call(2, None), _call(2, None),
         _call(3, "invalid"), _call(None, "01/02/2024 00:00:00")],
        ", ".join(f"{c} {t}" for c, t in zip(PORT_CALL_COLUMNS, ["bigint"] + ["string"] * 14 + ["int", "int"] + ["string"] * 5 + ["int", "timestamp_ntz"])),
    )
    times = spark.createDataFrame(
        [(1, "1,00", None, None, None, None, "Valor Discrepante", 2024), (1, "2,00", None, None, None, None, "x", 2024),
         (None, "9", None, None, None, None, None, 2024)],
        ", ".join(f"{c} {'bigint' if c == 'id_atracacao' else 'int' if c == 'file_year' else 'string'}" for c in CALL_TIME_COLUMNS),
    )
    fact = berthing_fact(calls, times)
    assert len(fact.columns) == 29
    rows = fact.collect()
    assert len(rows) == 6
    one = [r for r in rows if r.id_atracacao == 1]
    assert {r.t_estadia for r in one} == {"Valor Discrepante", "x"}
    assert all(r.ano_inicio_operacao == 2024 and r.mes_inicio_operacao == "01" for r in one)
    assert all(r.berco == " Berço 1 " for r in rows)
    assert all(r.t_espera_atracacao is None for r in rows if r.id_atracacao != 1)
    assert [r.ano_inicio_operacao for r in rows if r.id_atracacao == 3] == [None]
