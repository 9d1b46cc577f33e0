"""Port-name normalisation against Python's unicodedata."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from portflow.operators.names import INSTALLATION_COLUMNS, normalize_port_names, port_attribute_drift
from portflow.plans.analytics import berthing_fact
from portflow.plans.star import berthing_star_schema
from portflow.sources.tables import port_calls


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_match_brute_force(spark, data_root, folder):
    calls = port_calls(spark, os.path.join(data_root, folder))
    rows = [(r.cdtup, r.porto_atracacao) for r in calls.select("cdtup", "porto_atracacao").collect()]
    by_cdtup = {}
    for c, p in rows:
        if p is not None:
            by_cdtup.setdefault(c, []).append(p)
    drift = {}
    for c, ps in by_cdtup.items():
        exact = set(ps)
        folded = {unicodedata.normalize("NFC", p).strip().casefold() for p in exact}
        if len(exact) > 1:
            drift[c] = (len(exact), len(folded))
    got = {r.cdtup: (r.spellings, r.canonical) for r in port_attribute_drift(calls).collect()}
    assert got == drift

    expected = {}
    for c, ps in by_cdtup.items():
        if c is None:
            continue
        counts = Counter(unicodedata.normalize("NFC", p).strip() for p in ps)
        top = max(counts.values())
        canon = min(k for k, v in counts.items() if v == top)
        for p in set(ps):
            expected[(c, p)] = canon
    got = {(r.cdtup, r.porto_atracacao): r.canonical for r in normalize_port_names(calls).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_star_names_each_installation_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    counts = defaultdict(Counter)
    for row in port_calls(spark, tables).where("cdtup is not null").select("cdtup", *INSTALLATION_COLUMNS).collect():
        for column in INSTALLATION_COLUMNS:
            if row[column] is not None:
                counts[row.cdtup, column][unicodedata.normalize("NFC", row[column]).strip()] += 1
    name = {key: min(found, key=lambda v: (-found[v], v)) for key, found in counts.items()}
    fact = berthing_fact(spark, tables)
    want = Counter(
        tuple(name.get((row.cdtup, c)) if c in INSTALLATION_COLUMNS else row[c] for c in fact.columns) for row in fact.collect()
    )
    star = berthing_star_schema(spark, tables)
    assert star.columns == fact.columns and Counter(map(tuple, star.collect())) == want
