"""Spelling drift of port names across call rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.functions.unicode import nfc_strip, nfc_strip_fold

#: What describes an installation rather than a call.
INSTALLATION_COLUMNS = [
    "porto_atracacao", "apelido_instalacao", "complexo_portuario", "tipo_autoridade", "municipio", "uf", "sguf", "regiao_geografica",
]


def _spellings(calls: DataFrame) -> DataFrame:
    """Distinct (cdtup, porto_atracacao) with their row counts (pre-aggregated)."""
    return (
        calls.where(F.col("porto_atracacao").isNotNull())
        .groupBy("cdtup", "porto_atracacao")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def port_attribute_drift(calls: DataFrame) -> DataFrame:
    """Installations with more than one exact spelling, and spellings left after folding."""
    s = _spellings(calls).withColumn("folded", nfc_strip_fold("porto_atracacao"))
    return (
        s.groupBy("cdtup")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.count_distinct("folded").alias("canonical"),
        )
        .where(F.col("spellings") > 1)
    )


def normalize_port_names(calls: DataFrame) -> DataFrame:
    """Map every raw port-name spelling to one canonical cleaned form per installation.

    The canonical form is the cleaned form (NFC, outer spaces removed, case
    kept) carried by most rows, ties to the smallest in code-point order
    (UTF-8 byte order, which Spark's string ordering uses).
    """
    raw = (
        _spellings(calls.where(F.col("cdtup").isNotNull()))
        .withColumn("clean", nfc_strip("porto_atracacao"))
    )
    per_clean = raw.groupBy("cdtup", "clean").agg(F.sum("n").alias("rows"))
    best = per_clean.groupBy("cdtup").agg(F.max("rows").alias("_maxrows"))
    # Among cleaned forms with the top row count, take the smallest string.
    top = (
        per_clean.join(best.select("cdtup", "_maxrows"), on="cdtup")
        .where(F.col("rows") == F.col("_maxrows"))
        .groupBy("cdtup")
        .agg(F.min("clean").alias("canonical"))
    )
    return raw.join(top, on="cdtup").select("cdtup", "porto_atracacao", "canonical")


def installations(calls: DataFrame) -> DataFrame:
    """One row per installation code, each column of INSTALLATION_COLUMNS in its canonical form.

    Each column is settled on its own, as ``normalize_port_names`` does for port
    names; it is NULL if the installation has no value there.  Rows are counted
    by combination first, so only a few different ones per installation are
    cleaned and shuffled on.
    """
    combinations = calls.where("cdtup is not null").groupBy("cdtup", *INSTALLATION_COLUMNS).agg(F.count("*").alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in INSTALLATION_COLUMNS])
    spelled = (
        combinations.select("cdtup", "n", F.explode(values).alias("v"))
        .groupBy("cdtup", "v.attribute", "v.value").agg(F.sum("n").alias("n"))
    )
    counted = spelled.withColumn("clean", nfc_strip("value")).groupBy("cdtup", "attribute", "clean").agg(F.sum("n").alias("n"))
    ranked = F.when(F.col("clean").isNotNull(), F.struct(-F.col("n"), "clean"))
    return counted.groupBy("cdtup").agg(
        *[F.min(F.when(F.col("attribute") == c, ranked)).getField("clean").alias(c) for c in INSTALLATION_COLUMNS]
    )
