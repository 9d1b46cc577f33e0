"""Removal of lines that many sites share, with DataFrame functions only.

How many sites carry a line is first estimated by a HyperLogLog sketch per line
hash.  Sketches are small, merge during aggregation and keep popular lines from
moving row by row.  Only lines near the threshold are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import staged

#: Relative error of the sketches: 64 registers each.
SKETCH_ERROR = 0.15
#: Estimates between the threshold divided and multiplied by these are counted exactly.
BAND = (3.0, 2.0)


def _line_key(line: Column) -> Column:
    """96 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_id, first_text) of lines found on at least ``min_sites`` sites.

    ``lines`` has columns doc_id, text_key (a hash of the document's text), site
    and line (any groupable type).  The first document is the one with the
    smallest id.
    """
    spread = lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("about"),
        F.min("doc_id").alias("first_id"),
        F.min_by("text_key", "doc_id").alias("first_text"),
    )
    spread = staged(spread.filter(F.col("about") >= min_sites / BAND[0]).filter("about > 1"), "line-spread")
    near = spread.filter(F.col("about") < min_sites * BAND[1])
    exact = lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
    exact = exact.groupBy("line").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites)
    found = spread.filter(F.col("about") >= min_sites * BAND[1]).union(near.join(exact, "line", "left_semi").select(*near.columns))
    return found.drop("about")


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without some lines, given by their rising positions after a leading -1.

    What lies between two dropped lines is taken over in one piece, so the work
    grows with the number of lines, not with its square.
    """

    def rest(lines: Column) -> Column:
        def piece(at: Column, i: Column) -> Column:
            return F.slice(lines, at + 2, F.coalesce(F.get(dropped, i + 1), F.size(lines)) - at - 1)

        return F.array_join(F.flatten(F.transform(dropped, piece)), "\n")

    # The one-element array has the text split once, not once for each piece.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def drop_shared_lines(
    docs: DataFrame,
    min_sites: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """``docs`` with its columns, without the lines that ``min_sites`` sites or more share.

    The document with the smallest id keeps such a line, so no line vanishes
    from the corpus.  Documents with exactly that document's text keep it as well:
    equal texts stay equal, for document-level deduplication.  All others lose the
    line, however much of their text it makes up.  Every row stays, if need be with
    an empty text.
    Lines are split at line feeds and compared byte for byte; blank lines always
    stay.  A null site counts as one site, null texts stay null, rows with a null
    id stay unchanged.  If there is an integer column ``n_chars``, it is brought
    up to date.
    """
    text = F.col(text_column)
    keyed = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(text).alias("text_key"),
        text.alias("whole"),
    )
    cut = keyed.select("doc_id", "site", "text_key", F.posexplode(F.split("whole", "\n")).alias("at", "own")).filter(F.trim("own") != "")
    lines = staged(cut.select("doc_id", "site", "text_key", "at", _line_key(F.col("own")).alias("line")), "line-keys")
    shared = widespread_lines(lines, min_sites)
    hits = lines.withColumn("place", F.xxhash64("line")).join(shared.withColumn("place", F.xxhash64("line")), ["place", "line"])
    drops = (
        hits.filter((F.col("doc_id") != F.col("first_id")) & (F.col("text_key") != F.col("first_text")))
        .repartition("doc_id", "text_key")
        .groupBy(F.col("doc_id").alias("shared_lines_id"), F.col("text_key").alias("shared_lines_text"))
        .agg(F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("at"))).alias("shared_lines"))
    )
    drops = staged(drops, "shared-lines")
    changed = F.when(drops["shared_lines"].isNotNull(), _without(text, drops["shared_lines"])).otherwise(text)
    # The drops grow with the corpus, so one plan for every size: a sort-merge join, never a broadcast.
    same = (docs[id_column] == drops["shared_lines_id"]) & (F.xxhash64(docs[text_column]) == drops["shared_lines_text"])
    joined = docs.join(drops.hint("merge"), same, "left")
    columns = [changed.alias(c) if c == text_column else docs[c] for c in docs.columns]
    out = joined.select(*columns)
    return out.withColumn("n_chars", F.length(text_column).cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out
