"""The end-to-end jobs: raw yearly files or archives to silver text and warehouse.

* ``raw_years_to_silver``  -- newest n year folders of raw files -> both facts
  -> silver ';' text datasets.
* ``silver_to_warehouse``  -- berthing silver dataset -> whole-file checks ->
  outlier marker to NULL -> declared-length check -> atomic table replace.
* ``archives_to_warehouse`` -- landed archives -> landing by year -> both facts
  -> silver -> warehouse, i.e. the whole job as one Spark application.

Every intermediate result that is reused (unpacked archives, split records,
silver datasets) is written once to the shared work folder and read back, so
retries and lost executors never re-run the unpacking or parsing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.text import sentinel_to_null
from portflow.operators import facts
from portflow.operators.quality import DECLARED_TEXT_LENGTHS, conform_types
from portflow.plans.archives import FILE_ROWS_PER_BATCH, land_archives, stage
from portflow.session import landing_folder, work_folder
from portflow.sinks import jdbc
from portflow.sinks.delimited import read_delimited, write_delimited
from portflow.sinks.landing import read_landed
from portflow.sources import delimited as dl
from portflow.sources import members as mb
from portflow.sources.tables import CARGO_MOVE_COLUMNS, landing_archives

WAREHOUSE_URL_KEY = "spark.portflow.warehouse.url"
WAREHOUSE_TABLE_KEY = "spark.portflow.warehouse.table"
WAREHOUSE_DRIVER_KEY = "spark.portflow.warehouse.driver"
# Local default: an embedded in-memory database visible only to this JVM.
LOCAL_WAREHOUSE_URL = "jdbc:derby:memory:portflow_warehouse;create=true"
LOCAL_WAREHOUSE_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


class NothingReadable(jdbc.PublishError):
    """No file to build the table from was accepted; the warehouse is as it was."""


@dataclass
class Warehouse:
    url: str
    table: str = "berthing_fact"
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession, default_table: str = "berthing_fact") -> "Warehouse":
        url = spark.conf.get(WAREHOUSE_URL_KEY, None) or LOCAL_WAREHOUSE_URL
        table = spark.conf.get(WAREHOUSE_TABLE_KEY, None) or default_table
        driver = spark.conf.get(WAREHOUSE_DRIVER_KEY, None)
        if driver is None and url == LOCAL_WAREHOUSE_URL:
            driver = LOCAL_WAREHOUSE_DRIVER
            _quiet_local_database_log(spark)
        return cls(url, table, {"driver": driver} if driver else {})


def _quiet_local_database_log(spark: SparkSession) -> None:
    """Send the embedded database's log to the run's scratch area, not the working folder."""
    system = spark.sparkContext._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") or system.getProperty("derby.system.home"):
        return
    root = work_folder(spark, "local-warehouse")
    local = root[len("file:"):] if root.startswith("file:") else root
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
        system.setProperty("derby.stream.error.file", os.path.join(local, "derby.log"))


# -- typing of text rows ----------------------------------------------------

def typed_calls(calls_text: DataFrame) -> DataFrame:
    """Call rows read as text with the id and the two flags typed."""
    return (
        calls_text.withColumn("id_atracacao", F.col("id_atracacao").try_cast("bigint"))
        .withColumn("nacionalidade_armador", F.col("nacionalidade_armador").try_cast("int"))
        .withColumn("flag_mc_operacao", F.col("flag_mc_operacao").try_cast("int"))
    )


def typed_times(times_text: DataFrame) -> DataFrame:
    """Duration rows read as text with the call id typed."""
    return times_text.withColumn("id_atracacao", F.col("id_atracacao").try_cast("bigint"))


def typed_moves(moves_text: DataFrame) -> DataFrame:
    """Movement rows read as text with ids, flags and landing time typed, in table order."""
    out = moves_text
    out = out.withColumn("id_carga", F.col("id_carga").try_cast("bigint"))
    out = out.withColumn("id_atracacao", F.col("id_atracacao").try_cast("bigint"))
    for c in ("flag_cabotagem", "flag_longo_curso", "flag_offshore"):
        out = out.withColumn(c, F.col(c).try_cast("int"))
    if "loaded_at" not in out.columns:
        out = out.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    else:
        out = out.withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp_ntz"))
    return out.select(*CARGO_MOVE_COLUMNS)


def typed_lines(lines_text: DataFrame) -> DataFrame:
    """Container lines read as text with the movement id typed."""
    return lines_text.withColumn("id_carga", F.col("id_carga").try_cast("bigint"))


def typed_berthing_fact(text_fact: DataFrame) -> DataFrame:
    """Berthing fact read back from text: ids, dates, year and flags typed."""
    cols = []
    for name in facts.BERTHING_FACT_COLUMNS:
        c = F.col(name)
        if name == "id_atracacao":
            c = c.try_cast("bigint")
        elif name.startswith("data_"):
            c = c.try_cast("timestamp_ntz")
        elif name in ("ano_inicio_operacao", "nacionalidade_armador", "flag_mc_operacao"):
            c = c.try_cast("int")
        cols.append(c.alias(name))
    return text_fact.select(*cols)


# -- silver ------------------------------------------------------------------

def write_silver(berthing: DataFrame, cargo: DataFrame, silver_root: str) -> tuple[str, str]:
    """Write both facts as silver text datasets under ``silver_root``; returns their paths."""
    b = os.path.join(silver_root, "berthing_fact")
    c = os.path.join(silver_root, "cargo_fact")
    write_delimited(berthing, b)
    write_delimited(cargo, c)
    return b, c


def raw_years_to_silver(
    spark: SparkSession, raw_root: str, silver_root: str, n: int = 3
) -> DataFrame:
    """Newest ``n`` year folders -> berthing and cargo facts -> silver; returns berthing silver."""
    years = dl.newest_years(dl.list_year_folders(spark, raw_root), n)
    calls = typed_calls(dl.scan_subject_years(spark, raw_root, "Atracacao", years))
    times = typed_times(dl.scan_subject_years(spark, raw_root, "TemposAtracacao", years))
    moves = typed_moves(dl.scan_subject_years(spark, raw_root, "Carga", years))
    lines = typed_lines(dl.scan_subject_years(spark, raw_root, "Carga_Conteinerizada", years))
    b, _ = write_silver(facts.berthing_fact(calls, times), facts.cargo_fact(moves, lines), silver_root)
    schema = ", ".join(f"`{c}` string" for c in facts.BERTHING_FACT_COLUMNS)
    return read_delimited(spark, b, schema)


# -- warehouse ---------------------------------------------------------------

@dataclass
class LoadResult:
    published: bool
    rejects: DataFrame
    table: DataFrame | None


def silver_to_warehouse(
    spark: SparkSession,
    silver_dir: str,
    warehouse: Warehouse,
    rejects_dir: str | None = None,
    before_publish=None,
    too_long: str = "widen",
    violations_dir: str | None = None,
) -> LoadResult:
    """Load the berthing silver dataset into the warehouse table, atomically.

    Files that are not valid UTF-8 or hold a record of the wrong field count
    are skipped whole and reported.  If no file is accepted nothing is
    written.  The outlier marker becomes NULL, declared text lengths are
    checked before loading, and the table is replaced in one transaction.
    """
    # Split every part file once (Python tasks) and reuse the staged result for
    # the rejects report, the accepted-file guard and the load itself.
    split = stage(
        mb.split_records(dl.scan_part_files(spark, silver_dir)),
        os.path.join(work_folder(spark, "silver-split"), "records"),
        arrow_rows=FILE_ROWS_PER_BATCH,
    )
    records = split.where(F.col("status") == "record")
    rejects = split.where(F.col("status") == "rejected").select(F.col("archive_path").alias("path"), "reason")
    if rejects_dir:
        rejects.write.mode("overwrite").parquet(rejects_dir)
        rejects = spark.read.parquet(rejects_dir)
    if split.where(F.col("status") == "accepted").limit(1).count() == 0:
        return LoadResult(False, rejects, None)
    fact = typed_berthing_fact(dl.align_by_header(records, facts.BERTHING_FACT_COLUMNS))
    publish_berthing_fact(
        fact, warehouse, before_publish=before_publish, too_long=too_long,
        violations_dir=violations_dir, stage_dir=os.path.join(work_folder(spark, "silver-load"), "clean"),
    )
    return LoadResult(True, rejects, jdbc.read_table(spark, warehouse.url, warehouse.table, warehouse.properties))


def publish_berthing_fact(
    fact: DataFrame, warehouse: Warehouse, before_publish=None, too_long: str = "fail",
    violations_dir: str | None = None, stage_dir: str | None = None,
) -> None:
    """Marker to NULL, declared lengths checked, then one atomic table replace.

    With ``violations_dir`` every value longer than its declared length is
    written there (one row per fact row and column) before loading.  With
    ``stage_dir`` the cleaned fact is written once as Parquet and the length
    checks and the load read that, instead of recomputing the fact per pass.
    """
    clean = sentinel_to_null(fact)
    if stage_dir:
        clean = stage(clean, stage_dir)
    if violations_dir:
        conform_types(clean).write.mode("overwrite").parquet(violations_dir)
    jdbc.replace_table_atomic(
        clean,
        warehouse.url,
        warehouse.table,
        warehouse.properties,
        text_lengths=DECLARED_TEXT_LENGTHS,
        before_publish=before_publish,
        too_long=too_long,
    )


def current_table(spark: SparkSession, warehouse: Warehouse, empty_like: DataFrame) -> DataFrame:
    """The warehouse table as it now is; an empty frame shaped like ``empty_like`` if absent."""
    if jdbc.table_exists(spark, warehouse.url, warehouse.table, warehouse.properties):
        return jdbc.read_table(spark, warehouse.url, warehouse.table, warehouse.properties)
    return empty_like.limit(0)


def jdbc_replace_atomic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned berthing fact atomically and read the table back.

    Columns with values beyond their declared length get a longer type.  Any
    failure raises and leaves the previous table as it was.
    """
    from portflow.plans.analytics import berthing_fact

    wh = Warehouse.from_session(spark, "berthing_fact_replaced")
    fact = sentinel_to_null(berthing_fact(spark, tables_dir))
    publish_berthing_fact(
        fact, wh, too_long="widen", stage_dir=os.path.join(work_folder(spark, "berthing-load"), "clean")
    )
    return jdbc.read_table(spark, wh.url, wh.table, wh.properties)


def publish_facts(berthing: DataFrame, cargo: DataFrame, warehouse: Warehouse, root: str, cargo_table: str, before_publish=None) -> None:
    """Replaces the tables of both facts in one step, outlier markers as NULL.

    Each fact is computed once, written under ``root``, and its columns are
    declared long enough for its longest values.
    """
    tables = {}
    for name, fact in ((warehouse.table, berthing), (cargo_table, cargo)):
        clean = stage(sentinel_to_null(fact), os.path.join(root, name))
        tables[name] = jdbc.Table(clean, jdbc.longest_texts(clean))
    jdbc.replace_tables_atomic(tables, warehouse.url, warehouse.properties, before_publish=before_publish)


def facts_to_warehouse(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, cargo_table: str = "cargo_fact", before_publish=None
) -> DataFrame:
    """Publishes the berthing fact and the typed cargo fact together; returns the cargo table.

    Readers of the warehouse see both old tables or both new ones.
    """
    from portflow.plans.analytics import berthing_fact, typed_cargo_fact

    wh = warehouse or Warehouse.from_session(spark, "berthing_fact_with_cargo")
    publish_facts(
        berthing_fact(spark, tables_dir), typed_cargo_fact(spark, tables_dir), wh, work_folder(spark, "facts-load"), cargo_table, before_publish
    )
    return jdbc.read_table(spark, wh.url, cargo_table, wh.properties)


# -- the whole job -----------------------------------------------------------

def facts_from_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Berthing and cargo facts from split subject-file records."""
    calls = typed_calls(mb.subject_rows(records, "Atracacao"))
    times = typed_times(mb.subject_rows(records, "TemposAtracacao"))
    moves = typed_moves(mb.subject_rows(records, "Carga").withColumn("file_year", F.col("file_year")))
    lines = typed_lines(mb.subject_rows(records, "Carga_Conteinerizada"))
    return facts.berthing_fact(calls, times), facts.cargo_fact(moves, lines)


def publish_landed(spark: SparkSession, landed_dir: str, root: str, wh: Warehouse) -> DataFrame:
    """Builds both facts from everything landed, publishes the berthing fact and returns the file records.

    Silver datasets and the reports of rejected files and long values are written under ``root``.
    """
    records = stage(
        mb.split_records(read_landed(spark, landed_dir)).withColumn("subject", mb.member_subject("member")),
        os.path.join(root, "records"),
        arrow_rows=FILE_ROWS_PER_BATCH,
    )
    records.where(F.col("status") == "rejected").select(
        "archive_path", "member", "year", "reason"
    ).write.mode("overwrite").parquet(os.path.join(root, "file_rejects"))
    if records.where(mb.accepted_berthing_file()).isEmpty():
        raise NothingReadable("no readable berthing file landed; warehouse left unchanged")
    berthing, cargo = facts_from_records(records)
    silver_b, _ = write_silver(berthing, cargo, os.path.join(root, "silver"))
    # The silver just written is well-formed by construction, so it is read
    # back with Spark's CSV reader and the fact's schema (no Python pass).
    published = read_delimited(spark, silver_b, berthing.schema)
    publish_berthing_fact(
        published, wh, too_long="widen", violations_dir=os.path.join(root, "length_violations"),
        stage_dir=os.path.join(root, "clean"),
    )
    return records


def published_calls(records: DataFrame) -> DataFrame:
    """(file_year, calls): how many rows of the published berthing fact stem from each year's file of calls."""
    calls, times = typed_calls(mb.subject_rows(records, "Atracacao")), typed_times(mb.subject_rows(records, "TemposAtracacao"))
    rows = calls.select("id_atracacao", "file_year").join(times.select("id_atracacao"), "id_atracacao", "left")
    return rows.groupBy("file_year").agg(F.count("*").alias("calls"))


def archives_to_warehouse(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Archives -> landed years -> facts -> silver -> warehouse; returns the table.

    Files are landed in the folder that ``spark.portflow.landing.dir`` names.  It
    lasts between runs, so years that a run does not bring stay in the table.
    Without the setting every run starts from an empty folder.
    """
    wh = warehouse or Warehouse.from_session(spark)
    root = work_dir or work_folder(spark, "archives-to-warehouse")
    landed_dir = landing_folder(spark, root)
    land_archives(
        landing_archives(spark, tables_dir),
        landed_dir,
        os.path.join(root, "archive_rejects"),
        os.path.join(root, "expanded"),
    )
    publish_landed(spark, landed_dir, root, wh)
    return jdbc.read_table(spark, wh.url, wh.table, wh.properties)


def refresh_warehouse_by_delivery(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None, landed_dir: str | None = None
) -> DataFrame:
    """Lands the archives of one calendar year of delivery after another and republishes each time.

    Returns a row for each run and year landed by then: the archive the year
    holds, whether this run landed it, and how many table rows stem from it.
    """
    wh = warehouse or Warehouse.from_session(spark, "berthing_fact_refreshed")
    root = work_folder(spark, "refresh")
    landed_dir = landed_dir or os.path.join(root, "landed")
    archives = landing_archives(spark, tables_dir)
    delivered = F.year("modified_at")
    report = None
    for run in sorted(row[0] for row in archives.select(delivered).distinct().collect()):
        own = os.path.join(root, str(run))
        brought = archives.where(delivered == run)
        land_archives(brought, landed_dir, os.path.join(own, "archive_rejects"), os.path.join(own, "expanded"))
        years = read_landed(spark, landed_dir).select("year", "archive_path").distinct()
        try:
            records = publish_landed(spark, landed_dir, own, wh)
        except NothingReadable:
            records = stage(mb.split_records(read_landed(spark, landed_dir).limit(0)), os.path.join(own, "no-records"))
        counts = published_calls(records).withColumnRenamed("file_year", "year")
        held = years.join(counts, "year", "left").join(
            brought.select("archive_path", F.lit(True).alias("new")).distinct(), "archive_path", "left"
        )
        rows = stage(
            held.select(
                F.lit(run).alias("run"), F.col("year").cast("int").alias("year"), "archive_path",
                F.coalesce("new", F.lit(False)).alias("replaced"), F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
            ),
            os.path.join(own, "report"),
        )
        report = rows if report is None else report.union(rows)
    return report


# -- silver round trip and current-state merge ------------------------------

def write_cargo_fact_text(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the cargo fact as ';' UTF-8 text (replacing the folder) and read it back typed."""
    from portflow.plans.analytics import cargo_fact

    fact = cargo_fact(spark, tables_dir)
    path = target or work_folder(spark, "cargo-fact-text")
    write_delimited(fact, path)
    return read_delimited(spark, path, fact.schema)


def deliveries(rows: DataFrame, cutoffs: list[str], time_col: str = "loaded_at") -> list[DataFrame]:
    """Split rows into consecutive deliveries at the given ``time_col`` cutoffs."""
    bounds = [None, *cutoffs, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(time_col) >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col(time_col) < F.lit(hi).cast("timestamp_ntz"))
        out.append(rows.where(cond))
    return out


def upsert_berthing_fact(
    spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = ("2022-01-01",),
    table_dir: str | None = None,
) -> DataFrame:
    """Merge the call deliveries (split at ``cutoffs`` by loaded_at) into a current call table."""
    from portflow.sinks.merge import merge_batch, read_current
    from portflow.sources.tables import port_calls

    target = table_dir or work_folder(spark, "current-calls")
    for batch in deliveries(port_calls(spark, tables_dir), list(cutoffs)):
        merge_batch(spark, target, batch)
    return read_current(spark, target)


# -- warehouse steps on their own -------------------------------------------

def jdbc_create_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty warehouse table that can hold every row of the berthing fact.

    Text columns have their declared length, or that of their longest value if it is longer.
    """
    from portflow.plans.analytics import berthing_fact

    wh = Warehouse.from_session(spark, "berthing_fact_created")
    fact = berthing_fact(spark, tables_dir)
    lengths = {name: max(longest, DECLARED_TEXT_LENGTHS.get(name, 0)) for name, longest in jdbc.longest_texts(fact).items()}
    jdbc.create_table(spark, wh.url, wh.table, fact.schema, wh.properties, lengths)
    return jdbc.read_table(spark, wh.url, wh.table, wh.properties)


def jdbc_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table sized for the cleaned berthing fact and append every row to it.

    Declared lengths too short for the data are widened to the longest value
    (and reported by ``conform_types``), so the append never cuts text.
    """
    from portflow.plans.analytics import berthing_fact

    wh = Warehouse.from_session(spark, "berthing_fact_appended")
    fact = sentinel_to_null(berthing_fact(spark, tables_dir))
    lengths = dict(DECLARED_TEXT_LENGTHS)
    for name, longest in jdbc.length_violations(fact, lengths):
        lengths[name] = longest
    jdbc.create_table(spark, wh.url, wh.table, fact.schema, wh.properties, lengths)
    jdbc.append_rows(fact, wh.url, wh.table, wh.properties)
    return jdbc.read_table(spark, wh.url, wh.table, wh.properties)
