"""Jobs over a folder of subject tables: facts, analytics, quality reports, a model.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
subject tables as ``<name>.parquet`` and returns a lazy DataFrame over the
whole tables.  Calls are taken at their latest delivered version wherever a
job speaks of "the call" (see ``operators.versions``); cargo measures count
each distinct movement line once, because exact repeats are delivery noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portflow.operators import call_analytics as ca
from portflow.operators import cargo_analytics as cg
from portflow.operators import facts, intervals, names, quality, queues, sketches, vintages
from portflow.operators.versions import latest_calls, revision_history
from portflow.sources import tables as t


# -- facts ------------------------------------------------------------------

def berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29-column berthing fact: every call row with its durations, dates parsed
    zone-less and the year and month of operation start (the fact's period)."""
    return facts.berthing_fact(t.port_calls(spark, tables_dir), t.call_times(spark, tables_dir))


def cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo movements with container flag, detail weight, net weight and the
    commodity resolved from the container line; one row per movement and line."""
    return facts.cargo_fact(t.cargo_moves(spark, tables_dir), t.container_lines(spark, tables_dir))


def typed_cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cargo fact with decimal-comma weights as decimals and TEU / quantity as
    integers, so it can be summed; malformed values become NULL."""
    return cg.typed_cargo_fact(cargo_fact(spark, tables_dir))


def current_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every call id (the current call table)."""
    return latest_calls(t.port_calls(spark, tables_dir))


def call_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every call: what it said, when it held and which columns a revision changed."""
    return revision_history(t.port_calls(spark, tables_dir))


def anchorage_queue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ships waiting for a berth per installation and day, their hours and the longest queue."""
    return queues.anchorage_queue_daily(current_calls(spark, tables_dir))


# -- cargo analytics --------------------------------------------------------

def monthly_port_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements, gross tonnage, unparsed weights and TEU per installation and
    berthing month of the movement's call."""
    return cg.monthly_port_throughput(t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir))


def cargo_by_operation_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net tonnage per installation, month of operation start, commodity and direction."""
    return cg.cargo_by_operation_month(
        t.cargo_moves(spark, tables_dir), t.container_lines(spark, tables_dir), current_calls(spark, tables_dir)
    )


def figures_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, time at berth and tonnage per installation and month, as known after each year's deliveries."""
    return vintages.figures_by_vintage(t.port_calls(spark, tables_dir), t.cargo_moves(spark, tables_dir))


def commodity_top10_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commodities with the greatest gross tonnage in each file year."""
    return cg.commodity_top_by_year(t.cargo_moves(spark, tables_dir), 10)


def container_share_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of movements that are containerised, per installation and file year."""
    return cg.container_share_by_port(t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir))


def navigation_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements and tonnage per navigation type and file year, with each type's
    share of the year's tonnage."""
    return cg.navigation_type_mix(t.cargo_moves(spark, tables_dir))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements and gross tonnage per origin, destination and file year."""
    return cg.origin_destination_flows(t.cargo_moves(spark, tables_dir))


def commodity_rank_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commodity ranked within its installation by number of movements."""
    return cg.commodity_rank_per_port(t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir))


def port_trade_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embarked versus disembarked gross tonnage per installation and file year."""
    return cg.port_trade_balance(t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir))


def call_cargo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per call with its movements, containerised movements, tonnage and
    distinct commodities (zeros for calls without cargo)."""
    return cg.call_cargo_summary(t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir))


def repeated_cargo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year: rows, distinct rows, extra copies and movement ids whose lines
    disagree -- how much delivery noise the cargo table carries."""
    return cg.repeated_cargo_lines(t.cargo_moves(spark, tables_dir))


def cargo_weight_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For containerised movements with detail lines, gross weight against the sum
    of the detail weights, with the difference."""
    return cg.cargo_weight_reconciliation(t.cargo_moves(spark, tables_dir), t.container_lines(spark, tables_dir))


def flagged_cargo_without_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containerised movements with no container line, which lose their commodity
    code and net weight in the cargo fact."""
    return cg.flagged_cargo_without_detail(t.cargo_moves(spark, tables_dir), t.container_lines(spark, tables_dir))


def approx_heavy_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodities holding at least 2% of a file year's movement rows, found with a
    bounded-memory frequent-items sketch."""
    return sketches.approx_heavy_commodities(t.cargo_moves(spark, tables_dir))


def distinct_commodities_per_port_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements and an HLL estimate of distinct commodities per installation and
    file year."""
    return sketches.distinct_commodities_per_port(
        t.cargo_moves(spark, tables_dir), current_calls(spark, tables_dir)
    )


# -- call analytics ---------------------------------------------------------

def berth_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait from arrival to berthing per installation and berthing year: calls,
    mean, maximum and share waiting over 48 hours."""
    return ca.berth_wait_stats(current_calls(spark, tables_dir))


def berth_wait_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per installation and month, with its change against the same
    month one year earlier."""
    return ca.berth_wait_monthly_trend(current_calls(spark, tables_dir))


def berth_wait_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the wait per installation."""
    return ca.berth_wait_quantiles(current_calls(spark, tables_dir))


def call_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per berthing year at region, state and installation level, with
    subtotals and a grand total (grouping sets)."""
    return ca.call_counts_rollup(current_calls(spark, tables_dir))


def berth_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnes handled per operating hour for each berth and berthing year."""
    return ca.berth_productivity(current_calls(spark, tables_dir), t.cargo_moves(spark, tables_dir))


def start_period_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose operation started in another calendar month than the berthing,
    where the fact's period (taken from operation start) differs from berthing."""
    return ca.start_period_mismatch(current_calls(spark, tables_dir))


def berth_occupancy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each berth is occupied per calendar day, overlapping calls counted once."""
    return intervals.berth_occupancy_daily(current_calls(spark, tables_dir))


def berth_overlap_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of calls recorded at the same berth at overlapping times, with the
    overlap length -- records that cannot both be right."""
    return intervals.berth_overlap_conflicts(current_calls(spark, tables_dir))


def berth_turnaround_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each call, the idle hours at its berth since the previous call left."""
    return intervals.berth_turnaround_gaps(current_calls(spark, tables_dir))


def berth_busy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each berth's overlapping or touching calls merged into continuous busy periods."""
    return intervals.berth_busy_periods(current_calls(spark, tables_dir))


def berth_occupancy_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied hours and occupancy share of each berth per calendar month."""
    return intervals.berth_occupancy_monthly(current_calls(spark, tables_dir))


def berth_idle_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each berth-month spent idle between calls."""
    return intervals.berth_idle_share(current_calls(spark, tables_dir))


# -- quality reports --------------------------------------------------------

def duplicate_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call ids delivered more than once, with rows, distinct versions and the
    first and last landing time."""
    return quality.duplicate_call_report(t.port_calls(spark, tables_dir))


def times_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls with more than one different set of durations, which makes the
    berthing fact repeat the call."""
    return quality.times_key_conflicts(t.call_times(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call rows delivered in a later year's file than the berthing year."""
    return quality.late_row_report(t.port_calls(spark, tables_dir))


def date_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call timestamp column: missing, parsed and unparseable values."""
    return quality.date_parse_report(t.port_calls(spark, tables_dir))


def orphan_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration rows whose call id matches no delivered call."""
    return quality.orphan_call_times(t.call_times(spark, tables_dir), t.port_calls(spark, tables_dir))


def orphan_cargo_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement rows with a missing or unknown call id, with the reason."""
    return quality.orphan_cargo_moves(t.cargo_moves(spark, tables_dir), t.port_calls(spark, tables_dir))


def orphan_container_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container lines whose movement id matches no movement."""
    return quality.orphan_container_lines(
        t.container_lines(spark, tables_dir), t.cargo_moves(spark, tables_dir)
    )


def duration_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported durations that differ by more than 0.01 h from those implied by the
    call's own timestamps."""
    return quality.duration_consistency_check(t.port_calls(spark, tables_dir), t.call_times(spark, tables_dir))


def sentinel_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of the four subject tables: cells holding the exact outlier
    marker, and near variants the exact rule misses."""
    return quality.sentinel_census({n: t.read_table(spark, tables_dir, n) for n in t.SUBJECT_TABLES})


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call durations with the exact outlier marker turned into NULL."""
    from portflow.functions.text import sentinel_to_null as clean

    return clean(t.call_times(spark, tables_dir))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every berthing-fact value longer than its declared warehouse text length."""
    return quality.conform_types(berthing_fact(spark, tables_dir))


def port_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installations whose port name is spelled several ways, and how many spellings
    remain after Unicode normalisation, trimming and case folding."""
    return names.port_attribute_drift(t.port_calls(spark, tables_dir))


def normalize_port_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw port-name spelling mapped to one canonical spelling per installation."""
    return names.normalize_port_names(t.port_calls(spark, tables_dir))


# -- models -----------------------------------------------------------------

def stay_outlier_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score newer call durations for the source's outlier marker, with a model
    trained on older years from the other five durations."""
    from portflow.operators.outliers import stay_outlier_scores

    return stay_outlier_scores(t.call_times(spark, tables_dir))


def cargo_per_call_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnes handled per hour at berth, per installation and berthing month."""
    return ca.cargo_per_call_hour(current_calls(spark, tables_dir), t.cargo_moves(spark, tables_dir))
