"""Food-security operators: staging of population and phase records, the country dimension, the population
fact, yearly crisis trends, dashboard series and the declared data checks.

"Latest period" selections aggregate first (``max`` per group, with partial aggregation) and join the
maxima back, instead of ranking whole groups in one task; ties at the latest date all survive.

Where a function takes columns ``per``, its input may hold several states of a table side by side, such as those after each
run. These columns tell them apart: they are kept, and each state is treated by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import round_to_long, surrogate_key, trim_blanks
from tidewater.operators import quality
from tidewater.operators.generic import lookup

#: Scenarios accepted in the raw population records: current situation, most likely, projected need.
POPULATION_SCENARIOS = ["CS", "ML", "PN"]
#: Scenarios accepted in the raw phase records.
PHASE_SCENARIOS = ["CS", "ML1", "ML2", "ML"]
#: The current-situation scenario.
CURRENT = "CS"

#: Listed countries: code, name and sub-region.
COUNTRIES = [
    ("ET", "Ethiopia", "East Africa"),
    ("MG", "Madagascar", "East Africa"),
    ("KE", "Kenya", "East Africa"),
    ("SO", "Somalia", "East Africa"),
    ("SD", "Sudan", "East Africa"),
    ("SS", "South Sudan", "East Africa"),
    ("ML", "Mali", "West Africa"),
    ("BF", "Burkina Faso", "West Africa"),
    ("NE", "Niger", "West Africa"),
    ("TD", "Chad", "Central Africa"),
    ("MZ", "Mozambique", "Southern Africa"),
    ("MW", "Malawi", "Southern Africa"),
]

SERIES_START = dt.date(2017, 1, 1)
RECENCY_MIN_YEAR = 2020


def _upper_trim(c: str):
    return F.upper(trim_blanks(F.col(c)))


def stage_population(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Staged population: filters see the raw values (so ' cs' is dropped, not cleaned), then codes, names
    and scenarios are trimmed and upper-cased, year and month added and estimates rounded to long."""
    kept = raw.where(F.col("country_code").isNotNull() & F.col("projection_start").isNotNull()
                     & F.col("value").isNotNull() & F.col("scenario").isin(POPULATION_SCENARIOS))
    return kept.select(
        *per, _upper_trim("country_code").alias("country_code"),
        _upper_trim("country").alias("country_name_raw"),
        F.col("projection_start").alias("period_date"),
        F.year("projection_start").alias("period_year"),
        F.month("projection_start").alias("period_month"),
        trim_blanks(F.col("phase")).alias("phase_label"),
        _upper_trim("scenario").alias("scenario"),
        round_to_long("value").alias("population_estimate"),
        round_to_long("low_value").alias("population_low"),
        round_to_long("high_value").alias("population_high"),
        F.col("created").alias("created_at"),
    )


def stage_phases(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Staged area phases: raw code and date present, raw value in [1, 5], raw scenario accepted; phase is
    the value rounded half away from zero (2.5 gives 3)."""
    kept = raw.where(F.col("country_code").isNotNull() & F.col("projection_start").isNotNull()
                     & F.col("value").between(1, 5) & F.col("scenario").isin(PHASE_SCENARIOS))
    return kept.select(
        *per, _upper_trim("country_code").alias("country_code"),
        trim_blanks(F.col("geographic_unit_name")).alias("area_name"),
        trim_blanks(F.col("fnid")).alias("area_id"),
        F.col("projection_start").alias("period_date"),
        F.year("projection_start").alias("period_year"),
        round_to_long("value").alias("ipc_phase"),
        _upper_trim("scenario").alias("scenario"),
        F.col("created").alias("created_at"),
    )


def dim_countries(spark: SparkSession) -> DataFrame:
    """The listed countries as a table (a fixed twelve-row literal)."""
    return spark.createDataFrame(COUNTRIES, "country_code string, country_name string, sub_region string")


def fact_population(staged: DataFrame, countries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Population fact: staged rows with listed names (else the cleaned raw name), sub-region (null when
    unlisted) and ``record_id``, the MD5 of country, period and scenario."""
    joined = staged.join(lookup(countries), "country_code", "left")
    return joined.select(
        *per, surrogate_key("country_code", "period_date", "scenario").alias("record_id"),
        "country_code",
        F.coalesce("country_name", "country_name_raw").alias("country_name"),
        "sub_region", "period_date", "period_year", "period_month", "phase_label", "scenario",
        F.col("population_estimate").alias("pop_phase3plus"),
        F.col("population_low").alias("pop_phase3plus_low"),
        F.col("population_high").alias("pop_phase3plus_high"),
        "created_at",
    )


def latest_period_per_year(fact: DataFrame) -> DataFrame:
    """Latest current-situation period per country code, name, sub-region and year."""
    return (fact.where(F.col("scenario") == CURRENT)
                .groupBy("country_code", "country_name", "sub_region", "period_year")
                .agg(F.max("period_date").alias("latest_period_date")))


def _at_latest(rows: DataFrame, keys: list[str], date_col: str = "period_date") -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max(date_col).alias("_latest"))
    # The maxima are few; adaptive execution broadcasts them at run time once their real size is known.
    return rows.join(latest, [*keys]).where(F.col(date_col) == F.col("_latest")).drop("_latest")


def crisis_trends(fact: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Current-situation rows at each country-year's latest period (ties and repeats kept)."""
    current = fact.where(F.col("scenario") == CURRENT)
    rows = _at_latest(current, [*per, "country_code", "period_year"])
    return rows.select(*per, "country_code", "country_name", "sub_region", "period_year",
                       F.col("period_date").alias("latest_period_date"), "pop_phase3plus", "pop_phase3plus_low",
                       "pop_phase3plus_high")


def crisis_snapshot(staged: DataFrame) -> DataFrame:
    """Phase 3+ population per country and phase label at each country's own latest current period."""
    sums = (staged.where(F.col("scenario") == CURRENT).groupBy("country_code", "period_date", "phase_label")
            .agg(F.sum("population_estimate").alias("pop_phase3plus")))
    latest = F.max("period_date").over(Window.partitionBy("country_code"))
    return sums.withColumn("_latest", latest).where("period_date = _latest").drop("_latest")


def crisis_series(staged: DataFrame, start: dt.date = SERIES_START) -> DataFrame:
    """Phase 3+ population per country and year from ``start``, summed over the year's latest current period."""
    current = staged.where((F.col("scenario") == CURRENT) & (F.col("period_date") >= F.lit(start)))
    return (current.groupBy("country_code", "period_year", "period_date").agg(F.sum("population_estimate").alias("_sum"))
            .groupBy("country_code", "period_year").agg(F.max_by("_sum", "period_date").alias("pop_phase3plus")))


def selected_population(stored: DataFrame, selection: DataFrame) -> DataFrame:
    """The current-situation rows that a reader selects, from staged population stored by ``country_code`` and ``period_year``.

    ``selection`` holds ``country_code``, ``first_date`` and ``last_date`` (both included), one row for each country. It is
    joined on the partition columns, so that Spark prunes the folders of all other countries and years while the query runs.
    """
    years = F.explode(F.sequence(F.year("first_date"), F.year("last_date")))
    wanted = selection.where("first_date <= last_date").withColumn("period_year", years)
    return (stored.where(F.col("scenario") == CURRENT).join(wanted, ["country_code", "period_year"])
            .where("period_date between first_date and last_date").drop("first_date", "last_date"))


def crisis_dashboard(rows: DataFrame) -> DataFrame:
    """Both dashboard tiles from the selected current-situation rows.

    ``snapshot`` shows each country's latest period by phase label, ``trend`` the latest period of each of its years.
    """
    sums = (rows.groupBy("country_code", "period_year", "period_date", "phase_label")
            .agg(F.sum("population_estimate").alias("pop_phase3plus")))
    latest = {"_latest": F.max("period_date").over(Window.partitionBy("country_code")),
              "_latest_of_year": F.max("period_date").over(Window.partitionBy("country_code", "period_year"))}
    of_year = sums.withColumns(latest).where("period_date = _latest_of_year")
    tiles = ["country_code", "period_date", "phase_label", "pop_phase3plus"]
    snapshot = of_year.where("period_date = _latest").select(F.lit("snapshot").alias("tile"), *tiles)
    trend = of_year.groupBy("country_code", "period_date").agg(F.sum("pop_phase3plus").alias("pop_phase3plus"))
    return snapshot.unionByName(trend.select(F.lit("trend").alias("tile"), "country_code", "period_date",
                                             F.lit(None).cast("string").alias("phase_label"), "pop_phase3plus"))


def projection_accuracy(staged: DataFrame) -> DataFrame:
    """Per country, how far the most likely projections (ML) lay from the current situation (CS) later reported.

    The estimate of a period and scenario is its greatest value. Only periods with both and a positive CS are compared, each
    weighing the same.
    """
    of = {s: F.max(F.when(F.col("scenario") == s, F.col("population_estimate"))).alias(s.lower()) for s in (CURRENT, "ML")}
    periods = staged.groupBy("country_code", "period_date").agg(*of.values()).where("cs > 0 and ml is not null")
    error = F.abs(F.col("ml") - F.col("cs")).cast("double") / F.col("cs") * 100
    return periods.groupBy("country_code").agg(F.count(F.lit(1)).alias("periods"), F.count_if(F.col("ml") < F.col("cs")).alias("too_low"),
                                               F.avg(error).alias("mean_error_pct"))


def recent_lower_bound(as_of: dt.date, years: int = 2):
    """``as_of`` minus ``years`` whole years (inclusive lower bound of a recent window)."""
    return F.add_months(F.lit(as_of), -12 * years)


def recent_for_country(staged: DataFrame, code: str, as_of: dt.date, years: int = 2) -> DataFrame:
    """One country's rows from ``years`` before ``as_of`` on (inclusive, no upper bound). Readers of a
    month-partitioned table also bound its month column (see ``recent_lower_bound``) to prune folders."""
    return staged.where((F.col("country_code") == code) & (F.col("period_date") >= recent_lower_bound(as_of, years)))


def area_phase_distribution(phases: DataFrame) -> DataFrame:
    """Distinct areas and rows per country, period, scenario and phase."""
    return (phases.groupBy("country_code", "period_date", "scenario", "ipc_phase")
                  .agg(F.count_distinct("area_id").alias("areas"), F.count(F.lit(1)).alias("rows")))


def negative_population(staged: DataFrame) -> DataFrame:
    """Staged rows whose rounded phase 3+ estimate is negative."""
    return quality.check_non_negative(
        staged.withColumnRenamed("population_estimate", "pop_phase3plus"), "pop_phase3plus",
        ["country_code", "period_date", "scenario", "pop_phase3plus"])


def stale_countries(staged: DataFrame, minimum: int = RECENCY_MIN_YEAR) -> DataFrame:
    """Countries whose latest current-situation year is before ``minimum``."""
    current = staged.where(F.col("scenario") == CURRENT)
    return quality.check_group_recency(current, "country_code", "period_year", minimum) \
        .select("country_code", F.col("latest").alias("latest_year"))


def raw_population_checks(raw: DataFrame) -> DataFrame:
    """Source checks on the raw population table: four not-null checks and accepted scenarios."""
    R = quality.RowCheck
    checks = [R("country", "not_null", name="country:not_null"),
              R("projection_start", "not_null", name="projection_start:not_null"),
              R("phase", "not_null", name="phase:not_null"), R("scenario", "not_null", name="scenario:not_null"),
              R("scenario", "accepted", values=POPULATION_SCENARIOS, name="scenario:accepted")]
    return quality.quality_report([quality.row_check_failures(raw, "raw", checks)]).select(
        "check_name", "failures", "status")


def food_quality_checks(raw_population: DataFrame, raw_phases: DataFrame | None, staged: DataFrame,
                        phases: DataFrame | None, countries: DataFrame, fact: DataFrame,
                        trends: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The 33 declared food-security checks, each with its failure count and status."""
    R, E = quality.RowCheck, quality.ERROR
    parts = [quality.row_check_failures(raw_population, "raw_population", [
        R("country", "not_null"), R("projection_start", "not_null"), R("phase", "not_null"),
        R("scenario", "not_null"), R("scenario", "accepted", values=POPULATION_SCENARIOS)], per)]
    if raw_phases is not None:
        parts.append(quality.row_check_failures(raw_phases, "raw_phases", [
            R("country", "not_null"), R("projection_start", "not_null")], per))
    parts.append(quality.row_check_failures(staged, "stg_population", [
        R("country_code", "not_null"), R("period_date", "not_null"), R("scenario", "not_null"),
        R("population_estimate", "not_null"), R("scenario", "accepted", values=POPULATION_SCENARIOS)], per))
    if phases is not None:
        parts.append(quality.row_check_failures(phases, "stg_phases", [
            R("country_code", "not_null"), R("area_name", "not_null"), R("period_date", "not_null"),
            R("ipc_phase", "not_null"), R("ipc_phase", "accepted", values=[1, 2, 3, 4, 5])], per))
    parts += [
        quality.row_check_failures(countries, "dim_countries", [
            R("country_code", "not_null"), R("country_name", "not_null"), R("sub_region", "not_null")], per),
        quality.unique_failures(countries, "dim_countries", "country_code", E, per=per),
        quality.row_check_failures(fact, "fct_food_insecurity", [
            R("record_id", "not_null"), R("country_code", "not_null"), R("period_date", "not_null"),
            R("scenario", "not_null"), R("pop_phase3plus", "not_null"),
            R("scenario", "accepted", values=POPULATION_SCENARIOS),
            R("pop_phase3plus", "non_negative", name="fct_food_insecurity:pop_phase3plus:non_negative")], per),
        quality.unique_failures(fact, "fct_food_insecurity", "record_id", E, per=per),
        quality.row_check_failures(trends, "dm_crisis_trends", [
            R("country_code", "not_null"), R("period_year", "not_null"), R("pop_phase3plus", "not_null")], per),
        quality.recency_failures(trends, "dm_crisis_trends", "country_code", "period_year", RECENCY_MIN_YEAR,
                                 name="dm_crisis_trends:period_year:recent", per=per),
    ]
    return quality.quality_report(parts)


def estimate_revisions(records: DataFrame) -> DataFrame:
    """How often each country's estimate changed from one published object to the next.

    ``records`` are population records with the ``path`` and ``modification_time`` of their object. An object's estimate is
    its greatest value for the country, period and scenario; objects published at the same time follow each other by
    descending path.
    """
    keys = ["country_code", "period_date", "scenario"]
    kept = records.where(F.col("country_code").isNotNull() & F.col("projection_start").isNotNull()
                         & F.col("value").isNotNull() & F.col("scenario").isin(POPULATION_SCENARIOS))
    published = (kept.groupBy(_upper_trim("country_code").alias("country_code"), F.col("projection_start").alias("period_date"),
                              "scenario", "path", "modification_time")
                     .agg(F.max(round_to_long("value")).alias("estimate")))
    in_order = Window.partitionBy(*keys).orderBy("modification_time", F.desc("path"))
    place = F.struct(F.col("modification_time").alias("t"), F.col("nth").alias("n"))
    return (published.withColumns({"before": F.lag("estimate").over(in_order), "nth": F.row_number().over(in_order)})
            .groupBy(*keys).agg(F.count("*").alias("snapshots"), F.min_by("estimate", place).alias("first_estimate"),
                                F.max_by("estimate", place).alias("latest_estimate"),
                                F.count_if(F.col("estimate") != F.col("before")).alias("revisions")))


def worsening_areas(phases: DataFrame) -> DataFrame:
    """Areas whose current phase in a period is higher than in their period before, from staged phases."""
    current = (phases.where("scenario = 'CS' and area_id <> ''")
               .groupBy("country_code", "area_id", "period_date").agg(F.max("ipc_phase").alias("phase")))
    by_period = Window.partitionBy("country_code", "area_id").orderBy("period_date")
    return (current.withColumns({"previous_period": F.lag("period_date").over(by_period),
                                 "previous_phase": F.lag("phase").over(by_period)})
            .where("phase > previous_phase")
            .select("country_code", "area_id", "period_date", "phase", "previous_period", "previous_phase"))
