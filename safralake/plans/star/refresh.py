"""Incremental refresh of the stored climate fact from redelivered daily weather files.

The store directory contains::

    weather_daily             the daily table with all corrections applied so far
    municipalities, outlines  snapshots of the dimension and boundaries from store creation
    uncorrected               the baseline fact, before any corrections
    fato_clima                the current fact, partitioned by year, with each row's ``revision``
    changes/revision=<n>      the change log of each revision
    applied, set_aside        processed files, and their quarantined rows (no station or date)
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, year

from safralake.catalog import job
from safralake.domain import STUDY_YEARS
from safralake.plans.star.climate import (
    CLIMATE_COLUMNS,
    build_climate_fact,
    build_station_network,
)
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.dimension import read_dimension
from safralake.plans.weather.climate import (
    aggregate_station_climate,
    filter_study_years,
)
from safralake.plans.weather.daily_files import (
    PendingFiles,
    follow_source,
    open_daily_table,
)
from safralake.plans.weather.stations import site_years
from safralake.session import run_together
from safralake.sources.csv_content import CsvFiles
from safralake.sources.inputs import read_csv_files
from safralake.sources.sinks import is_published, publish_table, write_table
from safralake.sources.upsert import UpsertTable
from safralake.storage import materialize, resolve_output_dir

# Smaller differences are floating-point noise caused by summation order.
_TOLERANCE = 1e-6


def compare_climate(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two climate facts by municipality, year and variable, classifying each ``change``."""

    def unpivot_variables(fact_df: DataFrame, prefix: str) -> DataFrame:
        stack_args = [
            f"'{name}', {column}, origem_{name}"
            for name, column in CLIMATE_COLUMNS.items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
        aliases = f"variavel, {prefix}_value, {prefix}_origin"
        return fact_df.selectExpr(
            *MUNICIPALITY_YEAR_KEY, f"{stack_expr} AS ({aliases})"
        )

    change_expr = f"""CASE
        WHEN old_value IS NULL AND new_value IS NOT NULL THEN 'added'
        WHEN new_value IS NULL AND old_value IS NOT NULL THEN 'removed'
        WHEN old_origin != new_origin OR abs(new_value - old_value) > {_TOLERANCE} THEN 'revised'
        ELSE 'unchanged' END"""
    joined_df = unpivot_variables(old_df, "old").join(
        unpivot_variables(new_df, "new"), [*MUNICIPALITY_YEAR_KEY, "variavel"], "full"
    )
    return joined_df.withColumn("change", expr(change_expr))


@dataclass(frozen=True)
class ClimateStore:
    """Stores daily weather and the derived climate fact. Not safe for concurrent writers."""

    spark: SparkSession
    folder: str
    station_buckets: int = 8

    def create_if_absent(self, source: str) -> "ClimateStore":
        """Initialize the store from the uncorrected source tables, unless it already exists."""
        if is_published(self.spark, f"{self.folder}/uncorrected"):
            return self
        territory_readers = {
            "municipalities": read_dimension,
            "outlines": read_study_boundaries,
        }

        def write_snapshot(name: str) -> None:
            write_table(
                territory_readers[name](self.spark, source), f"{self.folder}/{name}"
            )

        snapshot_tasks = [partial(write_snapshot, name) for name in territory_readers]
        run_together(
            self.spark, [partial(follow_source, self._daily(), source), *snapshot_tasks]
        )
        # Publish the baseline last, so its presence implies a fully initialized store.
        write_initial_revision = partial(self._store_fact, revision=0)
        publish_table(
            self._compute(STUDY_YEARS),
            f"{self.folder}/uncorrected",
            write_initial_revision,
        )
        return self

    def refresh(self, files: CsvFiles) -> list[int]:
        """Upsert new daily files, recompute the affected years and return those years.

        A correction can relocate a station and change every nearby estimate, but never affects
        another year. Files are marked as applied last, so an interrupted run is safe to retry.
        The resulting fact does not depend on file order, batching or duplicate deliveries.
        """
        pending_files = PendingFiles(files, self.folder)
        pending_files.merge_into(self._daily())
        affected_years = (
            filter_study_years(pending_files.corrections)
            .agg(collect_set(year("data")))
            .first()[0]
        )
        if affected_years:
            new_df = materialize(self._compute(affected_years))
            current_df = self.fact()
            revision = (current_df.agg(F.max("revision")).first()[0] or 0) + 1
            changes_df = compare_climate(
                current_df.filter(col("ano").isin(affected_years)), new_df
            )
            # Until the fact is replaced, a retry gets the same revision and overwrites this log.
            changelog_path = f"{self.folder}/changes/revision={revision}"
            write_table(changes_df.filter("change != 'unchanged'"), changelog_path)
            self._store_fact(new_df, revision)
        pending_files.mark_applied()
        return sorted(affected_years)

    def fact(self) -> DataFrame:
        """Read the current climate fact, including each row's ``revision``."""
        return self._fact_table(self.uncorrected()).read()

    def uncorrected(self) -> DataFrame:
        """Read the baseline climate fact, with no corrections applied."""
        return self._read("uncorrected")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _daily(self) -> UpsertTable:
        return open_daily_table(self.spark, self.folder, self.station_buckets)

    def _fact_table(self, template_df: DataFrame) -> UpsertTable:
        schema = template_df.withColumn("revision", lit(0)).schema
        table = UpsertTable(
            self.spark, f"{self.folder}/fato_clima", schema, {"period": "ano"}
        )
        return table.create_if_absent()

    def _compute(self, years: Sequence[int]) -> DataFrame:
        sites_df = site_years(
            self._daily().scan().filter(col("ano").isin(*map(str, years)))
        )
        network = build_station_network(
            sites_df, aggregate_station_climate(sites_df), self._read("outlines")
        )
        return build_climate_fact(self._read("municipalities"), network, years)

    def _store_fact(self, fact_df: DataFrame, revision: int) -> None:
        table = self._fact_table(fact_df)
        revision_df = table.with_partitions(
            fact_df.withColumn("revision", lit(revision))
        )
        table.replace(revision_df, revision_df)


@job
def climate_fact_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    station_buckets: int = 8,
) -> DataFrame:
    """Apply redelivered daily files to the stored climate fact and return the resulting diff.

    The first run writes the uncorrected tables to ``output``; later runs need only the source's
    ``station_day_files``. Years without corrections are neither recomputed nor rewritten. The
    result compares every value with the uncorrected baseline and labels it ``added``, ``removed``,
    ``revised`` (value or origin changed) or ``unchanged``.
    """
    output_dir = resolve_output_dir(spark, output, "climate_fact_refresh")
    store = ClimateStore(spark, output_dir, station_buckets).create_if_absent(source)
    store.refresh(read_csv_files(spark, source, "station_day_files"))
    return compare_climate(store.uncorrected(), store.fact())
