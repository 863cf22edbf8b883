"""End-to-end pipeline from the raw sources to a validated, published star schema.

The output directory holds one build per library version, input fingerprint and bucket count::

    edition-<id>/layers/<name>       cleaned inputs
    edition-<id>/star/<table>        rows that pass every constraint
    edition-<id>/quarantine/<table>  rejected rows, with the rejection reason
    _finished/<number>               sequential markers that name the completed builds

Yearly tables are partitioned by year. Tables keyed by municipality use the same hash bucketing, so
reports can join them without a shuffle. The emission fact is not bucketed because it may be heavily
skewed toward one municipality; reports read its summary table instead.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from safralake import __version__
from safralake.catalog import job
from safralake.functions.columns import map_values
from safralake.operators.constraints import (
    Table,
    validate_cells,
    check_foreign_key,
    with_rejection_reason,
)
from safralake.operators.quality import require_unique
from safralake.operators.reshape import create_placeholder_rows, union_all, union_tagged
from safralake.plans.crops.layers import read_reported_cells
from safralake.plans.emissions.soy import read_soy_emissions
from safralake.plans.soil.layers import read_soil
from safralake.plans.star import facts, schema
from safralake.plans.star.climate import build_climate_fact, build_station_network
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.territory.cover import read_study_cover
from safralake.plans.territory.dimension import build_dimension, year_dimension
from safralake.plans.weather.climate import (
    read_study_site_years,
    aggregate_station_climate,
)
from safralake.session import run_once, run_together
from safralake.sources.inputs import (
    get_input_size_bytes,
    compute_input_fingerprint,
    read_input,
)
from safralake.sources.layout import PartitionLayout
from safralake.sources.sinks import (
    make_staging_path,
    is_published,
    publish_table,
    read_table,
    write_table,
)
from safralake.storage import (
    list_child_names,
    resolve_output_dir,
    read_text_file,
    rename,
    write_text_atomic,
)

logger = logging.getLogger(__name__)

STAR_TABLES = (schema.DIM_MUNICIPIO, schema.DIM_TEMPO, *schema.FACTS)
_INPUTS = (
    "municipal_boundaries",
    "land_cover",
    "crop_report",
    "municipal_register",
    "soil_carbon",
    "weather_daily",
    "emission_inventory",
    "state_emissions",
)
_INPUT_BYTES_PER_BUCKET = 8 << 30


@dataclass(frozen=True)
class StarVersion:
    """One versioned build of the star schema. Published tables are reused, not rebuilt."""

    spark: SparkSession
    folder: str
    buckets: int

    def layout(self, table: Table) -> PartitionLayout:
        """Return the table's partitioning and bucketing layout."""
        bucket_key = "codigo_ibge" if "codigo_ibge" in table.key else None
        return PartitionLayout(
            ("ano",) if table.foreign_key else (), bucket_key, self.buckets
        )

    def star_path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.folder}/star/{table.name}"

    def stored(self, table: Table) -> DataFrame:
        """Read a published table with its layout, enabling partition pruning and bucketed joins."""
        return self.layout(table).read(self.spark, self.star_path(table), table.schema)

    def stored_layer(self, name: str) -> DataFrame:
        """Read a published layer."""
        return self.spark.read.parquet(f"{self.folder}/layers/{name}")

    def layer(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a cleaned layer, building and publishing it first if it does not exist."""
        path = f"{self.folder}/layers/{name}"
        if is_published(self.spark, path):
            return self.stored_layer(name)
        return publish_table(build_fn(), path)

    def table(
        self,
        table: Table,
        build_fn: Callable[[], DataFrame],
        wait_for: Callable[[], object] | None = None,
    ) -> None:
        """Build and validate a table, then publish it once ``wait_for`` has returned."""
        if is_published(self.spark, self.star_path(table)):
            logger.info("%s is already published", table.name)
            return
        built_df = build_fn().selectExpr(
            "*", f"struct({', '.join(table.columns)}) AS as_built"
        )
        validated_df = validate_cells(built_df, table, keep=["as_built"])
        if wait_for:
            wait_for()
        if table.foreign_key:
            dimension_df = self._files_of(schema.DIM_MUNICIPIO)
            validated_df = check_foreign_key(
                validated_df, dimension_df, [table.foreign_key]
            )
        self._publish(table, with_rejection_reason(validated_df))
        logger.info("Published %s", table.name)

    def _publish(self, table: Table, validated_df: DataFrame) -> None:
        """Stage the rows in one pass, partitioned by ``verdict``, and publish the valid partition.

        The published files retain an all-null ``refusal`` column that is not in the table schema.
        """
        layout = self.layout(table)
        staging_path = make_staging_path(self.star_path(table))
        observation = Observation()
        is_rejected = isnotnull("reason")
        rejected_row = when(
            is_rejected, col("as_built").withField("reason", col("reason"))
        )
        status = when(is_rejected, "refused").otherwise("sound")
        tagged_df = validated_df.select(
            *table.columns, rejected_row.alias("refusal"), status.alias("verdict")
        )
        # Count in the write tasks: Spark accepts only one attempt of each, so retries count once.
        observed_df = layout.arrange(tagged_df).observe(
            observation,
            count("*").alias("rows_built"),
            count("refusal").alias("rows_quarantined"),
        )
        replace(layout, folders=("verdict", *layout.folders)).write(
            observed_df, staging_path
        )
        staged_df = read_table(self.spark, staging_path, tagged_df.schema)
        valid_df, rejected_df = (
            staged_df.filter(col("verdict") == value) for value in ("sound", "refused")
        )
        quarantine_path = f"{self.folder}/quarantine/{table.name}"
        run_together(
            self.spark,
            [
                partial(require_unique, valid_df, table.key, table.name),
                partial(write_table, rejected_df.select("refusal.*"), quarantine_path),
            ],
        )
        # Rename the table into place last, so its presence implies that every step completed.
        write_text_atomic(
            self.spark,
            f"{staging_path}/verdict=sound/_counts.json",
            json.dumps(observation.get),
        )
        rename(self.spark, f"{staging_path}/verdict=sound", self.star_path(table))

    def sum_emissions(self) -> None:
        """Aggregate the published emission fact into its summary, which needs no revalidation."""
        table = schema.RESUMO_EMISSAO_SOJA
        if not is_published(self.spark, path := self.star_path(table)):
            matched_df = self._files_of(schema.FATO_EMISSAO_SOJA).filter(
                "codigo_ibge IS NOT NULL"
            )
            totals_df = matched_df.groupBy(*table.key).agg(
                F.sum("emissao_t").alias("emissao_t")
            )
            layout = self.layout(table)
            staging_path = make_staging_path(path)
            layout.write(layout.arrange(totals_df), staging_path)
            rename(self.spark, staging_path, path)

    def _files_of(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.star_path(table), table.schema)

    def summary(self) -> DataFrame:
        """Return row counts per table: built and quarantined (at write time), stored (on read)."""
        write_metrics = {
            table.name: json.loads(
                read_text_file(self.spark, f"{self.star_path(table)}/_counts.json")
            )
            for table in STAR_TABLES
        }

        def get_metric_column(metric: str) -> Column:
            counts_by_table = {
                name: metrics[metric] for name, metrics in write_metrics.items()
            }
            return map_values("tabela", counts_by_table).cast("long").alias(metric)

        tables_with_code = [
            table.name for table in STAR_TABLES if "codigo_ibge" in table.columns
        ]
        table_dfs = {
            table.name: self._files_of(table).selectExpr(
                "TRUE AS stored",
                (
                    "codigo_ibge"
                    if table.name in tables_with_code
                    else "NULL AS codigo_ibge"
                ),
            )
            for table in STAR_TABLES
        }
        municipality_count = when(
            col("tabela").isin(tables_with_code), count_distinct("codigo_ibge")
        )
        return (
            union_all(
                [
                    union_tagged(table_dfs, "tabela"),
                    create_placeholder_rows(self.spark, "tabela", write_metrics),
                ]
            )
            .groupBy("tabela")
            .agg(
                get_metric_column("rows_built"),
                count("stored").alias("rows_stored"),
                get_metric_column("rows_quarantined"),
                municipality_count.alias("municipalities"),
            )
        )


def _build_tables(
    spark: SparkSession,
    source: str,
    version: StarVersion,
    fact_tables: Sequence[Table] = schema.FACTS,
) -> None:
    """Build missing dimensions and facts concurrently; each waits only for the layers it needs."""
    read_raw = partial(read_input, spark, source)

    def make_layer_loader(
        name: str, build_fn: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return run_once(partial(version.layer, name, build_fn))

    load_crop_cells = make_layer_loader(
        "crop_cells", partial(read_reported_cells, spark, source)
    )
    load_soil = make_layer_loader("soil", partial(read_soil, spark, source))
    load_cover = make_layer_loader("cover", partial(read_study_cover, spark, source))
    load_sites = make_layer_loader(
        "site_years", partial(read_study_site_years, spark, source)
    )
    load_soy_emissions = make_layer_loader(
        "soy_emissions", partial(read_soy_emissions, spark, source)
    )
    load_municipalities = make_layer_loader(
        "municipalities",
        lambda: build_dimension(
            read_raw("municipal_boundaries"),
            read_raw("land_cover"),
            load_crop_cells(),
            read_raw("municipal_register"),
        ),
    )

    def build_climate() -> DataFrame:
        boundaries_df = read_study_boundaries(spark, source)
        network = build_station_network(
            load_sites(), aggregate_station_climate(load_sites()), boundaries_df
        )
        return build_climate_fact(load_municipalities(), network)

    dimension_builders = {
        schema.DIM_MUNICIPIO: load_municipalities,
        schema.DIM_TEMPO: partial(year_dimension, spark),
    }
    publish_dimensions = run_once(
        partial(
            run_together,
            spark,
            [partial(version.table, *item) for item in dimension_builders.items()],
        )
    )
    fact_builders = {
        schema.FATO_SOJA: lambda: facts.build_crop_fact(
            soil=load_soil(), crop_cells=load_crop_cells()
        ),
        schema.FATO_CLIMA: build_climate,
        schema.FATO_COBERTURA: lambda: facts.build_cover_fact(load_cover()),
        schema.FATO_EMISSAO_SOJA: lambda: facts.build_emission_fact(
            load_soy_emissions(), load_municipalities()
        ),
        schema.FATO_EMISSAO_ESTADO: lambda: facts.build_state_emission_fact(
            read_raw("state_emissions")
        ),
    }

    def publish_fact(table: Table) -> None:
        version.table(table, fact_builders[table], publish_dimensions)
        if table is schema.FATO_EMISSAO_SOJA:
            version.sum_emissions()

    run_together(
        spark,
        [publish_dimensions, *(partial(publish_fact, table) for table in fact_tables)],
    )


def _choose_bucket_count(spark: SparkSession, source: str) -> int:
    """Return a power-of-two bucket count (at least 2) that scales with the input size."""
    return (
        2
        << (
            get_input_size_bytes(spark, source, _INPUTS) // _INPUT_BYTES_PER_BUCKET
        ).bit_length()
    )


def store_facts(
    spark: SparkSession, source: str, output_dir: str, fact_tables: Sequence[Table]
) -> StarVersion:
    """Build the given facts exactly as :func:`star_build` would, in a separate directory."""
    version = StarVersion(spark, output_dir, _choose_bucket_count(spark, source))
    _build_tables(spark, source, version, fact_tables)
    return version


def build_star(
    spark: SparkSession, source: str, output_dir: str, buckets: int | None = None
) -> StarVersion:
    """Build or resume the version for the current inputs and mark it as the latest."""
    buckets = buckets or _choose_bucket_count(spark, source)
    version_name = f"edition-{__version__}-{compute_input_fingerprint(spark, source, _INPUTS)}-{buckets}"
    version = StarVersion(spark, f"{output_dir}/{version_name}", buckets)
    _build_tables(spark, source, version)
    write_text_atomic(
        spark,
        f"{output_dir}/_finished/{len(_list_completed_builds(spark, output_dir)):06d}",
        version_name,
    )
    return version


@job
def star_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog_database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the star schema from the raw sources and return stored and quarantined row counts.

    Publishes the cleaned layers, then the dimensions, then the facts. Rows with a missing required
    value, an overlong string, a numeric overflow or an unknown municipality are quarantined. Each
    table is published atomically, and a rerun on unchanged inputs builds only the missing tables.
    By default, ``buckets`` is derived from the input size. Read the result with :func:`read_star`,
    or pass ``catalog_database`` to register the tables for SQL queries.
    """
    version = build_star(
        spark, source, resolve_output_dir(spark, output, "star_build"), buckets
    )
    if catalog_database:
        for table in STAR_TABLES:
            layout = version.layout(table)
            path = version.star_path(table)
            layout.register(
                spark, catalog_database, table.name, table.definitions, path
            )
    return version.summary()


def has_completed_build(spark: SparkSession, output_dir: str) -> bool:
    """Return whether :func:`star_build` has completed a build in ``output_dir``."""
    return bool(_list_completed_builds(spark, output_dir))


def _list_completed_builds(spark: SparkSession, output_dir: str) -> list[str]:
    return [
        name
        for name in list_child_names(spark, f"{output_dir}/_finished")
        if name.isdigit()
    ]


def get_latest_version(spark: SparkSession, output: str) -> StarVersion:
    """Return the latest completed build in ``output``."""
    completed_builds = _list_completed_builds(spark, output)
    if not completed_builds:
        raise FileNotFoundError(f"{output} holds no finished star")
    version_name = read_text_file(spark, f"{output}/_finished/{completed_builds[-1]}")
    if not (bucket_suffix := version_name.split("-")[3:]):
        raise ValueError(
            f"{output} was built without buckets; run star_build on it again"
        )
    return StarVersion(spark, f"{output}/{version_name}", int(bucket_suffix[0]))


def read_star(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the tables of the latest completed build in ``output``, keyed by table name."""
    version = get_latest_version(spark, output)
    return {table.name: version.stored(table) for table in STAR_TABLES}
