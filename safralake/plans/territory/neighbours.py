"""Graph analyses of the adjacency between municipalities that share a border."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
)

from safralake.catalog import job
from safralake.domain import STUDY_YEARS
from safralake.functions.columns import explode_years
from safralake.functions.parsing import parse_municipality_code
from safralake.operators.graph import connected_components, find_nearest_sources
from safralake.operators.joins import join_lookup
from safralake.operators.quantiles import compute_exact_quantiles
from safralake.operators.spatial import border_graph
from safralake.plans.star.facts import read_crop_fact
from safralake.plans.territory.boundaries import read_study_boundaries
from safralake.plans.weather.climate import read_study_site_years
from safralake.plans.weather.stations import locate_station_years
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.storage import materialize

# Latitude band height. For search locality, edges are grouped by band and ordered west to east.
_BAND_DEGREES = 8
# Codes have seven digits, so year * _NODE_ID_MULTIPLIER + code is unique per municipality-year.
_NODE_ID_MULTIPLIER = 10**7


@job
def station_border_hops(spark: SparkSession, source: str) -> DataFrame:
    """Compute the border hops from each municipality to the nearest one with a station, per year.

    A high hop count indicates a gap in the station network; null means no station is reachable.
    """
    boundaries = read_study_boundaries(spark, source)
    # IDs are assigned in code order, so the smallest ID also has the smallest code.
    codes = (
        boundaries.selectExpr("cd_mun AS codigo_ibge").distinct().orderBy("codigo_ibge")
    )
    municipality_ids = materialize(
        codes.withColumn("number", monotonically_increasing_id())
    )
    indexed_boundaries = boundaries.join(
        municipality_ids, col("cd_mun") == col("codigo_ibge")
    )

    def find_station_municipalities() -> DataFrame:
        locations = locate_station_years(
            read_study_site_years(spark, source), boundaries
        )
        valid_locations = locations.filter("qualidade_geografica = 'ok'")
        return materialize(
            valid_locations.selectExpr("codigo_ibge", "ano", "TRUE AS hosts").distinct()
        )

    station_municipalities, (representatives, border_edges) = run_together(
        spark,
        [
            find_station_municipalities,
            partial(border_graph, indexed_boundaries, "number"),
        ],
    )
    municipality_years = materialize(
        municipality_ids.join(representatives, "number", "left")
        .select("*", explode_years(STUDY_YEARS))
        .join(station_municipalities, ["codigo_ibge", "ano"], "left")
    )
    # Search from ``first`` to ``last`` representatives, so identical geometries are one hop apart.
    source_nodes = municipality_years.filter("hosts").selectExpr(
        "ano AS layer", "first AS node", "number AS source"
    )
    locality_keys = [floor(col("latitude") / _BAND_DEGREES), col("longitude")]
    nearest_sources = (
        find_nearest_sources(source_nodes, border_edges, locality_keys)
        .join(municipality_ids, col("source") == col("number"))
        .selectExpr(
            "layer AS ano", "node AS last", "hops", "codigo_ibge AS source_code"
        )
    )
    return municipality_years.join(nearest_sources, ["last", "ano"], "left").selectExpr(
        "codigo_ibge",
        "ano",
        "if(hosts, 0, hops) AS hops",
        "if(hosts, codigo_ibge, source_code) AS source_codigo_ibge",
    )


@job
def soy_belts(spark: SparkSession, source: str) -> DataFrame:
    """Find contiguous belts of municipalities at or above each year's median soy production.

    Each row includes its belt's ID (the smallest municipality code), size and total production.
    """

    def find_top_producers() -> DataFrame:
        production = materialize(
            read_crop_fact(spark, source).selectExpr(
                "codigo_ibge", "ano", "quantidade_produzida_t AS tonnes"
            )
        )
        # Small enough to broadcast: one median per study year.
        medians = broadcast(
            compute_exact_quantiles(production, ["ano"], "tonnes", {"median": 0.5})
        )
        return production.join(medians, "ano").filter("tonnes >= median")

    boundaries = (
        read_input(spark, source, "municipal_boundaries")
        .withColumn("codigo_ibge", parse_municipality_code("cd_mun"))
        .dropna(subset="codigo_ibge")
    )
    top_producers, (representatives, border_edges) = run_together(
        spark, [find_top_producers, partial(border_graph, boundaries, "codigo_ibge")]
    )
    members = materialize(
        top_producers.join(representatives, "codigo_ibge", "left").withColumn(
            "node", expr(_node_id_sql("nvl(first, codigo_ibge)"))
        )
    )
    member_nodes = members.select("first", "ano", "node").distinct()
    member_edges = (
        border_edges.join(member_nodes, col("a") == col("first"))
        .selectExpr("node AS a", f"{_node_id_sql('b')} AS b")
        .join(member_nodes.selectExpr("node AS b"), "b", "semi")
    )
    components = connected_components(members, member_edges)
    belts = components.groupBy("component").agg(
        F.min("codigo_ibge").alias("belt_id"),
        count("*").alias("belt_size"),
        F.sum("tonnes").alias("belt_producao_t"),
    )
    return join_lookup(components, belts, ["component"]).select(
        "codigo_ibge", "ano", "belt_id", "belt_size", "belt_producao_t"
    )


def _node_id_sql(code_sql: str) -> str:
    return f"bigint(ano) * {_NODE_ID_MULTIPLIER} + {code_sql}"
