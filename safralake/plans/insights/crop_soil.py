"""Join sugarcane and soy data for all states with municipal soil carbon."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR
from safralake.functions.measures import (
    availability_status,
    has_production,
    state_to_region,
)
from safralake.operators.joins import compare_domains
from safralake.operators.quality import require_unique
from safralake.operators.reshape import pivot_first
from safralake.plans.crops.layers import REPORTED_MEASURES, read_reported_cells
from safralake.plans.insights.slices import with_soil_class
from safralake.plans.soil.layers import read_soil
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY
from safralake.session import run_together
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

NOT_IN_SOIL_EXPORT = "sem_correspondencia"
_CROP_KEY = [*MUNICIPALITY_YEAR_KEY, "cultura"]


def join_crops_and_soil(crop_cells: DataFrame, soil: DataFrame) -> DataFrame:
    """Pivot crops to one row per IBGE code, study year and crop, then left join soil carbon.

    Each row takes the lexicographically smallest municipality name. The join preserves the row
    count.
    """
    study_cells = crop_cells.filter(col("ano").between(FIRST_YEAR, LAST_YEAR))
    min_name = F.min(struct("municipio", "uf")).alias("name")
    line_order = ["arquivo", "linha"]
    crops = pivot_first(
        study_cells,
        _CROP_KEY,
        "variavel",
        REPORTED_MEASURES,
        "valor",
        line_order,
        min_name,
    )
    soil_carbon = (
        soil.groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(avg("carbono_solo_t_ha").alias("carbono_solo_t_ha"))
        .withColumn("status_solo", availability_status("carbono_solo_t_ha"))
    )
    return crops.join(soil_carbon, MUNICIPALITY_YEAR_KEY, "left").select(
        "codigo_ibge",
        "name.*",
        state_to_region("name.uf").alias("regiao"),
        "ano",
        "cultura",
        *REPORTED_MEASURES,
        "carbono_solo_t_ha",
        coalesce("status_solo", lit(NOT_IN_SOIL_EXPORT)).alias("status_solo"),
    )


def _find_unmatched_codes(crop_soil: DataFrame, soil: DataFrame) -> DataFrame:
    unmatched = compare_domains(
        crop_soil.select("codigo_ibge"), soil.select("codigo_ibge")
    )
    only_in_sql = "if(finding = 'missing', 'soil', 'crops')"
    return unmatched.selectExpr("codigo_ibge", f"{only_in_sql} AS only_in")


@job
def crop_soil_base(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``crop_soil``: cane and soy for all states with soil carbon and soil class.

    Soil classes are soil carbon terciles within each crop and year. Also writes ``by_soil_class``
    (totals per class) and ``one_sided_codes`` (codes found only in the crop or the soil data).
    """
    output_dir = resolve_output_dir(spark, output, "crop_soil_base")
    soil = read_soil(spark, source)
    crop_soil = materialize(
        join_crops_and_soil(read_reported_cells(spark, source), soil)
    )
    require_unique(crop_soil, _CROP_KEY, "crop_soil")
    flagged = crop_soil.withColumn(
        "tem_dado_producao", has_production("quantidade_produzida_t")
    )
    classified = with_soil_class(flagged, ["cultura", "ano"]).drop("tem_dado_producao")
    stored = write_table(classified, f"{output_dir}/crop_soil", ["cultura", "ano"])
    totals = stored.groupBy("cultura", "ano", "regiao", "uf", "classe_solo").agg(
        *(
            F.sum(name).alias(name)
            for name in ("area_plantada_ha", "quantidade_produzida_t")
        )
    )
    reports = {
        "by_soil_class": totals,
        "one_sided_codes": _find_unmatched_codes(crop_soil, soil),
    }
    run_together(
        spark,
        [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in reports.items()
        ],
    )
    return stored
