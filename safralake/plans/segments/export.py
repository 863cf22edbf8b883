"""Export job for the segmented data layer."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from safralake.catalog import job
from safralake.operators.reshape import union_tagged
from safralake.plans.crops.layers import read_crops
from safralake.plans.soil.change import soil_change_classes
from safralake.session import run_once, run_together
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_segments, write_table
from safralake.storage import materialize, resolve_output_dir

# Source table and SQL partition expression for each segmentation.
SEGMENTATIONS = {
    "territorial": ("crops", "uf"),
    "bioma": ("crops_with_biome", "bioma"),
    "agropecuaria": ("crops", "cultura"),
    "solo": ("soil_changes", "classe"),
    "cobertura_terra": ("land_cover", "classe"),
    "clima": ("weather_daily", "year(data)"),
    "emissoes": ("emission_inventory", "setor_de_emissao"),
}


@job
def segment_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export data partitioned by territory, biome, crop, soil, cover, year and sector.

    Each segmentation is a directory with all rows and columns of its source table; use
    ``read_segment`` to read a single segment. ``manifest`` records each source table and partition
    expression. Returns the number of rows written per segment.
    """
    output_dir = resolve_output_dir(spark, output, "segment_export")
    get_crops = run_once(lambda: materialize(read_crops(spark, source)))

    def get_crops_with_biome() -> DataFrame:
        register_df = read_input(spark, source, "municipal_register")
        biomes = register_df.groupBy("codigo_ibge").agg(F.min("bioma").alias("bioma"))
        return get_crops().join(biomes, "codigo_ibge", "left")

    builders = {
        "crops": get_crops,
        "crops_with_biome": get_crops_with_biome,
        "soil_changes": partial(soil_change_classes, spark, source),
    }

    def export_segmentation(name: str) -> DataFrame:
        table, partition_expr = SEGMENTATIONS[name]
        df = (
            builders[table]() if table in builders else read_input(spark, source, table)
        )
        return write_segments(df, f"{output_dir}/{name}", expr(partition_expr)).select(
            "segment"
        )

    written_dfs = run_together(
        spark, [partial(export_segmentation, name) for name in SEGMENTATIONS]
    )
    manifest = [
        {
            "segmentation": name,
            "source": table,
            "criterion": partition_expr,
            "read_from": str(source),
        }
        for name, (table, partition_expr) in SEGMENTATIONS.items()
    ]
    manifest_df = spark.createDataFrame(pa.Table.from_pylist(manifest)).coalesce(1)
    write_table(manifest_df, f"{output_dir}/manifest")
    return (
        union_tagged(dict(zip(SEGMENTATIONS, written_dfs)), "segmentation")
        .groupBy("segmentation", "segment")
        .agg(count("*").alias("row_count"))
    )
