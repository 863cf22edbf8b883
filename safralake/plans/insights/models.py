"""Spark ML models trained on the panel: yield prediction and municipality clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from safralake.catalog import job
from safralake.domain import LAST_YEAR
from safralake.functions.columns import sum_columns, any_of
from safralake.functions.statistics import varies
from safralake.plans.insights.opportunity import SCORE_COMPONENTS
from safralake.plans.insights.panel import CLIMATE, COVER, CROP, read_panel
from safralake.storage import materialize


def _standardise_features(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of z-scores using statistics from ``df``; nulls and constants become 0."""
    stats = df.agg(
        *(struct(avg(name), when(varies(name), stddev_pop(name))) for name in columns)
    ).first()
    z_scores = [
        f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0)" if stddev else "0D"
        for name, (mean, stddev) in zip(columns, stats)
    ]
    return expr(f"array({', '.join(z_scores)})")


def _build_yield_features(year: int) -> dict[str, str]:
    """Map feature names to SQL expressions. Yields from ``year`` are excluded to avoid leakage."""

    def leave_one_out_mean(measure: str) -> str:
        # Average over the municipality's training years, excluding the current row's year.
        train_value = f"if(ano < {year}, {measure}, NULL)"
        window = "OVER (PARTITION BY codigo_ibge)"
        return (
            f"try_divide(sum({train_value}) {window} - coalesce({train_value}, 0), "
            f"count({train_value}) {window} - int({train_value} IS NOT NULL))"
        )

    climate_columns = ["precipitacao_mm", "temperatura_c", "umidade_pct"]
    site_columns = [
        "carbono_solo_t_ha",
        "pct_cobertura_natural",
        "latitude",
        "longitude",
    ]
    return {
        "usual_yield": leave_one_out_mean("rendimento_kg_ha"),
        "years_since_usual": f"ano - {leave_one_out_mean('ano')}",
        "log_area": "ln(area_plantada_ha)",
        **{
            f"unusual_{name}": f"{name} - {leave_one_out_mean(name)}"
            for name in climate_columns
        },
        **{name: name for name in climate_columns + site_columns},
    }


def predict_yield(
    panel: DataFrame, year: int = LAST_YEAR, shrinkage: float = 0.05
) -> DataFrame:
    """Fit a ridge regression on the years before ``year`` and predict that year's yields."""
    features = _build_yield_features(year)
    features_df = materialize(
        panel.filter(f"rendimento_kg_ha > 0 AND ano <= {year}").selectExpr(
            "codigo_ibge",
            "ano",
            "rendimento_kg_ha AS actual_kg_ha",
            *(f"{sql} AS {name}" for name, sql in features.items()),
        )
    )
    train_df = features_df.filter(f"ano < {year}")
    test_df = features_df.filter(f"ano = {year}")
    mean, stddev, min_yield, max_yield = train_df.agg(
        *(agg_fn("actual_kg_ha") for agg_fn in (avg, stddev_pop, F.min, F.max))
    ).first()
    baseline = predicted = lit(mean).cast("double")
    if min_yield != max_yield:
        feature_vector = array_to_vector(
            _standardise_features(train_df, list(features))
        )
        regression = LinearRegression(
            labelCol="actual_kg_ha", regParam=shrinkage * stddev, solver="normal"
        )
        model = regression.fit(train_df.withColumn("features", feature_vector))
        test_df = model.transform(test_df.withColumn("features", feature_vector))
        predicted = least(greatest("prediction", lit(min_yield)), lit(max_yield))
    return test_df.select(
        "codigo_ibge",
        "actual_kg_ha",
        baseline.alias("baseline_kg_ha"),
        predicted.alias("predicted_kg_ha"),
    )


@job
def soy_yield_model(
    spark: SparkSession, source: str, year: int = LAST_YEAR
) -> DataFrame:
    """Predict each municipality's soy yield from earlier harvests, climate, soil and land cover.

    ``year`` is held out. For evaluation, each prediction is returned with the actual yield and a
    training-mean baseline. Predictions are clipped to the range of the training yields.
    """
    return predict_yield(read_panel(spark, source, [CROP, CLIMATE, COVER]), year)


@dataclass(frozen=True)
class KMeansConfig:
    """Convergence criteria and partition count for k-means training.

    A fit stops after ``iterations`` or once no centroid moves by ``tolerance``. It is retried with
    twice the iterations and a tenth of the tolerance until at least ``nearest_share`` of the rows
    are assigned to their nearest centroid. Initialisation samples per partition, so results depend
    on ``partitions`` as well as the seed; increase it for hundreds of millions of rows.
    """

    iterations: int = 25
    tolerance: float = 0.02
    nearest_share: float = 0.95
    partitions: int = 8


def _with_centroid_distances(clustered_df: DataFrame, num_features: int) -> DataFrame:
    """Add distances to the assigned centroid (``distance``) and the closest one (``nearest``)."""
    centroid_aggs = [avg(col("point")[axis]) for axis in range(num_features)]
    distances = {
        cluster: sqrt(
            sum_columns(
                (col("point")[axis] - coord) ** 2 for axis, coord in enumerate(centroid)
            )
        )
        for cluster, *centroid in clustered_df.groupBy("cluster")
        .agg(*centroid_aggs)
        .collect()
    }
    distance_array = array(*distances.values())
    assigned_distance = map_from_arrays(lit(list(distances)), distance_array)[
        col("cluster")
    ]
    return clustered_df.withColumns(
        {"distance": assigned_distance, "nearest": array_min(distance_array)}
    )


def cluster_profiles(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int,
    convergence: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Run k-means on standardised columns; return each code's cluster and centroid distance."""
    df = materialize(df.select("codigo_ibge", *columns))
    if not df.agg(any_of(map(varies, columns))).first()[0]:
        return df.selectExpr("codigo_ibge", "0 AS cluster", "0D AS distance")
    points = materialize(
        df.select("codigo_ibge", _standardise_features(df, columns).alias("point"))
        .repartition(convergence.partitions, "codigo_ibge")
        .sortWithinPartitions("codigo_ibge")
    ).withColumn("features", array_to_vector("point"))
    iterations = convergence.iterations
    tolerance = convergence.tolerance
    while True:
        kmeans = KMeans(
            k=k, seed=seed, maxIter=iterations, tol=tolerance, predictionCol="cluster"
        )
        distances_df = _with_centroid_distances(
            kmeans.fit(points).transform(points), len(columns)
        )
        nearest_share = distances_df.selectExpr(
            "avg(int(distance <= nearest + 1e-9))"
        ).first()[0]
        if nearest_share >= min(convergence.nearest_share, 1):
            return distances_df.select("codigo_ibge", "cluster", "distance")
        iterations = max(2 * iterations, 1)
        tolerance = tolerance / 10


@job
def municipality_clusters(
    spark: SparkSession,
    source: str,
    year: int = LAST_YEAR,
    k: int = 5,
    seed: int = 42,
    convergence: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Cluster a year's soy municipalities on the five components of the opportunity index."""
    feature_columns = [component.column for component in SCORE_COMPONENTS]
    producers = read_panel(spark, source).filter(f"ano = {year} AND producao_t > 0")
    return cluster_profiles(
        producers.dropna(subset=feature_columns), feature_columns, k, seed, convergence
    )
