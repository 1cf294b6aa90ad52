"""Spatial regression models that estimate values from position alone."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    when,
)

from aerolake.functions.numbers import (
    finite_or_null,
    has_usable_position,
    is_plausible_elevation,
)
from aerolake.models.holdout import (
    Evaluation,
    evaluate_regression,
    save_and_reload,
    median_train_label,
    with_train_test_split,
)
from aerolake.operators.joins import null_safe_join
from aerolake.session import materialize, materialize_and_count, new_scratch_path
from aerolake.sources.tables import read_table
from aerolake.spatial.nearest import find_nearest_neighbours
from aerolake.spatial.sphere import (
    AXES,
    POSITION_COLUMNS,
    km_to_chord,
    cube_indexes,
    with_xyz,
)

# Polynomial terms in x, y and z are collinear on a sphere; a small ridge penalty makes the solution unique.
_RIDGE_PENALTY = 1e-4
# Number of reweighting iterations, each of which downweights grid cells with unusually large residuals.
_REFITS = 2
# Neighbours within this distance get roughly equal weight.
_SMOOTHING_KM = 2


def fit_declination_model(
    airports_df: DataFrame, model_path: str, degree: int = 6, cell_km: float = 130
) -> Evaluation:
    """Fit magnetic declination as a polynomial on the unit sphere and save the model to ``model_path``.

    These polynomials span the spherical harmonics up to ``degree`` and are continuous across the antimeridian.
    Training uses one count-weighted median per grid cell of size ``cell_km`` (about 47,000 cells by default), so
    its cost is independent of table size. Labels beyond 180 degrees in magnitude are invalid and excluded from
    training, and a Huber loss limits the influence of the remaining outliers.
    """
    df = with_xyz(
        with_train_test_split(
            airports_df.filter(has_usable_position()), finite_or_null("mag_declination")
        )
    )
    centroid_cols = (avg(axis).alias(axis) for axis in AXES)
    cells_df, cell_count = materialize_and_count(
        df.filter("split = 'train' AND abs(actual) <= 180")
        .groupBy(*cube_indexes(km_to_chord(cell_km)))
        .agg(
            *centroid_cols,
            percentile_approx("actual", 0.5).alias("actual"),
            count("*").alias("weight"),
        )
    )
    median = median_train_label(df)
    if not cell_count:
        constant_model = SQLTransformer(
            statement=f"SELECT *, double({median}) AS estimate FROM __THIS__"
        )
        return evaluate_regression(
            save_and_reload(PipelineModel([constant_model]), model_path).transform(df),
            median,
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(AXES), outputCol="point"),
            PolynomialExpansion(degree=degree, inputCol="point", outputCol="features"),
            LinearRegression(
                labelCol="actual",
                weightCol="weight",
                predictionCol="estimate",
                regParam=_RIDGE_PENALTY,
            ),
        ]
    )
    model = pipeline.fit(cells_df)
    for _ in range(_REFITS):
        residuals_df = model.transform(cells_df).select(
            *cells_df.columns, expr("abs(estimate - actual) AS miss")
        )
        huber_delta = (
            residuals_df.agg(2 * percentile_approx("miss", 0.5)).first()[0] or math.inf
        )
        model = pipeline.fit(
            residuals_df.withColumn(
                "weight", col("weight") / greatest(col("miss") / huber_delta, lit(1))
            )
        )
    return evaluate_regression(save_and_reload(model, model_path).transform(df), median)


def fit_elevation_model(
    airports_df: DataFrame,
    k: int = 5,
    max_km: float = 100,
    cells_per_degree: int = 1000,
) -> Evaluation:
    """Estimate elevation as the inverse-distance-weighted median of the training points at or nearest each position.

    The median is robust to elevations mistakenly entered in feet. Up to ``k`` neighbours are used; if none is within
    ``max_km``, the estimate falls back to the global training median. Positions are snapped to grid cells, about
    100 m wide at the default ``cells_per_degree``, which bounds the search density regardless of row count.
    """
    label = when(is_plausible_elevation("elevation_meters"), col("elevation_meters"))
    df = with_train_test_split(airports_df.filter(has_usable_position()), label)
    cell_cols = {
        f"spot_{name}": rint(col(name) * cells_per_degree) / cells_per_degree
        for name in POSITION_COLUMNS
    }
    df = df.withColumns(cell_cols)
    elevations_df = (
        df.groupBy(*cell_cols)
        .agg(expr("avg(actual) FILTER (WHERE split = 'train')"))
        .toDF(*POSITION_COLUMNS, "height")
    )
    nodes_df = materialize(
        elevations_df.withColumn("node", monotonically_increasing_id())
    )

    node_window = Window.partitionBy("node")
    weight_sum = F.sum(1 / (col("distance_km") + _SMOOTHING_KM))
    medians_df = (
        find_nearest_neighbours(nodes_df, k, max_km, value="height", include_self=True)
        .withColumn(
            "share",
            weight_sum.over(node_window.orderBy("neighbour"))
            / weight_sum.over(node_window),
        )
        .filter("share >= 0.5")
        .groupBy("node")
        .agg(F.min("neighbour").alias("local"))
    )
    cell_estimates_df = (
        nodes_df.select("node", *POSITION_COLUMNS)
        .toDF("node", *cell_cols)
        .join(medians_df, "node", "left")
    )

    median = median_train_label(df)
    scored_df = null_safe_join(df, cell_estimates_df, list(cell_cols)).withColumn(
        "estimate", coalesce("local", lit(median))
    )
    return evaluate_regression(scored_df, median)


def estimate_declination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global magnetic declination model and apply it to every airport with a valid position."""
    return fit_declination_model(
        read_table(spark, data_dir, "airports"),
        new_scratch_path(spark, "declination-model"),
    ).rows


def estimate_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's elevation from its neighbours to impute missing and placeholder values."""
    return fit_elevation_model(read_table(spark, data_dir, "airports")).rows
