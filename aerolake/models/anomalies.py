"""Rank records by anomaly score, with a reason for each, using histograms of the table itself.

Each trait is a feature conditioned on a context, such as the runway count within a category. Its surprisal is the
log ratio of the most common value's frequency to the observed value's frequency in that context. A record's score
is the sum of its surprisals: a conditional form of the histogram-based outlier score (Goldstein and Dengel, 2012).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log,
    regexp_extract,
    struct,
    upper,
    when,
    zeroifnull,
)

from aerolake.functions.labels import category_label
from aerolake.functions.numbers import clamp, finite_or_null, has_usable_position
from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import number_rows
from aerolake.session import materialize, new_scratch_path
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table

# Maps each trait to its (context, value) feature names in ``_with_features``. Null values are not scored.
TRAITS = {
    "runways_for_category": ("category", "runways"),
    "flags_for_category": ("category", "flags"),
    "position_for_country": ("country_code", "area"),
    "elevation_for_area": ("area", "elevation"),
    "declination_for_area": ("area", "declination"),
    "heights_disagree": ("anywhere", "height_gap"),
}


def _with_features(airports_df: DataFrame) -> DataFrame:
    """Add ``features``, a struct of categorical features whose cardinality is bounded regardless of table size."""
    grid_cell = expr("floor(longitude / 10) * 10 || ',' || floor(latitude / 10) * 10")
    elevation = finite_or_null("elevation_meters")
    flags = (
        when(col(name), name)
        for name in ("ppr", "is_private", "skydive_activity", "winch_only")
    )
    features = {
        "anywhere": lit(""),
        "category": category_label("airport_type"),
        "country_code": upper(regexp_extract("country", r"\A *([A-Za-z]{2}) *\z", 1)),
        "area": when(has_usable_position(), grid_cell).otherwise("nowhere"),
        "flags": concat_ws("+", *flags),
        "runways": _bin(expr("nullif(runway_count, -1)"), 1, 10),
        "elevation": _bin(elevation, 500, 9500),
        "declination": _bin(finite_or_null("mag_declination"), 5, 185),
        "height_gap": _bin(
            finite_or_null("hae") - finite_or_null("geoid_height") - elevation, 100, 500
        ),
    }
    return airports_df.withColumn(
        "features", struct(*(value.alias(name) for name, value in features.items()))
    )


def _bin(value: Column, width: int, limit: int) -> Column:
    """Clamp ``value`` to ``[-limit, limit]`` and return the nearest multiple of ``width`` as a string."""
    return (floor(clamp(value, -limit, limit) / width + 0.5) * width).cast("string")


def fit_surprisal_model(airports_df: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) of each observed ``(trait, context, value)`` in a single pass.

    Counts are leave-one-out: a record's own contribution is replaced by the value's relative frequency across the
    table. Globally rare values therefore score high even in a context with few records.
    """
    stack_args = ", ".join(
        f"'{name}', features.{context}, features.{value}"
        for name, (context, value) in TRAITS.items()
    )
    unpivoted_df = _with_features(airports_df).selectExpr(
        f"stack({len(TRAITS)}, {stack_args}) AS (trait, context, value)"
    )
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL").groupBy(*unpivoted_df.columns).count()
    )
    value_total, trait_total = (
        F.sum("count").over(Window.partitionBy("trait", *extra_keys))
        for extra_keys in (["value"], [])
    )
    support_df = counts_df.withColumn(
        "support", col("count") - 1 + value_total / trait_total
    )
    max_support = F.max("support").over(Window.partitionBy("trait", "context"))
    return support_df.select(
        *unpivoted_df.columns, log(max_support / col("support")).alias("surprise")
    )


def score_records(airports_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``reason``, the highest-scoring trait. Unseen values get the model's maximum surprisal."""
    df = _with_features(airports_df).withColumn(
        "rarest", model_df.agg(zeroifnull(F.max("surprise"))).scalar()
    )
    for name, (context, value) in TRAITS.items():
        lookup_df = model_df.filter(col("trait") == name).drop("trait")
        keyed_df = df.selectExpr(
            "*", f"features.{context} AS context", f"features.{value} AS value"
        )
        surprisal = expr("if(value IS NULL, 0, coalesce(surprise, rarest))")
        df = (
            null_safe_join(keyed_df, lookup_df, ["context", "value"], "left")
            .withColumn(name, surprisal)
            .drop(*lookup_df.columns)
        )
    top_trait = greatest(
        *(
            struct(col(name).alias("surprise"), lit(name).alias("trait"))
            for name in TRAITS
        )
    )
    scored_df = df.withColumn("score", expr(" + ".join(TRAITS)))
    return scored_df.select(
        *airports_df.columns,
        "score",
        when(col("score") > 0, top_trait["trait"]).alias("reason"),
    )


def rank_for_review(airports_df: DataFrame, model_path: str) -> DataFrame:
    """Fit the model on ``airports_df``, save it to ``model_path``, and rank all rows by descending score."""
    model_df = write_table(fit_surprisal_model(airports_df), model_path).read()
    output_cols = ("airport_id", "name", "country", "airport_type", "score", "reason")
    # Use a unique row ID as the final sort key so identical rows can be spread across partitions, avoiding skew.
    scored_df = materialize(
        score_records(airports_df, model_df).selectExpr(
            *output_cols, "monotonically_increasing_id() AS copy"
        )
    )
    ranked_df, _ = number_rows(scored_df, [desc("score"), *output_cols, "copy"], "rank")
    return ranked_df.select("rank", *output_cols)


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored records for review, most anomalous first, with a reason for each."""
    return rank_for_review(
        read_table(spark, data_dir, "airports"), new_scratch_path(spark, "surprises")
    )
