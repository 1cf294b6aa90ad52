"""Predict an airport's ownership or category from its other fields using logistic regression."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    nullif,
    struct,
)

from aerolake.functions.labels import CATEGORY_CODES, UNKNOWN, category_label
from aerolake.models.holdout import (
    Evaluation,
    evaluate,
    save_and_reload,
    with_train_test_split,
)
from aerolake.session import materialize, new_scratch_path
from aerolake.sources.tables import read_table

# SQL expressions for the features used in addition to the airport name.
_FEATURE_EXPRESSIONS = {
    "ppr": "ppr",
    "skydive": "skydive_activity",
    "winch": "winch_only",
    "runways": "least(runway_count, 6)",
    "iata": "iata != ''",
}
# Number of feature hashing buckets. More buckets mean fewer collisions between rare words.
NUM_FEATURES = 2**14
# Regularization strength, expressed as an equivalent row count so its effect shrinks as the training set grows.
_PRIOR_ROWS = 3
# Relative convergence tolerance for the loss or its gradient.
_TOLERANCE = 1e-3


def train_ownership_classifier(
    airports_df: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> Evaluation:
    """Predict ``p_private`` for every row and evaluate mean squared error against a base-rate baseline."""
    df = with_train_test_split(airports_df, col("is_private")).withColumn(
        "category", category_label("airport_type")
    )
    tokens = _feature_tokens(category="category", country="country")
    df = df.withColumns({"tokens": tokens, "label": col("actual").cast("int")})
    label_counts = _count_labels(df)
    scored_df = _with_probabilities(
        df, label_counts, 2, num_features, model_path
    ).selectExpr(
        "airport_id",
        "split",
        "actual",
        "chances[1] AS p_private",
        "chances[1] >= 0.5 AS predicted",
    )
    label = col("actual").cast("int")
    base_rate = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    return evaluate(
        scored_df,
        "mean squared error",
        (col("p_private") - label) ** 2,
        (base_rate - label) ** 2,
    )


def train_category_classifier(
    airports_df: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> Evaluation:
    """Predict the most likely category for every row and evaluate accuracy against a majority-class baseline.

    The saved model's class indices follow the order of ``CATEGORY_CODES``.
    """
    categories = list(CATEGORY_CODES)
    df = with_train_test_split(
        airports_df, nullif(category_label("airport_type"), lit(UNKNOWN))
    )
    label = array_position(lit(categories), col("actual")) - 1
    df = df.withColumns(
        {"tokens": _feature_tokens(private="is_private"), "label": label}
    )
    label_counts = _count_labels(df)
    candidates = (
        struct(
            col("chances")[i].alias("confidence"), lit(categories[i]).alias("predicted")
        )
        for i in label_counts or [0]
    )
    scored_df = (
        _with_probabilities(df, label_counts, len(categories), num_features, model_path)
        .withColumn("best", array_max(array(*candidates)))
        .select("airport_id", "split", "actual", "best.predicted", "best.confidence")
    )
    majority_class = categories[max(label_counts, key=label_counts.get, default=0)]
    return evaluate(
        scored_df,
        "accuracy",
        expr("predicted = actual"),
        col("actual") == majority_class,
    )


def _feature_tokens(**extra_features: str) -> Column:
    """Build one ``feature=value`` token per feature, including null values, plus the words of the airport name."""
    token_exprs = (
        f"'{name}=' || coalesce(string({value}), '')"
        for name, value in (_FEATURE_EXPRESSIONS | extra_features).items()
    )
    words_expr = r"regexp_extract_all(lower(coalesce(name, '')), '[\\p{L}\\p{M}]+', 0)"
    return expr(f"array({', '.join(token_exprs)}) || {words_expr}")


def _count_labels(df: DataFrame) -> dict[int, int]:
    """Count training rows per label. The result is safe to collect because it has at most one row per class."""
    return dict(df.filter("split = 'train'").groupBy("label").count().collect())


def _with_probabilities(
    df: DataFrame,
    label_counts: dict[int, int],
    num_classes: int,
    num_features: int,
    model_path: str,
) -> DataFrame:
    """Fit a model on the training rows' ``tokens`` and ``label``, and add class probabilities as ``chances``."""
    if len(label_counts) < 2:
        probabilities = (
            f"{float(i in label_counts) if label_counts else 1 / num_classes}D"
            for i in range(num_classes)
        )
        constant_model = SQLTransformer(
            statement=f"SELECT *, array({', '.join(probabilities)}) AS chances FROM __THIS__"
        )
        return save_and_reload(PipelineModel([constant_model]), model_path).transform(
            df
        )
    model = save_and_reload(
        _fit_pipeline(
            df.filter("split = 'train'"), sum(label_counts.values()), num_features
        ),
        model_path,
    )
    return model.transform(df).withColumn(
        "chances", vector_to_array(col("probability"))
    )


def _fit_pipeline(
    train_df: DataFrame, train_count: int, num_features: int
) -> PipelineModel:
    """Fit the classifier, aggregating rows with identical features and label into one weighted row first."""
    encoder = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features", binary=True
    )
    weighted_df = materialize(
        encoder.transform(train_df).groupBy("features", "label").count()
    )
    regression = LogisticRegression(
        weightCol="count",
        tol=_TOLERANCE,
        maxIter=2**31 - 1,
        regParam=_PRIOR_ROWS / train_count,
        standardization=False,
    )
    return PipelineModel([encoder, regression.fit(weighted_df)])


def predict_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each airport is private, including those with unknown ownership."""
    return train_ownership_classifier(
        read_table(spark, data_dir, "airports"),
        new_scratch_path(spark, "ownership-model"),
    ).rows


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each airport, including those with an unmapped type code."""
    return train_category_classifier(
        read_table(spark, data_dir, "airports"),
        new_scratch_path(spark, "category-model"),
    ).rows
