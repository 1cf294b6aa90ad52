"""Data quality checks and cleaning for airport records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    length,
    lit,
    stack,
    trim,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from aerolake.functions.numbers import (
    finite_or_null,
    has_usable_position,
    is_plausible_elevation,
)
from aerolake.functions.text import normal_code, tidy_code, tidy_name
from aerolake.functions.times import instant_of
from aerolake.operators.joins import null_safe_join
from aerolake.schemas import AIRPORT_SCHEMA
from aerolake.session import new_scratch_path
from aerolake.sinks.parquet_table import ParquetTable, write_table
from aerolake.sources.tables import read_table

METERS_PER_FOOT = 0.3048
# Conversion factors to metres, keyed by a document's ``elevation.unit`` code (0 = metres, 1 = feet).
METERS_PER_UNIT = {0: 1.0, 1: METERS_PER_FOOT}


def clean(airports: DataFrame) -> DataFrame:
    """Normalize names and codes, parse timestamps, and replace sentinel values with nulls."""
    floats = {
        field.name: finite_or_null(field.name)
        for field in AIRPORT_SCHEMA
        if isinstance(field.dataType, FractionalType)
    }
    codes = {name: tidy_code(name) for name in ("icao", "iata", "country")}
    timestamps = {name: instant_of(name) for name in ("created_at", "updated_at")}
    other_columns = {
        "name": tidy_name("name"),
        "runway_count": expr("if(runway_count < 0, NULL, runway_count)"),
    }
    return airports.withColumns(floats | codes | timestamps | other_columns)


def apply_validation_rules(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing the rules each flattened row fails. A null result counts as a failure."""
    rules: dict[str, Column] = {
        "id": col("airport_id") != "",
        "name": trim("name") != "",
        "icao": col("icao").rlike(r"\A[A-Z0-9]{4,8}\z"),
        "country": col("_known_country"),
        "position": has_usable_position(),
        "elevation": isnull("elevation_meters")
        | is_plausible_elevation("elevation_meters"),
        "time": instant_of("created_at") <= instant_of("updated_at"),
    }
    failed_rules = array_compact(
        array(
            *(
                when(condition, None).otherwise(name)
                for name, condition in rules.items()
            )
        )
    )
    known_countries = countries.selectExpr("country", "true AS _known_country")
    return (
        null_safe_join(df, known_countries, ["country"], "left")
        .withColumn("problems", failed_rules)
        .drop("_known_country")
    )


def validate_and_quarantine(
    df: DataFrame, countries: DataFrame, path: str
) -> ParquetTable:
    """Write each row to the ``outcome=accepted`` or ``outcome=quarantined`` partition of the table at ``path``.

    A single write produces both partitions, so every row ends up in exactly one of them.
    """
    outcome = expr("if(array_size(problems) = 0, 'accepted', 'quarantined')")
    return write_table(
        apply_validation_rules(df, countries).withColumn("outcome", outcome),
        path,
        partition_by=["outcome"],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string, numeric or boolean column: null count, exact distinct count, finite range and max length.

    The table is scanned once and unpivoted, and value counts are partially aggregated before the shuffle.
    """
    fields = list(enumerate(df.schema))
    numeric_indices = [
        index for index, field in fields if isinstance(field.dataType, NumericType)
    ]
    stack_args = [f"{index}, {_profile_value_exprs(field)}" for index, field in fields]
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, text, number)"
    )
    # A zero-count placeholder row keeps each column in the result when the table is empty.
    placeholders = df.sparkSession.range(len(stack_args), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL", "0"
    )
    is_null = isnull("text") & isnull("number")
    numeric_value = when(col("place").isin(numeric_indices), finite_or_null("number"))
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .union(placeholders)
        .groupBy("place")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )
    return profile.select(
        lit(df.columns)[col("place")].alias("column_name"), *profile.columns[1:]
    )


def _profile_value_exprs(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"`{field.name}`, double(NULL)"
    return f"string(NULL), double(`{field.name}`)"


def find_code_conflicts(airports: DataFrame) -> DataFrame:
    """Return the normalized ICAO and IATA codes shared by two or more distinct airport ids."""
    stacked_codes = stack(
        lit(2), lit("icao"), normal_code("icao"), lit("iata"), normal_code("iata")
    )
    airports_with_id = airports.filter("airport_id IS NOT NULL")
    airport_codes = airports_with_id.select(
        "airport_id", "country", stacked_codes.alias("code_kind", "code")
    ).filter("code IS NOT NULL")
    min_max_aggs = (
        F.min("airport_id").alias("first_id"),
        F.max("airport_id").alias("last_id"),
    )
    id_ranges = airport_codes.groupBy("code_kind", "code").agg(*min_max_aggs)
    # Nearly every code maps to a single id, so compute the expensive distinct counts only for conflicting codes.
    return (
        null_safe_join(
            airport_codes,
            id_ranges.filter("first_id != last_id"),
            ["code_kind", "code"],
        )
        .groupBy(*id_ranges.columns)
        .agg(
            count_distinct("airport_id").alias("airports"),
            count_distinct("country").alias("countries"),
        )
        .select("code_kind", "code", "airports", "countries", "first_id", "last_id")
    )


def check_elevation_units(
    deliveries: DataFrame, tolerance_meters: float = 1
) -> DataFrame:
    """Convert each delivery's elevation to metres and check it against ellipsoidal height minus geoid height."""
    raw_value = col("raw_value")
    unit = col("unit")
    elevations = deliveries.select(
        "delivery_id",
        col("doc._id").alias("airport_id"),
        finite_or_null("doc.elevation.value").alias("raw_value"),
        "doc.elevation.unit",
        (
            finite_or_null("doc.elevationGeoid.hae").cast("double")
            - finite_or_null("doc.elevationGeoid.geoidHeight")
        ).alias("implied"),
    )
    verdict = (
        when(isnull("meters"), "unknown_unit")
        .when(isnull("implied"), "unchecked")
        .when(expr("abs(implied - meters)") <= tolerance_meters, "consistent")
        .otherwise("inconsistent")
    )
    factor = coalesce(
        *(when(unit == code, meters) for code, meters in METERS_PER_UNIT.items())
    )
    converted = elevations.filter(raw_value.isNotNull()).withColumn(
        "meters", raw_value.cast("double") * factor
    )
    checked = converted.withColumn("verdict", verdict)
    # Including the string columns in the keys lets Spark deduplicate with a hash aggregate instead of a sort.
    return checked.drop("implied").dropDuplicates(
        ["delivery_id", "airport_id", "verdict"]
    )


def clean_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned, properly typed copy of the airports table."""
    return write_table(
        clean(read_table(spark, data_dir, "airports")), new_scratch_path(spark, "clean")
    ).read()


def validate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each incoming row and list the validation rules it fails."""
    batches = read_table(spark, data_dir, "airport_batches")
    countries = read_table(spark, data_dir, "countries")
    validated = validate_and_quarantine(
        batches, countries, new_scratch_path(spark, "screened")
    ).read()
    return validated.selectExpr(
        "row_id", "airport_id", "outcome = 'accepted' AS accepted", "problems"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the airports table: nulls, distinct values, range and length."""
    return profile_columns(read_table(spark, data_dir, "airports"))


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ICAO and IATA codes assigned to more than one airport id."""
    return find_code_conflicts(read_table(spark, data_dir, "airports"))


def elevation_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived elevations to metres and check them against the geoid heights."""
    return check_elevation_units(read_table(spark, data_dir, "airport_documents"))
