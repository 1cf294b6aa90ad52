"""Dashboard display labels for type codes, ownership and KPIs."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# The dashboard's French labels, and the type codes that each category covers.
UNKNOWN = "Inconnu"
OWNERSHIP_LABELS = {True: "Est privé", False: "Est public"}
CATEGORY_CODES = {
    "Aérodrome / Terrain": (1, 2, 3, 5, 6),
    "Héliport": (7, 8, 9),
    "Terrain de Vol à Voile": (4,),
    "Point de Navigation": (10, 11, 19),
    "Station de Navigation (Radio)": (12, 13, 14, 15, 16, 17, 18),
    "Phare": (20,),
}

# A KPI is red at or above this threshold and green below it.
RED_THRESHOLD = 80


def category_label(
    type_code_col: str, categories: Mapping[str, Collection[int]] = CATEGORY_CODES
) -> Column:
    """Map a type code to the first matching category, or ``UNKNOWN`` if the code is unmapped or null."""
    code = col(type_code_col)
    return coalesce(
        *(when(code.isin(*codes), label) for label, codes in categories.items()),
        lit(UNKNOWN)
    )


def ownership_label(
    is_private_col: str, labels: Mapping[bool, str] = OWNERSHIP_LABELS
) -> Column:
    """Return the private or public label, or ``UNKNOWN`` if the flag is null."""
    is_private = col(is_private_col)
    return (
        when(is_private, labels[True])
        .when(~is_private, labels[False])
        .otherwise(UNKNOWN)
    )


def colour_band(metric_col: str, red_threshold: int = RED_THRESHOLD) -> Column:
    """Return "red" if the metric is at or above the threshold, otherwise "green"."""
    return when(col(metric_col) >= red_threshold, "red").otherwise("green")
