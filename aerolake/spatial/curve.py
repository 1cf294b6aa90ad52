"""Z-order (Morton) space-filling curve, for sorting points so that spatial locality is mostly preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.spatial.sphere import AXES

CURVE_ORDER = ("coarse", "fine")

# Shifts and masks that spread 21 bits to every third bit position.
_CURVE_BITS = 21
_BIT_SPREAD_MASKS = {
    32: 0x001F00000000FFFF,
    16: 0x001F0000FF0000FF,
    8: 0x100F00F00F00F00F,
    4: 0x10C30C30C30C30C3,
    2: 0x1249249249249249,
}


def with_curve_order(points: DataFrame) -> DataFrame:
    """Add a two-word Z-order key by interleaving the bits of the axes. Its resolution is a few micrometres."""
    quantised = {
        axis: f"floor(({axis} + 1) * {2 ** (2 * _CURVE_BITS - 1) - 1}D)"
        for axis in AXES
    }
    bit_exprs = {
        f"coarse_{axis}": f"{coord} >> {_CURVE_BITS}"
        for axis, coord in quantised.items()
    }
    bit_exprs |= {
        f"fine_{axis}": f"{coord} % {2**_CURVE_BITS}"
        for axis, coord in quantised.items()
    }
    df = points.withColumns({name: F.expr(expr) for name, expr in bit_exprs.items()})
    for shift, mask in _BIT_SPREAD_MASKS.items():
        spread_exprs = (
            f"({name} | ({name} << {shift})) & {mask} AS {name}" for name in bit_exprs
        )
        df = df.selectExpr(*points.columns, *spread_exprs)
    key_exprs = (
        f"4 * {word}_x + 2 * {word}_y + {word}_z AS {word}" for word in CURVE_ORDER
    )
    return df.selectExpr(*points.columns, *key_exprs)
