"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact sums of money stored as doubles: each value becomes a decimal first, so
# the sum itself has no rounding drift; 38 digits with 10 after the point keep
# every double that holds cents (or a float price times a quantity) intact.
MONEY = "decimal(38,10)"


def exact_sum(col: Column | str, digits: int = 2) -> Column:
    """Sum as decimals, then round and return a double (NULL if all are NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.sum(c.cast(MONEY)), digits).cast("double")


def compose_message(cols: Sequence[str], sep: str = ",") -> Column:
    """Cast each column to text and join them; a NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def geo_point(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
              name: str = "location") -> DataFrame:
    """Replace two coordinate columns by one ``struct<lat, lon>`` in the place of ``lat``."""
    point = F.struct(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    out = []
    for c in df.columns:
        if c == lat:
            out.append(point.alias(name))
        elif c != lon:
            out.append(F.col(c))
    return df.select(*out)


def rows_to_json(cols: Sequence[str] | None = None, df: DataFrame | None = None) -> Column:
    """One JSON object per row; NULL values are written as JSON null, not left out."""
    names = list(cols) if cols is not None else (df.columns if df is not None else ["*"])
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def threshold_label(col: Column | str, threshold: float = 3.0,
                    above: str = "outlier", otherwise: str = "normal") -> Column:
    """``above`` when the value is strictly greater than ``threshold``, else ``otherwise``.

    NULL and NaN fall in ``otherwise`` (Spark orders NaN above every number, so it
    is tested first).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & ~F.isnan(c) & (c > F.lit(threshold)), F.lit(above)).otherwise(
        F.lit(otherwise))


def unpivot_struct_column(df: DataFrame, pairs: Sequence[tuple[str, Column]],
                          name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row-per-key frame into (name, value) rows from the given pairs."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    return df.select(F.inline(arr))
