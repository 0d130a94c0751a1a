"""Feature preparation on MLlib and DataFrame expressions.

Only model-sized results reach the driver: per-column deviations, category
labels, principal components. The rows themselves stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.models.components import PrincipalComponents
from tablewright.operators.profile import cardinality_profile


# ------------------------------------------------------------------ scaling

def sample_deviations(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column, in one aggregate."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def scale_by_deviation(df: DataFrame, cols: Sequence[str],
                       deviations: dict[str, float | None] | None = None,
                       suffix: str = "") -> DataFrame:
    """Divide each column by its sample standard deviation, without centring.

    A column whose deviation is 0 or undefined becomes 0, as MLlib's
    ``StandardScaler`` does.
    """
    devs = deviations if deviations is not None else sample_deviations(df, cols)
    out = {}
    for c in cols:
        s = devs[c]
        out[f"{c}{suffix}"] = (F.col(c).cast("double") / F.lit(s)) if s else F.lit(0.0)
    return df.withColumns(out)


def with_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector (in the given order)."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def vector_as_array(col: str | Column) -> Column:
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


@dataclass
class Standardizer:
    """Centre and scale by the population mean and deviation; keeps the fitted values.

    A constant column is centred only, so it becomes 0.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Standardizer":
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})

    def transform(self, df: DataFrame, prefix: str = "z_",
                  names: dict[str, str] | None = None) -> DataFrame:
        names = names or {}
        return df.withColumns({
            names.get(c, f"{prefix}{c}"): (F.col(c).cast("double") - F.lit(m)) / F.lit(self.deviations[c] or 1.0)
            for c, m in self.means.items()})

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the fitted values as a table, one row per column."""
        rows = [(c, m, self.deviations[c]) for c, m in self.means.items()]
        spark.createDataFrame(rows, "name string, mean double, deviation double").write.parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Standardizer":
        rows = spark.read.parquet(path).collect()
        return cls({r["name"]: r["mean"] for r in rows}, {r["name"]: r["deviation"] for r in rows})

    def inverse(self, col: Column | str, name: str) -> Column:
        """Map a standardised value of column ``name`` back to original units."""
        c = F.col(col) if isinstance(col, str) else col
        return c * F.lit(self.deviations[name]) + F.lit(self.means[name])


# --------------------------------------------------------------- categories

def string_index(cols: Sequence[str], invalid: str = "error", suffix: str = "_index") -> StringIndexer:
    """Categories to indices, most frequent first, ties by value (binary order)."""
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=invalid)


def one_hot(cols: Sequence[str], suffix: str = "_onehot") -> OneHotEncoder:
    """Indices to indicator vectors; the last category gets no slot."""
    return OneHotEncoder(inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
                         dropLast=True, handleInvalid="error")


def assemble_features(cols: Sequence[str], out: str = "features", invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def category_encoding(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Index each category column over the whole table, one-hot it dropping the last
    category, and concatenate the indicators in column order.

    Indices are learnt from every row (NULLs are not categories); rows with a
    NULL in any of the columns are then left out.
    """
    indexer = string_index(cols, invalid="error").fit(df)
    complete = df.na.drop("any", subset=list(cols))
    indexed = indexer.transform(complete)
    parts = [one_hot_array(f"{c}_index", len(labels)) for c, labels in zip(cols, indexer.labelsArray)]
    return indexed.select(id_col, F.concat(*parts).alias("features"))


def one_hot_array(index_col: str, categories: int) -> Column:
    """Indicator array of ``categories - 1`` slots for an index column; the last index sets none."""
    idx = F.col(index_col).cast("int")
    if categories <= 1:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(categories - 2)),
                       lambda j: F.when(j == idx, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass
class ColumnRoles:
    """How each column of a table enters a model."""

    label: str
    discarded: list[str]
    categorical: list[str] = field(default_factory=list)
    one_hot: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    profile: list[tuple] = field(default_factory=list)


def auto_encode(df: DataFrame, label: str, discard: Sequence[str], count_all: bool = True) -> ColumnRoles:
    """Decide each column's role and encoded width from one cardinality profile.

    Strings are categorical and every other type numeric; a categorical column is
    one-hot encoded when it has more than two values (NULL counting as one), and
    is otherwise used as an index. Only text columns need their values counted for that;
    without ``count_all`` the others report 0. Raises unless every column gets exactly one role.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != label and f.name not in discard]
    card = dict.fromkeys(df.columns, (0, 0))
    if count_all or texts:
        card |= {r.column_name: (r.distinct_values, r.distinct_non_null)
                 for r in cardinality_profile(df, None if count_all else texts).collect()}
    roles = ColumnRoles(label=label, discarded=list(discard))
    assigned: dict[str, list[str]] = {c: [] for c in df.columns}
    for f in df.schema.fields:
        c = f.name
        if c == label:
            assigned[c].append("label")
        if c in discard:
            assigned[c].append("discarded")
        if c != label and c not in discard:
            if isinstance(f.dataType, T.StringType):
                assigned[c].append("categorical")
                roles.categorical.append(c)
                if card[c][0] > 2:
                    roles.one_hot.append(c)
            else:
                assigned[c].append("numeric")
                roles.numeric.append(c)
    bad = {c: r for c, r in assigned.items() if len(r) != 1}
    if bad:
        raise ValueError(f"columns without exactly one role: {bad}")
    for c in df.columns:
        role = assigned[c][0]
        distinct, non_null = card[c]
        hot = c in roles.one_hot
        width = (non_null - 1 if hot else 1) if role == "categorical" else (1 if role == "numeric" else 0)
        roles.profile.append((c, role, int(distinct), hot, int(width)))
    return roles


def roles_table(spark, roles: ColumnRoles) -> DataFrame:
    return spark.createDataFrame(roles.profile, "column_name string, role string, "
                                 "distinct_values bigint, one_hot boolean, width int")


def encoding_stages(roles: ColumnRoles, invalid: str = "skip", pca_k: int | None = None,
                    scale: bool = True) -> list:
    """Index, one-hot, assemble, scale (no centring) and optionally project, as pipeline stages.

    Column order follows the table, not a set, so the feature layout is stable.
    Unseen categories and NULLs are dropped (``skip``) or kept as an extra index.
    The one-hot encoder learns its widths from the training indices, because the
    indexer's label metadata cannot carry the empty-string category.
    """
    stages: list = []
    if roles.categorical:
        stages.append(string_index(roles.categorical, invalid=invalid))
    if roles.one_hot:
        plain = ", ".join(f"`{c}_index` + 0.0 AS `{c}_code`" for c in roles.one_hot)
        stages.append(SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_code" for c in roles.one_hot],
                                    outputCols=[f"{c}_onehot" for c in roles.one_hot],
                                    dropLast=True, handleInvalid="keep" if invalid == "keep" else "error"))
    inputs = []
    for c, role, _, hot, _ in roles.profile:
        if role == "numeric":
            inputs.append(c)
        elif role == "categorical":
            inputs.append(f"{c}_onehot" if hot else f"{c}_index")
    stages.append(assemble_features(inputs, out="raw_features", invalid=invalid))
    current = "raw_features"
    if scale:
        stages.append(StandardScaler(inputCol=current, outputCol="scaled_features",
                                     withStd=True, withMean=False))
        current = "scaled_features"
    if pca_k:
        stages.append(PrincipalComponents(k=pca_k, inputCol=current, outputCol="features"))
    else:
        stages.append(VectorAssembler(inputCols=[current], outputCol="features"))
    return stages


# ------------------------------------------------------------------ splits

# Multiplicative (Fibonacci) hashing modulo 2^53: the multiplier is the odd integer just
# below 2^53 times the golden-ratio conjugate 0.6180339887498949.
_HASH_BITS = 53
_HASH_MULTIPLIER = 5566755282872655


def key_uniform(key: str, seed: int, integral: bool) -> Column:
    """A value in [0, 1) fixed by the key and the seed alone.

    Integer keys are multiplied by the golden-ratio constant modulo 2^53 (exact
    decimal arithmetic), which spreads ids generated in sequence evenly over
    [0, 1); other keys are first hashed to a 64-bit integer. The seed shifts
    the result by a seeded hash.
    """
    x = F.col(key).cast("decimal(20,0)") if integral else F.xxhash64(F.col(key)).cast("decimal(20,0)")
    modulus = F.lit(1 << _HASH_BITS).cast("decimal(20,0)")
    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << _HASH_BITS)).cast("decimal(20,0)")
    h = F.pmod(x * F.lit(_HASH_MULTIPLIER).cast("decimal(20,0)") + offset, modulus)
    return h.cast("double") / F.lit(float(1 << _HASH_BITS))


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 142,
                names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add ``split``: a side chosen from a seeded hash of the key alone.

    The side of a row does not depend on partitioning, order, scale or the
    other rows, so it is stable as the table grows.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    integral = isinstance(df.schema[key].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    u = key_uniform(key, seed, integral)
    expr = F.lit(names[-1])
    for b, n in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(u < F.lit(b), F.lit(n)).otherwise(expr)
    return df.withColumn("split", expr)
