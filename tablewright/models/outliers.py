"""A saved cluster model that tells outliers from normal rows, in a batch or inside a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.models.clustering import kmeans, member_centres
from tablewright.models.features import sample_deviations, scale_by_deviation, with_vector


class ClusterOutliers(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds cluster, distance and z to every row.

    The input columns are divided by the saved deviations. ``cluster`` is the nearest saved centre,
    ``distance`` the squared Euclidean distance to it, and ``z`` says by how many of the cluster's standard deviations
    that differs from its mean distance; z is null if that deviation is null or 0. Everything is a column
    expression over one row, so a stream needs no state and no join.
    """

    deviations = Param(Params._dummy(), "deviations", "divisor of each input column; 0 makes it 0", typeConverter=TypeConverters.toListFloat)
    centres = Param(Params._dummy(), "centres", "the scaled centres, one after the other", typeConverter=TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "mean distance within each cluster", typeConverter=TypeConverters.toListFloat)
    spreads = Param(Params._dummy(), "spreads", "standard deviation of distance within each cluster; 0 if there is none",
                    typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols: Sequence[str] = (), deviations: Sequence[float] = (), centres: Sequence[float] = (),
                 means: Sequence[float] = (), spreads: Sequence[float] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols), deviations=list(deviations), centres=list(centres), means=list(means), spreads=list(spreads))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, centres = self.getInputCols(), self.getOrDefault(self.centres)
        scaled = [F.col(c).cast("double") / F.lit(d) if d else F.lit(0.0) for c, d in zip(cols, self.getOrDefault(self.deviations), strict=True)]
        reached = []
        for cluster in range(len(centres) // len(cols)):
            apart = [x - F.lit(c) for x, c in zip(scaled, centres[cluster * len(cols):])]
            reached.append(F.struct(sum((a * a for a in apart[1:]), apart[0] * apart[0]).alias("distance"), F.lit(cluster).alias("cluster")))
        found = dataset.withColumn("_near", F.array_min(F.array(*reached)))
        found = found.withColumns({"cluster": F.col("_near.cluster"), "distance": F.col("_near.distance")}).drop("_near")
        of_cluster = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster"))
        spread = of_cluster(self.getOrDefault(self.spreads))
        return found.withColumn("z", F.when(spread != 0, F.abs(F.col("distance") - of_cluster(self.getOrDefault(self.means))) / spread))


def fit_cluster_outliers(df: DataFrame, cols: Sequence[str], k: int = 3) -> ClusterOutliers:
    """Scale, cluster with k-means, and measure how far each cluster's rows are from its centre.

    Only k centres and their statistics reach the driver. Fewer clusters are kept if the rows have fewer
    distinct values.
    """
    deviations = sample_deviations(df, cols)
    scaled = with_vector(scale_by_deviation(df, cols, deviations), cols)
    members = kmeans(k).fit(scaled).transform(scaled)
    centres = [row[f"_c_{c}"] for row in member_centres(members, "cluster", cols).orderBy("cluster").collect() for c in cols]
    clusters = len(centres) // len(cols)
    divisors = [deviations[c] or 0.0 for c in cols]
    nearest = ClusterOutliers(cols, divisors, centres, [0.0] * clusters, [0.0] * clusters).transform(df)
    stats = {r.cluster: r for r in nearest.groupBy("cluster").agg(
        F.avg("distance").alias("mean"), F.stddev_samp("distance").alias("spread")).collect()}
    of = lambda name: [(stats[i][name] or 0.0) if i in stats else 0.0 for i in range(clusters)]
    return ClusterOutliers(cols, divisors, centres, of("mean"), of("spread"))
