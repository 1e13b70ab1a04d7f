"""Clustering and common factor extraction on series' change profiles."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    map_from_arrays,
    map_values,
    sqrt,
    zip_with,
)

from serieslake.functions.dates import format_year_month
from serieslake.functions.numbers import total
from serieslake.operators.comovement import MonthRange
from serieslake.operators.relational import with_columns_evaluated_once
from serieslake.session import checkpoint

# K-means runs until no centroid moves more than this. A 24-month profile has a norm of about 4.9.
_TOLERANCE = 0.01
_NO_LIMIT = 2**31 - 1
_ROUNDING_TOLERANCE = 1e-9


class ClusteringError(RuntimeError):
    """Raised when no fit uses all clusters and assigns enough series to their nearest centroid."""


def cluster_series(
    profiles: DataFrame,
    clusters: int = 8,
    seed: int = 0,
    settled: float = 0.95,
    attempts: int = 5,
) -> DataFrame:
    """Assign each series a k-means ``cluster`` and compute its ``distance`` to the centroid.

    A fit is accepted if at least the fraction ``settled`` of series are assigned to their nearest
    centroid, and it uses as many clusters as the distinct profiles allow. Otherwise it is retried
    with more initialization steps and a tighter tolerance. Raises ``ClusteringError`` after
    ``attempts`` failed fits.
    """
    points = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    distinct_samples = points.select("profile").distinct().limit(clusters).collect()
    if not distinct_samples:
        return points.select(
            "series_code", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    # The block solver fails when there are fewer distinct profiles than clusters.
    estimator = KMeans(
        k=clusters, maxIter=_NO_LIMIT, predictionCol="cluster", solver="row"
    )
    mean = array(
        *(
            avg(col("profile")[index])
            for index in range(len(distinct_samples[0].profile))
        )
    )
    for attempt in range(attempts):
        estimator.setSeed(seed + attempt).setInitSteps(2 + 3 * attempt)
        assignments = (
            estimator.setTol(_TOLERANCE / 10**attempt).fit(points).transform(points)
        )
        centroids = dict(assignments.groupBy("cluster").agg(mean).collect())
        distances = map_from_arrays(
            lit(list(centroids)), array(*map(_distance_to_centroid, centroids.values()))
        )
        scored = with_columns_evaluated_once(assignments, to_means=distances)
        scored = scored.withColumn("distance", col("to_means")[col("cluster")])
        is_nearest = (
            col("distance") <= array_min(map_values("to_means")) + _ROUNDING_TOLERANCE
        )
        nearest_fraction, max_distance = scored.agg(
            avg(is_nearest.cast("int")), F.max("distance")
        ).first()
        if nearest_fraction >= settled and (
            len(centroids) == len(distinct_samples)
            or max_distance <= _ROUNDING_TOLERANCE
        ):
            return scored.select("series_code", "cluster", "distance")
    raise ClusteringError(
        f"{attempts} fits did not find {len(distinct_samples)} settled clusters"
    )


def _distance_to_centroid(mean: list[float]) -> Column:
    squared_diffs = zip_with("profile", lit(mean), lambda x, y: (x - y) * (x - y))
    return sqrt(total(squared_diffs))


def extract_common_factors(
    profiles: DataFrame, months: MonthRange, num_factors: int = 3
) -> DataFrame:
    """Return the top eigenvectors of the profiles' Gram matrix and their explained variance ratios.

    Each task sums the outer products of its own profiles, so only the month-by-month matrix is
    collected to the driver. Signs are normalized so that each factor's largest-magnitude loading
    is positive. The result is empty if there are fewer series than factors.
    """
    num_months = len(months.numbers)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_months, num_months))
        count = 0
        for batch in batches:
            points = batch["profile"].flatten().to_numpy().reshape(-1, num_months)
            partial_gram += points.T @ points
            count += len(points)
        cell_indices = np.arange(partial_gram.size)
        counts = np.full(partial_gram.size, count)
        yield pa.record_batch(
            {"cell": cell_indices, "total": partial_gram.ravel(), "series": counts}
        )

    cells = (
        profiles.select("profile")
        .mapInArrow(sum_outer_products, "cell bigint, total double, series bigint")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"), F.sum("series").alias("series"))
        .collect()
    )
    rows = []
    if cells and cells[0].series >= num_factors:
        gram_matrix = np.array([cell.total for cell in sorted(cells)]).reshape(
            num_months, num_months
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        for factor in range(1, num_factors + 1):
            vector = eigenvectors[:, -factor] * np.sign(
                max(eigenvectors[:, -factor], key=abs)
            )
            variance_ratio = eigenvalues[-factor] / eigenvalues.sum()
            rows += [
                (factor, month, loading, variance_ratio)
                for month, loading in zip(months.numbers, vector)
            ]
    dtypes = {
        "factor": "int32",
        "month": "int32",
        "factor_value": float,
        "explained_share": float,
    }
    loadings = pa.Table.from_pandas(
        pd.DataFrame(rows, columns=list(dtypes)).astype(dtypes)
    )
    return profiles.sparkSession.createDataFrame(loadings).select(
        "factor", format_year_month(), "factor_value", "explained_share"
    )
