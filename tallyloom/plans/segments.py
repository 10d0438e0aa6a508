"""K-means segmentation of users by weekday activity."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.reuse import checkpoint

Centroids = list[list[float]]

_WEEKDAYS = range(7)
# Convergence threshold: the maximum distance between a centroid and the mean of its users.
_TOLERANCE = 0.005
# Written as SQL so that each iteration makes one JVM call instead of one per operator.
_NEAREST_CENTROID_SQL = """
array_min(transform(centres, (centre, segment) -> named_struct(
    'distance', aggregate(
        zip_with(shares, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap
    ),
    'segment', segment,
    'centre', centre
)))"""


def segment_users_by_weekday(calendars_df: DataFrame, segments: int) -> DataFrame:
    """Return each user's weekday ``shares``, their ``segment`` and its centroid (``centre``).

    Shares start on Monday. Each user is assigned to the nearest centroid. There are fewer than
    ``segments`` clusters only if there are fewer distinct share vectors.
    """

    def compute_weekday_share(weekday: Column) -> Column:
        total_days = F.size("weekdays")
        return (total_days - F.size(F.array_remove("weekdays", weekday))) / total_days

    profiles_df = checkpoint(
        calendars_df.withColumn(
            "weekdays", F.transform("days", lambda day: F.weekday(day))
        ).select(
            "user_id",
            F.transform(F.lit(list(_WEEKDAYS)), compute_weekday_share).alias("shares"),
        )
    )
    profile_counts_df = checkpoint(
        profiles_df.groupBy("shares").agg(F.count("*").alias("users"))
    )
    return _with_nearest_centroid(
        profiles_df, _fit_k_means(profile_counts_df, segments)
    ).drop("distance")


def _fit_k_means(profile_counts_df: DataFrame, segments: int) -> Centroids:
    """Run Lloyd's algorithm on the distinct ``shares``, weighted by their ``users`` count.

    While a cluster is missing or empty, the profile with the largest weighted squared distance
    becomes a new centroid. Unlike MLlib's k-means, this needs no random seed and leaves no cluster
    empty. Every iteration lowers the sum of squared distances, so the loop terminates.
    """
    weighted_mean = F.array(
        *(
            F.sum(F.get("shares", day) * F.col("users")) / F.sum("users")
            for day in _WEEKDAYS
        )
    )
    max_cost_profile = F.max(F.struct(F.col("distance") * F.col("users"), "shares"))
    centroids = [
        row.shares
        for row in profile_counts_df.orderBy(F.desc("users"), "shares").take(1)
    ]
    while centroids:
        clusters = _with_nearest_centroid(profile_counts_df, centroids).groupBy(
            "segment"
        )
        segment_ids, means, candidates = zip(
            *sorted(clusters.agg(weighted_mean, max_cost_profile).collect())
        )
        centroids = [centroids[segment_id] for segment_id in segment_ids]
        if len(centroids) < segments:
            cost, shares = max(candidates)
            if cost == 0:
                break
            centroids.append(shares)
        elif max(map(math.dist, centroids, means)) > _TOLERANCE:
            centroids = list(means)
        else:
            break
    return centroids


def _with_nearest_centroid(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``segment`` nearest to ``shares``, its ``centre`` and the squared ``distance``."""
    centroids_literal = F.from_json(
        F.lit(json.dumps(centroids)), "array<array<double>>"
    )
    with_centroids_df = df.withColumn("centres", centroids_literal)
    return with_centroids_df.withColumn(
        "nearest", F.expr(_NEAREST_CENTROID_SQL)
    ).select(*df.columns, "nearest.*")
