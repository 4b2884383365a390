"""Clustering of monitoring sites into types by pollutant profile."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.numbers import finite_mean, varies
from plumeline.operators.kmeans import Centroids, refine_clusters
from plumeline.operators.ordered import with_running_total
from plumeline.operators.relational import create_local_df
from plumeline.schemas import POLLUTANTS, SITE_KEY
from plumeline.scratch import materialize
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store

# Maximum fraction of sites that may still be changing clusters at convergence.
CONVERGENCE_TOLERANCE = 0.002

_PROFILE_COLUMNS = {p: f"avg_{p}_aqi" for p in POLLUTANTS}
_MODEL_SCHEMA = (
    "cluster int, pollutant string, centre double, mean double, deviation double"
)


@dataclass(frozen=True)
class SiteTypes:
    """A fitted model: each pollutant's mean and stddev across sites, and standardised centroids."""

    scaling: Mapping[str, tuple[float, float]]
    centres: Centroids

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and its `distance` to each profile, including unseen sites."""
        return self.label(_standardise(profiles, self.scaling), self.centres.nearest())

    def label(self, standardised: DataFrame, cluster: Column) -> DataFrame:
        distance = F.sqrt(self.centres.squared_distance(F.col("cluster")))
        return standardised.withColumn("cluster", cluster).select(
            *SITE_KEY, *_PROFILE_COLUMNS.values(), "cluster", distance.alias("distance")
        )

    def save(self, spark: SparkSession, store: Store) -> None:
        rows = [
            (cluster, pollutant, value, *self.scaling[pollutant])
            for cluster, centroid in enumerate(self.centres.points)
            for pollutant, value in zip(POLLUTANTS, centroid)
        ]
        store.replace(create_local_df(spark, rows, _MODEL_SCHEMA).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, store: Store) -> "SiteTypes":
        rows = store.read(spark, _MODEL_SCHEMA).collect()
        coordinates = {(row.cluster, row.pollutant): row.centre for row in rows}
        clusters = range(len(rows) // len(POLLUTANTS))
        return cls(
            {row.pollutant: (row.mean, row.deviation) for row in rows},
            Centroids(
                POLLUTANTS,
                [[coordinates[cluster, p] for p in POLLUTANTS] for cluster in clusters],
            ),
        )


def site_profiles(daily: DataFrame) -> DataFrame:
    """Compute the mean AQI per pollutant for each site that has data for all four."""
    return (
        daily.filter(all_not_null(*SITE_KEY))
        .groupBy(*SITE_KEY)
        .agg(
            *(
                finite_mean(f"{p}_aqi").alias(name)
                for p, name in _PROFILE_COLUMNS.items()
            )
        )
        .filter(all_not_null(*_PROFILE_COLUMNS.values()))
    )


def find_site_types(profiles: DataFrame, count: int = 4) -> tuple[DataFrame, SiteTypes]:
    """Return the profiles with their `cluster` and centroid `distance`, and the fitted model.

    Clusters are initialised as equal-sized groups ordered by NO2, a proxy for traffic, and
    refinement never worsens that initial assignment. The algorithm is deterministic.
    """
    profiles = materialize(profiles)
    num_sites, *moments = profiles.agg(
        F.count("*"),
        *(
            F.struct(
                F.avg(name), F.when(varies(name), F.stddev_pop(name)).otherwise(0.0)
            )
            for name in _PROFILE_COLUMNS.values()
        ),
    ).first()
    if not num_sites:
        site_types = SiteTypes(
            dict.fromkeys(POLLUTANTS, (0.0, 0.0)), Centroids(POLLUTANTS, [])
        )
        return (
            site_types.label(
                _standardise(profiles, site_types.scaling), F.lit(None).cast("int")
            ),
            site_types,
        )

    scaling = dict(zip(POLLUTANTS, map(tuple, moments)))
    ranked = with_running_total(
        profiles, [], [_PROFILE_COLUMNS["no2"], *SITE_KEY], F.lit(1), "position"
    )
    points = materialize(_standardise(ranked, scaling))
    initial_cluster = F.floor((F.col("position") - 1) * count / num_sites).cast("int")
    cluster, centroids = refine_clusters(
        points, POLLUTANTS, initial_cluster, count, CONVERGENCE_TOLERANCE
    )
    site_types = SiteTypes(scaling, centroids)
    return site_types.label(points, cluster), site_types


def cluster_sites(
    spark: SparkSession, source: str, model: str, count: int = 4
) -> DataFrame:
    """Cluster the sites in a clean table, and save the centroids and scaling parameters."""
    assignments, site_types = find_site_types(
        site_profiles(read_clean(spark, source)), count
    )
    site_types.save(spark, Store.at(model))
    return assignments


def assign_sites(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Assign the sites in a clean table to the clusters of a saved model."""
    return SiteTypes.load(spark, Store.at(model)).assign(
        site_profiles(read_clean(spark, source))
    )


def _standardise(
    profiles: DataFrame, scaling: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Add a z-score column per pollutant, set to 0 if the pollutant has zero variance."""
    return profiles.withColumns(
        {
            p: (F.col(_PROFILE_COLUMNS[p]) - mean) / stddev if stddev else F.lit(0.0)
            for p, (mean, stddev) in scaling.items()
        }
    )
