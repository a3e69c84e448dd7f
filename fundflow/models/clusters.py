"""Cluster funds into peer groups by country exposure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.snapshots import get_current_portfolios
from fundflow.functions.numbers import safe_divide
from fundflow.models.training import repeatable_layout
from fundflow.session import materialize
from fundflow.sources.warehouse import Warehouse

# Each country becomes a feature. Only a few hundred exist, so a much higher count suggests a misparsed column.
MAX_COUNTRIES = 2_000

_SEED = 20250210

# Shares are rounded so that funds with the same country allocation have identical profiles.
_SHARE_DIGITS = 12


def compute_country_shares(holdings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the ``share`` of each fund's current long market value per ``country``. Null is its own category."""
    country_values = (
        get_current_portfolios(holdings)
        .filter("market_value > 0")
        .join(stocks.selectExpr("id AS stock_id", "country"), "stock_id", "left")
        .groupBy("etf_id", "country")
        .agg(F.sum("market_value").alias("value"))
    )
    share = safe_divide("value", F.sum("value").over(Window.partitionBy("etf_id")))
    return country_values.select(
        "etf_id", "country", F.round(share, _SHARE_DIGITS).alias("share")
    )


def cluster_funds(
    warehouse: Warehouse, holdings: DataFrame, n_clusters: int = 6
) -> DataFrame:
    """Return each fund's k-means cluster, identified by its smallest fund id, and distance to the centroid.

    The centroids are published as ``cluster_profiles``.
    """
    shares = materialize(compute_country_shares(holdings, warehouse.stocks.read()))
    country_names = [
        row.country
        for row in shares.select("country").distinct().take(MAX_COUNTRIES + 1)
    ]
    if len(country_names) > MAX_COUNTRIES:
        raise ValueError(
            f"The held securities have more than {MAX_COUNTRIES} distinct countries"
        )
    countries = F.sort_array(F.lit(country_names).cast("array<string>"))
    assignments = _assign_clusters(
        materialize(_build_profiles(shares, countries)), n_clusters
    )

    # At most n_clusters rows, so this is safe to broadcast.
    centroids = materialize(
        assignments.select(
            "cluster", "etf_id", F.posexplode("profile").alias("place", "share")
        )
        .groupBy("cluster", "place")
        .agg(
            F.min("etf_id").alias("cluster_id"),
            F.count("*").alias("n_funds"),
            F.avg("share").alias("share"),
        )
        .groupBy("cluster", "cluster_id", "n_funds")
        .agg(F.expr("sort_array(collect_list(struct(place, share))).share AS mean"))
    )
    by_country = F.inline(F.arrays_zip(countries, "mean")).alias("country", "share")
    warehouse.publish(
        "cluster_profiles", centroids.select("cluster_id", "n_funds", by_country)
    )
    distance = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term))"
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "etf_id", "cluster_id", f"{distance} AS distance"
    )


def _build_profiles(shares: DataFrame, countries: Column) -> DataFrame:
    """Collect each fund's shares into a dense array with one entry per country."""

    def get_share(country: Column) -> Column:
        return F.zeroifnull(
            F.get(
                F.filter("held", lambda entry: entry.country.eqNullSafe(country)), 0
            ).share
        )

    shares_by_fund = shares.groupBy("etf_id").agg(
        F.collect_list(F.struct("country", "share")).alias("held")
    )
    return shares_by_fund.select(
        "etf_id", F.transform(countries, get_share).alias("profile")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    n_funds = profiles.count()
    if min(n_funds, n_clusters) < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = repeatable_layout(profiles, n_funds, "etf_id").withColumn(
        "features", array_to_vector("profile")
    )
    model = KMeans(k=n_clusters, seed=_SEED, maxIter=100, predictionCol="cluster").fit(
        features
    )
    return model.transform(features).drop("features")
