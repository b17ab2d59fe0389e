"""Queries for store similarity and clustering."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.learning.clusters import cluster_branches
from shelfcast.operators import assortments, similarity
from shelfcast.sources.database import Database


def similar_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's three approximate nearest neighbours by sales mix, whose history can serve as a proxy."""
    database = Database(spark, data_dir)
    return similarity.similar_branches(database["sale"], database["branch"])


def assortment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores that have near-identical assortments and can be supplied together."""
    database = Database(spark, data_dir)
    return assortments.assortment_groups(database["sale"], database["branch"])


def branch_weekday_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into five clusters by weekday sales pattern, so each cluster can have its own delivery schedule."""
    return cluster_branches(Database.trial(spark, data_dir))
