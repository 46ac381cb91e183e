"""Estimated profiles of deals and a review sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callboard.operators.approx import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    bernoulli_sample,
    heavy_hitters,
)
from callboard.sources.tables import Tables


def approx_distinct_companies_per_country(deals: DataFrame) -> DataFrame:
    """Estimated number of different companies per country (as stored).
    Columns: country, companies."""
    return approx_distinct_per_group(deals, ["country"], "company", "companies")


def approx_quantity_quantiles_per_product(deals: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of deal quantity per product.
    Columns: product_sold, median_quantity, p90_quantity."""
    return approx_quantiles_per_group(
        deals, ["product_sold"], "quantity", {"median_quantity": 0.5, "p90_quantity": 0.9}
    )


def approx_heavy_products(deals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products that each account for at least ``min_share`` of all deals.
    Columns: product_sold, deals."""
    return heavy_hitters(deals, "product_sold", min_share, "deals")


def sample_deals_per_country(deals: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A random sample of deals for manual review: every row is kept
    independently with the same probability, so each country is sampled at
    that rate.  Columns: the deals columns."""
    return bernoulli_sample(deals, fraction, seed)


def approx_distinct_companies_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_companies_per_country(Tables(spark, base).deals)


def approx_quantity_quantiles_per_product_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_quantity_quantiles_per_product(Tables(spark, base).deals)


def approx_heavy_products_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_products(Tables(spark, base).deals)


def sample_deals_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_deals_per_country(Tables(spark, base).deals)


# DuckDB statement of the heavy products: the counts here are exact.
APPROX_HEAVY_PRODUCTS_SQL = """
SELECT product_sold, count(*) AS deals FROM deals GROUP BY product_sold
HAVING count(*) >= 0.01 * (SELECT count(*) FROM deals)
"""
