"""Product catalog transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.text import parse_labels
from shelfrank.plans.ranking import get_latest_rows
from shelfrank.plans.shaping import evaluate_once

DETAIL_COLUMNS = ("product_name", "image_url", "categories", "tags")


def get_latest_listings(products: DataFrame, *detail_cols: str) -> DataFrame:
    """Return one row per product with the given columns from its latest listing."""
    listings = products.filter(col("product_id").isNotNull()).select(
        "product_id", "listing_id", *detail_cols
    )
    return get_latest_rows(listings, ["product_id"], ["listing_id"]).drop("listing_id")


def get_product_labels(products: DataFrame, column: str) -> DataFrame:
    """Return one row per product with a ``labels`` array parsed from its latest ``categories`` or ``tags``."""
    return evaluate_once(
        get_latest_listings(products, column), parse_labels(column).alias("labels")
    ).drop(column)
