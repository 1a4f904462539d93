"""Join sales, review complaints and marketplace prices by product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.numbers import to_money


def combine_signals(
    priced_products: DataFrame, items: DataFrame, labelled_reviews: DataFrame
) -> DataFrame:
    """Return one row per product for a single price run. Each source is aggregated by product before the joins."""
    sales = items.groupBy(*aliased_columns(code="sku")).agg(
        *aliased_columns(
            views="sum(views)", quantity="sum(quantity)", revenue="sum(revenue)"
        )
    )
    review_counts = labelled_reviews.groupBy(
        *aliased_columns(code="upper(product_code)")
    ).agg(
        *aliased_columns(reviews="count(*)", complaints="count_if(label = 'complaint')")
    )
    return (
        priced_products.select("code", "lowest", "gap")
        .join(sales, "code", "left")
        .join(review_counts, "code", "left")
        .selectExpr(
            "code",
            "coalesce(views, 0) AS views",
            "coalesce(quantity, 0) AS quantity",
            f"{to_money('revenue')} AS revenue",
            "coalesce(reviews, 0) AS reviews",
            "coalesce(complaints, 0) AS complaints",
            "complaints / reviews AS complaint_rate",
            "lowest",
            "gap",
        )
    )
