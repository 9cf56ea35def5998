"""Pairing product rows with sales of the same product.

The reports pair every product row with every sale of the same
``product_id``; a product listed n times counts each sale n times. Joining
the raw rows would shuffle every sale and put all sales of a hot product in
one task. Instead both sides are first reduced per product: the sales to one
row per product (partial aggregation absorbs hot products before the
shuffle), the product rows to a listing count. The join then has unique keys
on the sales side and can never be skewed, and multiplying by the listing
count reproduces the repeated counting exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import amount


def sales_by_product(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``product_id`` (and ``keys``): ``amount`` summed (NULL when every
    amount is NULL) and ``sales``, the number of rows."""
    return (sales.groupBy("product_id", *keys)
            .agg(F.sum(amount()).alias("amount"), F.count(F.lit(1)).alias("sales")))


def listings_by_product(products: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``product_id`` (and ``keys``): ``listings``, the number of product rows."""
    return products.groupBy("product_id", *keys).agg(F.count(F.lit(1)).alias("listings"))


def paired(products: DataFrame, sales: DataFrame, product_keys: Sequence[str] = (),
           sale_keys: Sequence[str] = (), keep_unpaired: bool = True) -> DataFrame:
    """Per product row group and sale group, the totals over their pairs.

    Output columns: ``product_id``, ``product_keys``, ``sale_keys``,
    ``amount`` (sum of line amounts over the pairs, NULL when none is
    known) and ``pairs`` (number of pairs, 0 when none). With
    ``keep_unpaired`` every product group is kept, unpaired ones with NULL
    sale keys; otherwise only groups with at least one pair.
    """
    listed = listings_by_product(products, product_keys)
    sold = sales_by_product(sales.where(F.col("product_id").isNotNull()), sale_keys)
    joined = listed.join(sold, "product_id", "left" if keep_unpaired else "inner")
    return joined.select(
        "product_id", *product_keys, *sale_keys,
        (F.col("amount") * F.col("listings")).alias("amount"),
        F.coalesce(F.col("sales") * F.col("listings"), F.lit(0)).alias("pairs"),
    )
