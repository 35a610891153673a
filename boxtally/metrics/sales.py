"""Predicates that define a sale of goods in every market with item-level order data."""

from pyspark.sql import Column, functions as F

from boxtally import rules
from boxtally.functions.codes import text_in


def is_successful_order() -> Column:
    """Whether an order's status indicates a successful sale."""
    return text_in("status", *rules.SOLD_ORDER_STATUSES)


def is_paid_physical_item() -> Column:
    """Whether an order item is a physical product with a positive price."""
    return F.expr("price > 0") & text_in("product_type", *rules.SOLD_PRODUCT_TYPES)
