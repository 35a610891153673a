"""Business rules for France, where a subscription is an order line and its quantity is the subscription term."""

from pyspark.sql import Column, DataFrame, functions as F

from boxtally import rules
from boxtally.functions.codes import code_in, decode, text_in
from boxtally.metrics.series import to_facts
from boxtally.settings import Settings


def get_all_orders(orders: DataFrame) -> DataFrame:
    """Return all French orders, keyed by ``order_id``."""
    fr_orders = orders.filter("market = 'fr'")
    return fr_orders.selectExpr(
        "market", "entity_id AS order_id", "customer_id", "status_id", "created_at"
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return French orders with a valid status."""
    return (
        get_all_orders(orders)
        .filter(code_in("status_id", rules.FR_VALID_ORDER_STATUSES))
        .drop("status_id")
    )


def is_open_box() -> Column:
    """Whether a lookup row is a box that is in stock and not yet closed for shipping."""
    is_open_sql = (
        f"stock > 0 AND shipping_status_id < {rules.FR_BOX_CLOSED_FROM_STATUS}"
    )
    return F.expr(f"kind = 'box' AND box_id IS NOT NULL AND {is_open_sql}")


def filter_open_boxes(lookups: DataFrame) -> DataFrame:
    """Return the ``box_id`` and ``stock`` of each open box in the lookup table."""
    return lookups.filter(is_open_box()).select("box_id", "stock")


def current_box_id(lookups: DataFrame) -> Column:
    """Return a scalar subquery for the lowest open ``box_id``, which is null if no box is open."""
    return filter_open_boxes(lookups).agg(F.min("box_id")).scalar()


def is_active() -> Column:
    """Whether a line is flagged as an active subscription."""
    return text_in("sub_active", rules.FR_ACTIVE_FLAG)


def is_taken() -> Column:
    """Whether a box row has a non-void payment status."""
    return F.col("sub_payment_status_id") != rules.FR_VOID_PAYMENT_STATUS


def is_sent() -> Column:
    """Whether a box has shipped."""
    return code_in("shipping_status_id", rules.FR_SENT_STATUSES)


def is_pending_shipment() -> Column:
    """Whether a box is awaiting shipment."""
    return code_in("shipping_status_id", rules.FR_WAITING_STATUSES)


def live_roster(
    lines: DataFrame, line_boxes: DataFrame, orders: DataFrame, current_box: Column
) -> DataFrame:
    """Return one row per live subscription line, with the matching rule as ``cohort`` and its ``boxes`` count.

    All three rules share a single pass over the boxes. If ``current_box`` is null, only fixed-term lines qualify.
    """
    flagged_boxes = line_boxes.withColumn("is_current", F.col("box_id") == current_box)
    box_counts = flagged_boxes.groupBy(F.col("order_detail_id").alias("id")).agg(
        F.bool_or(F.col("is_current") & is_taken()).alias("takes_current"),
        F.count_if(is_sent()).alias("sent"),
        F.count_if(is_pending_shipment()).alias("waiting"),
    )
    boxes_sql = "CASE WHEN quantity < 0 THEN NULL WHEN sent > 0 THEN sent ELSE waiting END AS boxes"
    return (
        in_cohorts(lines.withColumn("active", is_active()).join(box_counts, "id"))
        .selectExpr("id AS line_id", "order_id", "quantity", "cohort", boxes_sql)
        .join(filter_valid_orders(orders).select("order_id", "market"), "order_id")
    )


def in_cohorts(lines_with_counts: DataFrame) -> DataFrame:
    """Derive ``cohort`` from the box counts, dropping lines that match no live cohort."""
    cohort_sql = """
        CASE WHEN quantity < 0 AND active AND takes_current THEN 'recurring'
             WHEN sent > 0 AND sent < quantity THEN 'fixed_in_progress'
             WHEN sent = 0 AND active AND waiting > 0 AND waiting < quantity THEN 'fixed_not_started'
        END"""
    return lines_with_counts.withColumn("cohort", F.expr(cohort_sql)).filter(
        "cohort IS NOT NULL"
    )


def filter_subscription_lines(lines: DataFrame) -> DataFrame:
    """Filter order lines to subscriptions."""
    return lines.filter(text_in("line_type", rules.FR_SUBSCRIPTION_LINE))


def new_subs(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the subscription lines of valid customer orders, with their ``offer`` (null for untracked offers)."""
    gift_offer = decode("quantity", rules.FR_GIFT_OFFERS)
    self_offer = decode("quantity", rules.FR_SELF_OFFERS)
    offer = F.when(F.expr("gift_card_id != 0"), gift_offer).when(
        F.expr("gift_card_id = 0"), self_offer
    )
    customer_orders = filter_valid_orders(orders).filter(
        f"customer_id != {rules.FR_HOUSE_CUSTOMER}"
    )
    return (
        filter_subscription_lines(lines)
        .join(customer_orders, "order_id")
        .withColumn("offer", offer)
    )


def is_product_line() -> Column:
    """Whether an order line is for a shop product."""
    return text_in("line_type", rules.FR_PRODUCT_LINE)


def build_sale_facts(
    valid_orders: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Build the ``new_self``, ``new_gift`` and ``orders`` facts with a single join of valid orders to their lines.

    ``valid_orders`` is the output of ``filter_valid_orders``. An order counts if it contains a shop product.
    The house account is included in ``orders`` but excluded from the subscription metrics.
    """
    is_subscription = text_in("line_type", rules.FR_SUBSCRIPTION_LINE)
    is_self = F.expr("gift_card_id = 0") & code_in(
        "quantity", settings.self_terms["fr"]
    )
    is_gift = F.expr("gift_card_id != 0") & code_in(
        "quantity", settings.gift_terms["fr"]
    )
    per_order = lines.groupBy("order_id").agg(
        F.count_if(is_subscription & is_self).alias("new_self"),
        F.count_if(is_subscription & is_gift).alias("new_gift"),
        F.bool_or(is_product_line()).cast("long").alias("orders"),
    )
    unpivot_sql = "explode(map('new_self', new_self, 'new_gift', new_gift, 'orders', orders)) AS (metric, weight)"
    per_metric = valid_orders.join(per_order, "order_id").selectExpr("*", unpivot_sql)
    eligible_sales = per_metric.filter(
        f"weight > 0 AND (metric = 'orders' OR customer_id != {rules.FR_HOUSE_CUSTOMER})"
    )
    return to_facts(eligible_sales, F.col("metric"), F.col("weight"))


def score_line_actions(actions: DataFrame) -> DataFrame:
    """Return order line actions with a ``score`` that is negative for suspensions and positive for resumptions."""
    fr_actions = actions.filter("market = 'fr' AND action_value IS NOT NULL")
    return fr_actions.selectExpr(
        "market",
        "order_detail_id AS line_id",
        "CAST(action_value AS bigint) AS score",
        "created_at",
        "loaded_at",
    )


def scored_actions(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each line's ``order_id`` to the output of ``score_line_actions``, dropping actions with no matching line."""
    return score_line_actions(actions).join(
        lines.selectExpr("id AS line_id", "order_id"), "line_id"
    )


def cancel_facts(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the ``cancels`` facts, which count each order whose line actions net to a suspension."""
    return to_facts(
        scored_actions(actions, lines),
        "cancels",
        weight=-F.col("score"),
        subject="order_id",
    )
