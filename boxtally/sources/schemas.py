"""Schema definitions for all source tables."""

from boxtally.columns import Columns

EXTRACTS: dict[str, Columns] = {
    "shop_orders": {
        "entity_id": "bigint",
        "market": "string",
        "customer_id": "bigint",
        "status": "string",
        "status_id": "int",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "shop_order_items": {
        "order_id": "bigint",
        "market": "string",
        "sku": "string",
        "product_type": "string",
        "price": "decimal(12,4)",
        "store_id": "int",
        "item_note": "string",
    },
    "us_profiles": {
        "id": "bigint",
        "customer_id": "bigint",
        "email": "string",
        "subscription_vertical_id": "int",
    },
    "us_subscriptions": {
        "id": "bigint",
        "customer_subscription_profile_id": "bigint",
        "subscription_type": "int",
        "status": "int",
        "is_active": "int",
        "boxes_remaining": "int",
        "billing_status": "int",
        "gift_status": "int",
        "created_at": "timestamp_ntz",
    },
    "us_invitations": {
        "email": "string",
        "waitlist_id": "bigint",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "eu_subscriptions": {
        "subscription_id": "bigint",
        "market": "string",
        "order_id": "bigint",
        "recurring_profile_id": "bigint",
        "duration": "int",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "eu_boxes": {
        "subscription_id": "bigint",
        "market": "string",
        "box_sku": "string",
        "box_month": "date",
        "payment_status": "string",
        "shipping_status": "string",
    },
    "eu_giftcards": {
        "giftcard_id": "bigint",
        "market": "string",
        "order_id": "bigint",
    },
    "fr_lines": {
        "id": "bigint",
        "order_id": "bigint",
        "line_type": "string",
        "quantity": "int",
        "sub_active": "string",
        "gift_card_id": "bigint",
    },
    "fr_line_boxes": {
        "id": "bigint",
        "order_detail_id": "bigint",
        "box_id": "bigint",
        "sub_payment_status_id": "int",
        "shipping_status_id": "int",
    },
    "subscription_actions": {
        "market": "string",
        "subscription_id": "bigint",
        "cancellation_reason": "int",
        "profile_id": "bigint",
        "action_name": "string",
        "order_detail_id": "bigint",
        "action_value": "int",
        "remark": "string",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "shop_lookups": {
        "kind": "string",
        "market": "string",
        "subscription_type": "int",
        "priority": "int",
        "waitlist_id": "bigint",
        "subscription_vertical_id": "int",
        "config_path": "string",
        "config_value": "string",
        "box_id": "bigint",
        "stock": "int",
        "shipping_status_id": "int",
    },
}


def _change_log_columns(id_column: str, **tracked_cols: str) -> Columns:
    """Build a change log schema: the ID and CDC metadata columns, then the tracked columns of each extract."""
    cdc_cols = {
        id_column: "bigint",
        "version": "int",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
    }
    return cdc_cols | {
        name: EXTRACTS[table][name]
        for table, names in tracked_cols.items()
        for name in names.split()
    }


# Change data capture (CDC) logs holding the row version history of selected extracts.
CHANGE_LOGS: dict[str, Columns] = {
    "us_subscription_changes": _change_log_columns(
        "id",
        us_subscriptions="customer_subscription_profile_id subscription_type status boxes_remaining"
        " billing_status gift_status",
    ),
    "box_changes": _change_log_columns(
        "row_id",
        eu_boxes="market subscription_id box_sku payment_status shipping_status",
        fr_line_boxes="order_detail_id box_id sub_payment_status_id shipping_status_id",
    ),
    "fr_line_changes": _change_log_columns(
        "id", fr_lines="order_id quantity sub_active"
    ),
    "shop_lookup_changes": _change_log_columns(
        "row_id",
        shop_lookups="kind market config_path config_value box_id stock shipping_status_id",
    ),
}

TABLES = EXTRACTS | CHANGE_LOGS
