"""Helpers for building small shop test datasets. All rows, email addresses and remarks are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boxtally.sources.schemas import CHANGE_LOGS, TABLES

TODAY = "2024-01-15 10:00"
YESTERDAY = "2024-01-14 10:00"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names, one tuple per row, and defaults shared by all rows."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def write_table(path: Path, table: str, records: list[dict]) -> None:
    """Write records to Parquet with the table's schema. Missing columns are null; dates and timestamps may be ISO strings."""

    def parse_value(value, dtype: str):
        return (
            PARSERS[dtype](value)
            if dtype in PARSERS and isinstance(value, str)
            else value
        )

    assert all(record.keys() <= TABLES[table].keys() for record in records)
    columns = {
        name: pa.array(
            [parse_value(record.get(name), dtype) for record in records],
            ARROW_TYPES[dtype],
        )
        for name, dtype in TABLES[table].items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to Parquet. Tables that are not provided are written empty."""
    assert tables.keys() <= TABLES.keys()
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


PRIORITIES = rows(
    "subscription_type priority",
    (4, 1),
    (3, 2),
    (1, 3),
    kind="type_priority",
    market="us",
)
WAITLISTS = rows(
    "waitlist_id subscription_vertical_id",
    (11, 1),
    (16, 2),
    (12, 1),
    kind="waitlist",
    market="us",
)
ES_CONFIG = rows(
    "config_path config_value",
    ("box/current_sku", "B0"),
    ("box/next_debit_sku", "B1"),
    kind="config",
    market="es",
)

# Day, month and year boundaries in both business time zones, the daily cutoff, and two DST transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 5),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1, 4, 30),
    *(datetime(2023, 12, day, hour) for day in (1, 31) for hour in (0, 5)),
    *(datetime(2024, 1, day, hour) for day in (1, 14, 15, 16) for hour in (0, 5)),
    datetime(2024, 1, 15, 12),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 5),
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with key collisions, orphaned foreign keys, duplicates and nulls in nullable columns."""
    rng = random.Random(seed)
    ids = [*range(-1, 58), 2**63 - 1, -(2**63)]

    def pick(*choices):
        return None if rng.random() < 0.05 else rng.choice(choices)

    def pick_dirty_string(*texts: str):
        text = pick(*texts)
        return text and rng.choice(
            [text] * 12 + [text.upper(), text.title(), text + " ", ""]
        )

    def pick_skewed_id(hot_key: int = 1, n_ids: int = len(ids)):
        return hot_key if rng.random() < 0.15 else pick(*ids[:n_ids], 999)

    def random_timestamp():
        if rng.random() < 0.4:
            boundary = pick(*BOUNDARY_TIMESTAMPS)
            return boundary and boundary + timedelta(
                microseconds=rng.choice([-1, 0, 0, 1])
            )
        hours_back = rng.randrange(rng.choice([60, 24 * 130]))
        return datetime(2024, 1, 16, 6) - timedelta(
            hours=hours_back, minutes=rng.choice([0, 0, 5, 7])
        )

    def random_audit_timestamps():
        created_at = random_timestamp()
        delay = timedelta(minutes=rng.choice([0, 0, 0, 1, 2, 60, 1441, 9000, -9000]))
        loaded_at = min(
            (created_at or BOUNDARY_TIMESTAMPS[0]) + delay, datetime(2024, 1, 16, 5, 1)
        )
        return {"created_at": created_at, "loaded_at": loaded_at}

    def random_email():
        return pick_dirty_string(
            *(
                f"{name}{n}@{domain}.example"
                for name in ("ana", "Ñu")
                for n in range(8)
                for domain in "ab"
            )
        )

    def random_eu_market():
        return rng.choice(["es"] * 6 + ["uk"] * 5 + ["fr"])

    def random_duration():
        return pick(-12, -1, -1, -1, 0, 1, 2, 3, 6, 12)

    def random_action():
        return {
            "market": rng.choice(["us", "us", "es", "es", "uk", "fr", "fr", "ES"]),
            "subscription_id": pick(*range(200)),
            "cancellation_reason": pick(201, 202, 203, 209, -(2**31)),
            "profile_id": pick_skewed_id(n_ids=20),
            "action_name": pick_dirty_string(
                "SUSPEND",
                "SUSPEND",
                "reactivate",
                "reactivate",
                "update",
                "suspend_requested",
            ),
            "order_detail_id": pick(*range(0, 260, 3)),
            "action_value": pick(-2, -1, -1, -1, 0, 1, 1, 1, -(2**31)),
            "remark": pick("", " ", 'said "no",\r\nthen left', "🎁\t\\n \x00", "null"),
            **random_audit_timestamps(),
        }

    autumn_days = [
        date(2023, month, day) for month in range(9, 13) for day in (1, 1, 15)
    ]
    order_statuses = (
        "complete",
        "complete",
        "complete",
        "processing",
        "pending",
        "closed",
        "canceled",
    )
    tables = {
        "shop_orders": [
            {
                "entity_id": order_id,
                "market": market,
                "customer_id": pick_skewed_id(n_ids=25),
                "status": pick_dirty_string(*order_statuses),
                "status_id": pick(1, 1, 2, 3, 3),
                "created_at": random_timestamp(),
                "updated_at": random_timestamp(),
            }
            for market in ("us", "es", "uk", "fr", "de")
            for order_id in ids
        ],
        "shop_order_items": [
            {
                "order_id": pick_skewed_id(),
                "market": rng.choice(["us", "us", "us", "es", "es", "uk", "uk", "fr"]),
                "sku": pick_dirty_string(
                    *(f"PRD-{n}" for n in [*range(12), "é", "🎁", "～"]),
                    "ES-JBX-1",
                    "uk-jbx-1",
                    "GIFTCARD",
                ),
                "product_type": pick_dirty_string(
                    "simple", "simple", "configurable", "virtual"
                ),
                "price": pick(
                    *map(
                        Decimal,
                        ["0", "-1", "0.0001", "12.5", "30", "7", "99999999.9999"],
                    )
                ),
                "store_id": pick(1, 1, 1, 1, 1, 4, 4, 4, 4, 10),
            }
            for _ in range(700)
        ],
        "us_profiles": [
            {
                "id": profile_id,
                "customer_id": pick(*range(70)),
                "email": random_email(),
                "subscription_vertical_id": pick(1, 1, 1, 2, 2, 3),
            }
            for profile_id in ids
        ],
        "us_subscriptions": [
            {
                "id": subscription_id,
                "customer_subscription_profile_id": pick_skewed_id(),
                "subscription_type": pick(1, 2, 3, 3, 3, 3, 4, 4, 5),
                "status": pick(0, 1, 1, 1, 2),
                "is_active": pick(0, 1, 1, 1),
                "boxes_remaining": pick(0, 1, 2),
                "billing_status": pick(0, 1, 1),
                "gift_status": pick(1, 2, 5),
                "created_at": random_timestamp(),
            }
            for subscription_id in [*range(190), *ids[-2:]]
        ],
        "us_invitations": [
            {
                "email": random_email(),
                "waitlist_id": pick(11, 11, 16, 16, 12, 99),
                **random_audit_timestamps(),
            }
            for _ in range(300)
        ],
        "eu_subscriptions": [
            {
                "subscription_id": subscription_id,
                "market": market,
                "order_id": pick_skewed_id(),
                "recurring_profile_id": pick_skewed_id(n_ids=25),
                "duration": random_duration(),
                **random_audit_timestamps(),
            }
            for market in ("es", "uk", "fr")
            for subscription_id in ids
        ],
        "eu_boxes": [
            {
                "subscription_id": pick_skewed_id(),
                "market": random_eu_market(),
                "box_sku": pick_dirty_string("box-202312", "box-202401", "box-202402"),
                "box_month": pick(
                    *autumn_days, *map(datetime.date, BOUNDARY_TIMESTAMPS)
                ),
                "payment_status": pick_dirty_string(
                    "paid_at",
                    "paid_at",
                    "paid_at_time_of_order",
                    "paid_other",
                    "unpaid",
                ),
                "shipping_status": pick_dirty_string(
                    "shipped", "shipping", "waiting", "waiting", "waiting", "returned"
                ),
            }
            for _ in range(600)
        ],
        "eu_giftcards": [
            {
                "giftcard_id": pick(1, 2, 3, None),
                "market": random_eu_market(),
                "order_id": pick_skewed_id(),
            }
            for _ in range(70)
        ],
        "fr_lines": [
            {
                "id": line_id,
                "order_id": pick_skewed_id(),
                "line_type": pick_dirty_string("SUB", "sub", "SUB", "PROD", "CARD"),
                "quantity": random_duration(),
                "sub_active": pick_dirty_string("YES", "yes", "NO"),
                "gift_card_id": pick(0, 0, 7, -7),
            }
            for line_id in range(250)
        ],
        "fr_line_boxes": [
            {
                "id": rng.randrange(50),
                "order_detail_id": pick(*range(260)),
                "box_id": pick(1, 2, 4, 4, 4, 5, 9),
                "sub_payment_status_id": pick(1, 2, 3, 7),
                "shipping_status_id": pick(1, 1, 2, 2, 3, 4, 5, 6),
            }
            for _ in range(700)
        ],
        "subscription_actions": [
            row
            for _ in range(900)
            for row in [random_action()] * rng.choice([1, 1, 1, 2])
        ],
        "shop_lookups": [
            *rows(
                "market subscription_type priority",
                *[("us", 4, 1), ("us", 3, 5), ("es", 3, 1), ("us", 1, 3)],
                *[("us", 2, 9), ("uk", 2, None), ("us", None, 0)],
                kind="type_priority",
            ),
            *rows(
                "market waitlist_id subscription_vertical_id",
                *[
                    ("us", 11, 1),
                    ("es", 11, 1),
                    ("us", 16, 2),
                    ("es", 16, 1),
                    ("uk", 16, 3),
                    ("us", 12, 1),
                ],
                kind="waitlist",
            ),
            *rows(
                "market config_path config_value",
                ("es", "box/current_sku", "BOX-202401"),
                ("es", "Box/Next_Debit_SKU", "box-202402"),
                ("uk", "box/current_sku", None),
                ("uk", "box/next_debit_sku", "box-202312"),
                ("fr", "box/current_sku", "box-202401"),
                kind="config",
            ),
            *rows(
                "market box_id stock shipping_status_id",
                *[
                    ("fr", 1, 5, 3),
                    ("fr", 2, 0, 1),
                    ("fr", 3, None, 1),
                    ("fr", 4, 9, 2),
                    ("es", 4, 20, 1),
                ],
                *[("fr", 5, 900, 1), ("fr", 7, 1, 1), ("fr", None, 5, 1)],
                kind="box",
            ),
            *rows(
                "kind market box_id stock shipping_status_id", ("BOX", "fr", 0, 5, 1)
            ),
        ],
    }

    def generate_change_log(
        name: str, source_rows: list[dict], *mutable_columns: str
    ) -> list[dict]:
        """Generate CDC records with ties, duplicates, out-of-order versions and deletes, sampling values from other rows."""
        (key, *columns), changes = CHANGE_LOGS[name], []
        for i, row in enumerate(source_rows):
            for version in range(1, rng.randint(2, 5)):
                other_row = rng.choice(source_rows)
                values = row | {
                    column: rng.choice([row, other_row]).get(column)
                    for column in mutable_columns
                }
                values |= {
                    "version": version,
                    "changed_at": random_timestamp() or BOUNDARY_TIMESTAMPS[0],
                    "is_deleted": rng.random() < 0.1,
                }
                change = {
                    key: row.get(key, i),
                    **{column: values.get(column) for column in columns},
                }
                changes += [change] * rng.choice([1, 1, 2])
        return changes

    boxes = tables["eu_boxes"] + [
        {"market": "fr", **row} for row in tables["fr_line_boxes"]
    ]
    lookups = [
        row for row in tables["shop_lookups"] if row["kind"] in ("config", "box")
    ] * 2
    change_log_specs = {
        "us_subscription_changes": (
            tables["us_subscriptions"],
            "customer_subscription_profile_id",
            "status",
        ),
        "box_changes": (
            boxes,
            "payment_status",
            "shipping_status",
            "shipping_status_id",
        ),
        "fr_line_changes": (tables["fr_lines"], "order_id", "sub_active"),
        "shop_lookup_changes": (lookups, "config_value", "stock"),
    }
    return tables | {
        name: generate_change_log(name, *spec)
        for name, spec in change_log_specs.items()
    }
