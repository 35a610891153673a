"""Tests for importing each market's source tables into extracts."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boxtally.columns import SchemaError
from boxtally.plans.refresh import kpi_snapshot
from boxtally.sources.importing import SOURCE_COLUMNS, import_sources, parse_sources
from boxtally.sources.shop import Shop
from tests.compare import collect_sorted
from tests.shops import ARROW_TYPES, rows

SOURCES_TOML = """
[fr.fr_lines]
table = "lignes"
columns = { line_type = "genre" }
absent = ["sub_active"]
"""


@pytest.fixture
def own_tables(spark, tmp_path, output):
    """Return a factory that writes source tables and returns a callable to import them.

    Tables are keyed by path and use each market's source column names. Omitted tables are written empty.
    """
    (tmp_path / "names.toml").write_text(SOURCES_TOML)

    def write_source_tables(tables: dict[str, list[dict]]):
        for (market, name), source in parse_sources(SOURCES_TOML).items():
            dtypes = {
                column: dtype
                for column, dtype in SOURCE_COLUMNS[name].items()
                if column not in source.absent
            }
            schema = pa.schema(
                {
                    source.columns.get(column, column): ARROW_TYPES[dtype]
                    for column, dtype in dtypes.items()
                }
            )
            (tmp_path / market).mkdir(exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(f"{market}/{source.table}", []), schema
            )
            pq.write_table(arrow_table, tmp_path / market / f"{source.table}.parquet")
        return lambda config_path=f"{tmp_path}/names.toml": import_sources(
            spark, str(tmp_path), output, config_path
        )

    return write_source_tables


def test_import_is_idempotent_and_extracts_feed_snapshot(spark, own_tables, output):
    noon = datetime(2024, 1, 15, 12)
    run_import = own_tables(
        {
            "fr/shop_orders": rows("id status_id date", (1, 1, noon)),
            "fr/lignes": rows("id order_id genre", (1, 1, "PROD")),
            "fr/subscription_actions": rows(
                "order_detail_id action timestamp", (1, -1, noon)
            )
            * 2,
            "us/us_subscriptions": rows("id subscription_type", (1, 3), (2, 1), (3, 4)),
            "us/us_billing_records": rows(
                "rebillable_id billing_status", (1, 1), (2, 0)
            ),
        }
    )
    run_import()
    column_stats = collect_sorted(run_import())
    assert ("subscription_actions", "fr", "action_value", 2, 0) in column_stats
    assert ("subscription_actions", "fr", "profile_id", 2, 2) in column_stats
    assert len(column_stats) == 6 + 6 + 9 + 9
    assert collect_sorted(
        Shop(spark, output).us_subscriptions, "id", "billing_status"
    ) == [(1, 1), (2, 0), (3, None)]
    kpi_df = kpi_snapshot(spark, output).filter("period = 'today' AND value > 0")
    assert collect_sorted(kpi_df, "market", "metric", "value") == [
        ("fr", "cancels", 1),
        ("fr", "orders", 1),
    ]


def test_invalid_sources_fail_import_before_any_write(own_tables, tmp_path, output):
    run_import = own_tables(
        {"us/us_gift_records": rows("gift_id gift_status", (7, 2), (7, 5))}
    )
    with pytest.raises(ValueError, match="2 rows for subscription 7"):
        run_import()
    with pytest.raises(FileNotFoundError, match="fr/fr_lines"):
        run_import(config_path=None)
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "fr" / "shop_orders.parquet")
    with pytest.raises(
        SchemaError, match="id is string, expected bigint; user_id is missing"
    ):
        run_import()
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "text", ["[es.us_profiles]", "[fr.orders]", "fr.fr_lines.absent = ['colour']"]
)
def test_unknown_names_are_rejected(text):
    with pytest.raises(ValueError, match="choose from"):
        parse_sources(text)
