"""Configurable business rules, loaded from a TOML file with one table per market.

    [us]
    day_offset_hours = 8                    # any market: hours that business time lags source time
    [fr]
    self_terms = [1, 3, 6, 12, -1, -12]     # and gift_terms: the terms that count as new subscriptions
    [es]
    current_sku_path = "box/previous_sku"   # and next_sku_path, also for uk: config paths of the box SKUs
    [uk]
    targets.women.orders.this_month = 60    # any market: segment, metric and period

Omitted settings fall back to the defaults in ``rules``.
"""

import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from boxtally import rules
from boxtally.arguments import choose
from boxtally.folders import Folder
from boxtally.functions.periods import CALENDAR_PERIODS, CURRENT_PERIOD
from boxtally.metrics.series import DASHBOARD_METRICS, LIVE_METRIC, PERIOD_METRICS

AFFECTED_METRICS = {
    "day_offset_hours": PERIOD_METRICS,
    "self_terms": ("new_self",),
    "gift_terms": ("new_gift",),
    "current_sku_path": (LIVE_METRIC,),
    "next_sku_path": (LIVE_METRIC,),
}


def _per_market_field(markets: tuple[str, ...], value):
    return field(default_factory=lambda: dict.fromkeys(markets, value))


@dataclass(frozen=True)
class Settings:
    """Business rule values keyed by applicable market. Targets are keyed by (market, segment, metric, period)."""

    day_offset_hours: Mapping[str, int] = field(
        default_factory=rules.DAY_OFFSET_HOURS.copy
    )
    self_terms: Mapping[str, tuple[int, ...]] = _per_market_field(
        ("fr",), tuple(rules.FR_SELF_OFFERS)
    )
    gift_terms: Mapping[str, tuple[int, ...]] = _per_market_field(
        ("fr",), tuple(rules.FR_GIFT_OFFERS)
    )
    current_sku_path: Mapping[str, str] = _per_market_field(
        rules.EU_MARKETS, rules.EU_CURRENT_SKU_PATH
    )
    next_sku_path: Mapping[str, str] = _per_market_field(
        rules.EU_MARKETS, rules.EU_NEXT_SKU_PATH
    )
    targets: Mapping[tuple, int] = field(default_factory=rules.TARGETS.copy)

    def moved_metrics(self) -> dict[str, set[str]]:
        """Return the metrics that may be affected by non-default settings, keyed by market."""
        affected_by_market: dict[str, set[str]] = {}
        for name, metrics in AFFECTED_METRICS.items():
            for market, value in getattr(self, name).items():
                if value != getattr(DEFAULTS, name)[market]:
                    affected_by_market.setdefault(market, set()).update(metrics)
        return affected_by_market


DEFAULTS = Settings()


def read_settings(spark: SparkSession, settings_file: str | None) -> Settings:
    """Load settings from any file system Spark supports, or return the defaults if no file is given."""
    return (
        parse_settings(Folder(spark, settings_file).read_text())
        if settings_file
        else DEFAULTS
    )


def parse_settings(text: str) -> Settings:
    """Parse TOML settings. Raise ``ValueError`` for an unknown market, an inapplicable rule or an invalid value."""
    values = {name: dict(by_market) for name, by_market in vars(DEFAULTS).items()}
    for (market, *key_parts), value in _flatten_settings(tomllib.loads(text)):
        choose("market", market, rules.MARKETS)
        if value == {} and not key_parts:
            continue
        supported_names = [
            name for name in values if name == "targets" or market in values[name]
        ]
        label = ".".join([market, *key_parts])
        if key_parts[:1] == ["targets"]:
            values["targets"][_validate_target_key(label, market, *key_parts[1:])] = (
                _validate_int(label, value, 0, 2**63 - 1)
            )
        else:
            (name,) = choose(f"{market} setting", ".".join(key_parts), supported_names)
            values[name][market] = _parse_rule_value(values[name][market], label, value)
    return Settings(**values)


def _flatten_settings(
    table: dict, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], object]]:
    for name, value in table.items():
        if isinstance(value, dict) and value:
            yield from _flatten_settings(value, (*path, name))
        else:
            yield (*path, name), value


def _validate_target_key(label: str, *key: str) -> tuple[str, ...]:
    is_dashboard_metric = len(key) == 4 and key[2] in DASHBOARD_METRICS.get(key[:2], ())
    if not is_dashboard_metric or key[3] not in (
        [CURRENT_PERIOD] if key[2] == LIVE_METRIC else CALENDAR_PERIODS
    ):
        raise ValueError(
            f"{label} names no value on the boards; write targets.<segment>.<metric>.<period>"
        )
    return key


def _validate_int(label: str, value: object, min_value: int, max_value: int) -> int:
    if type(value) is not int or not min_value <= value <= max_value:
        raise ValueError(
            f"{label} takes whole numbers from {min_value} to {max_value}, got {value!r}"
        )
    return value


def _parse_rule_value(default: object, label: str, value: object) -> object:
    """A value of the same kind as the default: hours, a path or a list of terms."""
    if isinstance(default, int):
        return _validate_int(label, value, -23, 23)
    if isinstance(default, str) and isinstance(value, str):
        return value.lower()
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_validate_int(label, term, -(2**31), 2**31 - 1) for term in value)
    raise ValueError(
        f"{label} takes {'a text' if isinstance(default, str) else 'a list of terms'}, got {value!r}"
    )
