"""Job argument validation, run before any data is read."""

from collections.abc import Collection, Iterable


def choose(
    label: str, selected: str | Iterable[str], allowed: Collection[str]
) -> tuple[str, ...]:
    """Return the selected names as a deduplicated tuple; raise ``ValueError`` if none is given or any is unknown."""
    names = (selected,) if isinstance(selected, str) else tuple(dict.fromkeys(selected))
    if not names:
        raise ValueError(f"no {label} given; choose from {', '.join(allowed)}")
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {label} {name!r}; choose from {', '.join(allowed)}"
            )
    return names
