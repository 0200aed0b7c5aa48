"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file answers the query of the same name with its default
parameters over views named after the stored tables. The formulations are
deliberately different from the Spark plans (aggregate self-joins instead of
windows, ``DISTINCT *`` instead of window-based copy removal), so agreeing
results check the plans rather than restating them.
"""

from __future__ import annotations

from importlib import resources

# Shared prefixes: current rows over distinct prices, and typed landed items.
_PREFIX_OF = {
    "_current": ("p", "cur"),
    "_items": ("t", "v"),
    "_survivor_items": ("stored",),
    "_pages": ("pi", "vi", "chains"),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(body: str, aliases) -> bool:
    import re

    return any(re.search(rf"\b(FROM|JOIN)\s+{a}\b", body) for a in aliases)


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL text."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        name = entry.name[:-4]
        body = entry.read_text()
        prefix = ""
        for pre, aliases in _PREFIX_OF.items():
            if _uses(body, aliases):
                prefix = _read(pre)
        if body.lstrip().startswith("WITH"):
            prefix = ""
        out[name] = prefix + body
    return out
