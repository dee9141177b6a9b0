"""DuckDB SQL stating what some queries return, over the same tables.

Each ``sql/<query>.sql`` file beside this module computes the result of the
query of that name with plain SQL over the tables registered as views under
their own names. Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("marquee.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
