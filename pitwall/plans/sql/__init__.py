"""DuckDB reference SQL for archive jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the same table as the job of that name, over
the archive's tables registered as views under their own names.  Tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
