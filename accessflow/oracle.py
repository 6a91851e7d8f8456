"""Check SQL of the jobs: the same results stated in SQL for an independent engine.

Each ``<query>.sql`` file sits beside the module whose job computes that query
and is written for DuckDB over the same tables registered as views by name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("plans", "streaming", "sources", "operators")


def load_all() -> dict[str, str]:
    """Query name to SQL text, for every check SQL file in the library."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for f in sorted((_PACKAGE / folder).glob("*.sql")):
            out[f.stem] = f.read_text(encoding="utf-8")
    return out
