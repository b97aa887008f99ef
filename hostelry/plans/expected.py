"""Reference SQL for queries whose result plain SQL can state, kept as .sql files beside
the jobs. Tests run them in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("hostelry.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
