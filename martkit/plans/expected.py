"""Expected results of the reports, written independently in plain SQL.

Each ``sql/<name>.sql`` file states what one report returns over the landed source tables
(registered as views under their source names).  The test-suite runs these statements in
an embedded SQL engine and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of the expected-result statement for report ``name``."""
    return resources.files("martkit.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_names() -> list[str]:
    """Reports that have an expected-result statement."""
    folder = resources.files("martkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
