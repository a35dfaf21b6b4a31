"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file holds the report over the clean tables; the shared
``clean_panels.sql`` prefix types and deduplicates the raw tables the same way
the Spark cleaning does.  Views named ``case_reports``, ``vaccination_reports``
and ``run_params`` must exist.  The statements serve as independent,
single-machine statements of the results for testing the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "clean_panels"

#: Jobs that keep a report current, by the report whose statement holds for them too.
SAME_RESULT = {
    "merge_case_batches": "clean_cases",
    "merge_vaccination_batches": "clean_vaccinations",
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def report_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    files = resources.files(__name__).iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return sorted([n for n in names if n != _PREFIX] + list(SAME_RESULT))


def reference_sql(name: str) -> str:
    """The complete statement for one report: cleaning prefix followed by the report body."""
    return _read(_PREFIX) + _read(SAME_RESULT.get(name, name))
