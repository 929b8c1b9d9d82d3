"""Reference SQL of the jobs, kept as ``.sql`` files beside each job module.

Each file states in DuckDB SQL what one job returns, over the stored
tables registered as views under their own names.  The tests compare the
Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources

DOMAINS = ("text", "weather", "incidents")


def reference_sql(domain: str, name: str) -> str:
    """The SQL text of job ``name`` in ``domain`` (text, weather, incidents)."""
    return resources.files(f"fieldwork.plans.{domain}").joinpath(f"{name}.sql").read_text()


def available() -> dict[str, str]:
    """Every job that has reference SQL, mapped to its domain."""
    out = {}
    for domain in DOMAINS:
        for entry in resources.files(f"fieldwork.plans.{domain}").iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = domain
    return out
