"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside the job's code holds one query over the views
``yellow_trips``, ``green_trips`` and ``zone_lookup``; ``fact_rows.sql``
defines the common names it may use (``raw``, ``conformed``, ``fact``,
``timed``, ``zones``).  The tests run these through DuckDB and compare the
results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("faregrid.plans", "faregrid.streaming")


def _read(package: str, name: str) -> str | None:
    res = resources.files(package).joinpath(f"{name}.sql")
    return res.read_text() if res.is_file() else None


def shared_definitions() -> str:
    """The common ``WITH`` clause every reference query starts with."""
    return _read("faregrid.plans", "fact_rows")


def reference_sql(name: str) -> str:
    """Full query text of ``name``: the shared definitions followed by its body."""
    prefix = shared_definitions()
    for package in _PACKAGES:
        body = _read(package, name)
        if body is not None:
            return f"{prefix}\n{body}"
    raise KeyError(name)


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    names = []
    for package in _PACKAGES:
        for res in resources.files(package).iterdir():
            if res.name.endswith(".sql") and res.name != "fact_rows.sql":
                names.append(res.name[:-4])
    return sorted(names)
