"""The analyses: pure functions from input DataFrames to result DataFrames.

Some analyses ship a plain SQL statement of what they compute, as a ``.sql``
file beside their module; :func:`reference_sql` returns it. The statements use
the table names as view names and serve as an independent check of the
DataFrame plans.
"""

from __future__ import annotations

from importlib import resources


# Packages holding reference statements beside the code they describe.
SQL_PACKAGES = ("creditlens.plans", "creditlens.sources", "creditlens.sinks", "creditlens.streaming")


def _package_of(name: str) -> str:
    for package in SQL_PACKAGES:
        if resources.files(package).joinpath(f"{name}.sql").is_file():
            return package
    raise KeyError(f"no reference statement named {name!r}")


def reference_sql(name: str, package: str | None = None) -> str:
    """Text of ``<name>.sql`` stored in ``package`` (by default, whichever holds it)."""
    return resources.files(package or _package_of(name)).joinpath(f"{name}.sql").read_text()


def reference_sql_names(packages=SQL_PACKAGES) -> list[str]:
    names = set()
    for package in packages:
        names.update(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
    return sorted(names)
