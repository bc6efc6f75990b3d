"""Reference SQL for the jobs in :mod:`pricelake.plans`, one ``<job>.sql`` file per job.

Each statement is DuckDB SQL over the data set's tables registered as views
under their own names; the test suite compares a job's output with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
