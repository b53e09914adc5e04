"""Plain SQL equivalents of the jobs, in the DuckDB dialect, over views named after the sources."""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+)$", re.MULTILINE)


def read_sql_text(package: str, name: str) -> str:
    """Read ``<name>.sql`` from a package.

    Each ``-- include: <path>`` line is replaced with that file of shared CTEs, relative to the ``courtside`` package.
    """
    return _expand_includes(
        resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _expand_includes(sql: str) -> str:
    root_dir = resources.files("courtside")
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(
            root_dir.joinpath(match[1]).read_text(encoding="utf-8")
        ),
        sql,
    )
