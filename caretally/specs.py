"""Reference SQL queries that specify the expected output of each job.

Most jobs have a ``sql/<job name>.sql`` file next to their module. It defines the result in DuckDB SQL, favoring
clarity over scalability, and the tests compare the job's output against it. A ``{{name}}`` placeholder in such a
file expands to the library's ``<name>.sql`` as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the self-contained SQL for a job's full result, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.is_file() else None


def load_sql(name: str) -> str:
    """Load one of the library's SQL files by name and expand its includes."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return _expand_sql_includes(path)


def _expand_sql_includes(path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
