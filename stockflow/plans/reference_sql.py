"""Reference SQL of the report stages, for checking the Spark plans on small tables.

Each ``<stage>.sql`` file beside this module is one SELECT written directly from the
stage's definition, in the plainest form (range joins, self-joins, ``IN`` lists),
over views named after the source tables and earlier stages.  A first line
``-- uses: a, b`` names the earlier stages; :func:`reference_sql` prepends them as
common table expressions, so the result is one standalone query that DuckDB runs over the
source tables.  A line ``-- keeps: stage WHERE ...`` filters the rows of one of these stages.
The SQL fixes the run time to 2021-04-01 06:00:00 UTC.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def stage_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def stage_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _header(name: str, key: str) -> str:
    """What a leading comment line ``-- key: ...`` of a stage says."""
    lines = (line for line in stage_sql(name).splitlines() if line.startswith(f"-- {key}:"))
    return next(lines, f"-- {key}:").partition(":")[2].strip()


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in filter(None, map(str.strip, _header(name, "uses").split(","))):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Standalone SQL for stage ``name`` with all earlier stages inlined."""
    deps = _ordered_dependencies(name, [])
    body = stage_sql(name)
    if not deps:
        return body
    filtered, _, condition = _header(name, "keeps").partition(" ")
    ctes = ",\n".join(f"{d} AS (SELECT * FROM (\n{stage_sql(d)}\n) {condition if d == filtered else ''})" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
