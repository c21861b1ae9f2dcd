"""Reference SQL statements, in DuckDB's dialect, that the tests use to verify query results.

Each file in `sql/` is one SELECT over the input tables. A `-- uses: a, b` line declares dependencies on other
statements, and a `-- reads a in place of b` line substitutes `a` for the upstream dependency `b`.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBSTITUTION_PATTERN = re.compile(r"^-- reads (\w+) in place of (\w+)$", re.MULTILINE)


def load(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies inlined as CTEs."""
    sql_dirs = (Path(__file__).with_name("sql"), *extra_dirs)
    statements = {
        file.stem: file.read_text()
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.glob("*.sql"))
    }
    return {name: _build_cte_query(name, statements) for name in statements}


def _build_cte_query(name: str, statements: dict[str, str]) -> str:
    substituted = statements | {
        old: f"-- uses: {new}\nSELECT * FROM {new}\n"
        for new, old in _SUBSTITUTION_PATTERN.findall(statements[name])
    }
    for dep in _resolve_dependencies(name, substituted)[:-1]:
        if _SUBSTITUTION_PATTERN.search(substituted[dep]):
            substituted[dep] = _DEPENDENCY_PATTERN.sub(
                "", _build_cte_query(dep, statements)
            )
    ctes = ",\n".join(
        f"{cte} AS (\n{substituted[cte]})"
        for cte in _resolve_dependencies(name, substituted)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, statements: dict[str, str]) -> list[str]:
    direct_deps = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(statements[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep, statements)
        ),
        name,
    ]
