"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Each file holds one query over the input tables. A query can reference another file's result by
that file's name if it declares the dependency in a `-- uses:` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all queries."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Return the named query with its dependencies recursively inlined as CTEs."""
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(query) for dep in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{build_query(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
