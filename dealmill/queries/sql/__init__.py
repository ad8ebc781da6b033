"""DuckDB SQL equivalents of the queries, with one ``<name>.sql`` file per result.

A statement references input tables by name, and may reference another file's result by its name.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load every SQL file in this package and in ``extra_dirs``, keyed by file stem."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path.read_text("utf-8").strip()
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def build_statement(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build the SQL statement for ``name``, with its dependencies as common table expressions."""
    definitions = definitions or load_sql_definitions()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(definitions[current]))
            & set(definitions)
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{definitions[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
