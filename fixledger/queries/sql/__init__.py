"""Plain statements of what the queries return, in DuckDB's SQL. The tests compare the two.

They are written to be evidently right rather than to scale. ``@name`` in a statement stands for the
statement of that name, and a CTE named like a table feeds one step's result into the next.
"""

import re
from importlib import resources


def names() -> list[str]:
    """The names of all statements. Those that no query shares are building blocks of others."""
    files = resources.files(__package__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """A statement with all that it uses written out."""
    return expand_references(
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(text: str) -> str:
    """SQL with every ``@name`` replaced by that statement."""
    return re.sub(r"@(\w+)", lambda use: f"({render_statement(use[1])})", text)
