"""Reference SQL that defines each job's expected output, written for DuckDB and independent of the Spark code.

Each ``.sql`` file is stored next to its job's code and named for what it computes. A ``{{ name }}`` placeholder
expands to the statement of that name, in parentheses. The tests compare every job with its reference statement.
"""

import re
from pathlib import Path


def sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the SQL statements in this package and ``extra_folders``, keyed by name, with placeholders expanded."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{ (\w+) \}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
