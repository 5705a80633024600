"""Reference SQL for each query, used to validate the Spark jobs against DuckDB.

A spec is a ``.sql`` file next to the code it describes. It contains a single query, written for
clarity rather than scale. Its ``-- uses:`` line lists the other specs that it reads as tables.
Input tables must be registered as views with the same names.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


class SqlSpecs:
    """Registry of the SQL specs in this package and any ``extra_folders``, keyed by file stem."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for folder in folders
            for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _needed_for(self, name: str) -> dict[str, str]:
        """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
        dependencies: dict[str, str] = {}
        for line in self._texts[name].splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    dependencies.update(self._needed_for(dependency.strip()))
        return {**dependencies, name: self._texts[name]}

    def statement(self, name: str) -> str:
        """Build a self-contained query for ``name``, with its dependencies as CTEs."""
        ctes = (
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._needed_for(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
