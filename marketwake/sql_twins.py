"""DuckDB reference queries for the jobs, written independently of the Spark code and used to test it.

Each query is stored in the `sql` folder next to its job. A first line `-- uses: a, b` declares the queries it reads
as tables, and an `-- include: a` line is replaced with the text of that query.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


class SqlEquivalents:
    def __init__(self, *extra_folders: Path):
        folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query with its dependencies as CTEs. Feeds must be registered as views by name."""
        cte_names = TopologicalSorter(self._uses(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._text(cte_name)})"
            for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return re.sub(
            r"-- include: (\w+)", lambda match: self._text(match[1]), self._texts[name]
        )

    def _uses(self, name: str) -> dict[str, list[str]]:
        header = re.match(r"-- uses: (.*)", self._texts[name])
        graph = {name: header[1].split(", ") if header else []}
        for dependency in graph[name]:
            graph |= self._uses(dependency)
        return graph
