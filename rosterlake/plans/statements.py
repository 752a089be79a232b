"""Assemble the `.sql` files into statements that DuckDB can run against the raw tables.

Each file defines one relation. Its first line may declare dependencies, for example
`-- uses: games, users_table`, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


class SqlRegistry:
    """Registry of the SQL relations defined in this package and any additional folders."""

    def __init__(self, *folders: Path):
        roots = (Path(__file__).parents[1], *folders)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        definitions = ",\n".join(
            f"{relation} AS (\n{body})" for relation, body in ctes.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        if name in ctes:
            return
        body = self._files[name].read_text(encoding="utf-8")
        if body.startswith(_USES_PREFIX):
            header, _, body = body.partition("\n")
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                self._gather(dependency.strip(), ctes)
        ctes[name] = body
