"""Register a store's tables as SQL views in the session catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventstate.model import Table
from eventstate.sources.files import escape_glob


@dataclass(frozen=True)
class Catalog:
    """Manages the ``<name>_raw`` and ``<name>_derived`` namespaces of the store at ``root``."""

    spark: SparkSession
    name: str
    root: str

    def qualified(self, namespace: str, view: str | None = None) -> str:
        """Return the quoted, qualified SQL name of a namespace or of a view in it."""
        parts = [f"{self.name}_{namespace}", *([view] if view else [])]
        return ".".join(map(_quote_identifier, parts))

    def define_view(self, namespace: str, view: str, query: str) -> None:
        """Create or replace a view, creating its namespace if needed."""
        # Dropping a namespace deletes its location, so keep the location separate from the data.
        location = f"{self.root}/_catalog/{namespace}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        qualified_namespace = self.qualified(namespace)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {qualified_namespace} LOCATION '{location}'"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(namespace, view)} AS {query}"
        )

    def expose(self, table: Table, paths: Sequence[str]) -> None:
        """Create or replace the table's view over the given Parquet files and directories."""

        def build_select_list(expr: str | None = None) -> str:
            return ", ".join(
                f"CAST({expr or _quote_identifier(name)} AS {dtype.simpleString()}) AS {_quote_identifier(name)}"
                for name, dtype in table.types.items()
            )

        selects = [
            f"SELECT {build_select_list()} FROM parquet.{_quote_identifier(pattern)}"
            for pattern in _glob_patterns(paths)
        ]
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT {build_select_list('NULL')} WHERE false"
        )
        self.define_view(table.namespace, table.name, query)


def _glob_patterns(paths: Sequence[str]) -> list[str]:
    """Combine paths into one glob pattern per parent directory."""
    names_by_parent = defaultdict(list)
    for path in paths:
        parent, _, name = escape_glob(path).rpartition("/")
        names_by_parent[parent].append(name)
    return [
        f"{parent}/{_glob_alternation(names)}"
        for parent, names in names_by_parent.items()
    ]


def _glob_alternation(names: Sequence[str]) -> str:
    if len(names) == 1:
        return names[0]
    return "{" + ",".join(name.replace(",", "\\,") for name in names) + "}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
