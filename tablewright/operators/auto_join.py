"""Build a wide table from selected columns by joining tables on their declared relationships."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.functions.columns import named
from tablewright.operators.joins import skew_join


@dataclass(frozen=True)
class Relationship:
    """A many-to-one foreign key from `child_column` in `child` to `parent_column` in `parent`."""

    child: str
    child_column: str
    parent: str
    parent_column: str

    def other(self, table: str) -> str:
        """Return the table on the other side of the relationship."""
        return self.parent if table == self.child else self.child

    def key_in(self, table: str) -> str:
        """Return the prefixed name of the join key in `table`."""
        return _prefixed_name(
            table, self.child_column if table == self.child else self.parent_column
        )


def auto_join(
    tables: Mapping[str, DataFrame],
    selected: Mapping[str, Collection[str]],
    relationships: Sequence[Relationship],
    root: str | None = None,
) -> DataFrame:
    """Join tables and return the selected columns, named `table__column` and sorted per table.

    All rows of `root` (default: the first selected table) are kept. Each other table is
    left-joined once, using the first relationship that reaches it. Unselected tables are joined
    only when they lie on a join path. Raises ValueError if a selected table has no join path,
    because including it would require a cross join.
    """
    selected = {table: columns for table, columns in selected.items() if columns}
    if not selected:
        raise ValueError("Pick at least one column")
    root = root or next(iter(selected))

    def prefix_columns(table: str) -> DataFrame:
        return tables[table].toDF(
            *(_prefixed_name(table, column) for column in tables[table].columns)
        )

    joined = prefix_columns(root)
    for table, relationship in find_join_paths(root, selected, relationships).items():
        left_key = relationship.key_in(relationship.other(table))
        right_key = relationship.key_in(table)
        joined = skew_join(
            joined, prefix_columns(table), left_key, right_key, how="left"
        )
    return joined.select(
        *(
            named(_prefixed_name(table, column))
            for table in selected
            for column in sorted(selected[table])
        )
    )


def _prefixed_name(table: str, column: str) -> str:
    return f"{table}__{column}"


def find_join_paths(
    root: str, target_tables: Collection[str], relationships: Sequence[Relationship]
) -> dict[str, Relationship]:
    """Map each required table to the relationship used to join it, in join order."""
    reached_via: dict[str, Relationship | None] = {root: None}
    while missing := set(target_tables) - set(reached_via):
        frontier = [
            (relationship.other(endpoint), relationship)
            for relationship in relationships
            for endpoint in (relationship.child, relationship.parent)
            if endpoint in reached_via
            and relationship.other(endpoint) not in reached_via
        ]
        if not frontier:
            raise ValueError(
                f"No relationship links {', '.join(sorted(missing))} to {root}"
            )
        table, relationship = min(
            frontier, key=lambda candidate: candidate[0] not in missing
        )
        reached_via[table] = relationship

    required = set()
    for table in target_tables:
        while table != root:
            required.add(table)
            table = reached_via[table].other(table)
    return {
        table: relationship
        for table, relationship in reached_via.items()
        if table in required
    }
