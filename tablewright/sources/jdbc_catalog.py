"""Read JDBC catalog metadata and use it to build denormalised tables.

Only metadata passes through the driver. Executors read the rows, range-partitioned by each
table's primary key, and joins run in Spark to keep that load off the database.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from tablewright.functions.columns import named
from tablewright.operators.auto_join import Relationship, auto_join, find_join_paths
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import materialise
from tablewright.sources.jdbc import Database

# JDBC TABLE_TYPE values that different databases report for user tables and views.
RELATION_TYPES = ("TABLE", "BASE TABLE", "PARTITIONED TABLE", "VIEW")
COLUMN_METADATA_SCHEMA = (
    "table_name string, position int, column_name string, type string, "
    "key_position int, refers_to string"
)


@dataclass(frozen=True)
class DatabaseTable:
    """A table's quoted name (`address`), schema, primary key and single-column foreign keys."""

    address: str
    schema: StructType
    key: tuple[str, ...]
    references: tuple[Relationship, ...]


@dataclass(frozen=True)
class Catalog:
    """The `tables` of one database schema, keyed by their exact names in the database."""

    spark: SparkSession
    database: Database
    tables: Mapping[str, DatabaseTable]

    def columns(self) -> DataFrame:
        """Return one row per column with its type, primary key position and foreign key targets."""
        rows = []
        for table_name, table in self.tables.items():
            for position, column in enumerate(table.schema, 1):
                key_position = (
                    table.key.index(column.name) + 1
                    if column.name in table.key
                    else None
                )
                foreign_keys = (
                    fk for fk in table.references if fk.child_column == column.name
                )
                targets = ", ".join(
                    f"{fk.parent}.{fk.parent_column}" for fk in foreign_keys
                )
                dtype = column.dataType.simpleString()
                rows.append(
                    (
                        table_name,
                        position,
                        column.name,
                        dtype,
                        key_position,
                        targets or None,
                    )
                )
        return local_frame(self.spark, rows, COLUMN_METADATA_SCHEMA)

    def read(self, table_name: str) -> DataFrame:
        """Read a table in parallel ranges of its primary key, falling back to integer columns."""
        table = self.tables[table_name]
        allowed_types = (IntegralType, StringType) if table.key else IntegralType
        candidates = (
            table.schema[column] for column in table.key or table.schema.names
        )
        partition_cols = [
            column.name
            for column in candidates
            if isinstance(column.dataType, allowed_types)
        ]
        return self.database.read(self.spark, table.address, partition_cols)

    def join(
        self,
        selected_cols: Mapping[str, Collection[str]],
        extra_foreign_keys: Sequence[Relationship] = (),
    ) -> DataFrame:
        """Join tables on their foreign keys with `auto_join`, starting from the first selected.

        If several foreign keys link the same tables, the one on the earliest column is used;
        `extra_foreign_keys` take precedence over declared ones. Each table on the join path is
        read once, pruned to its selected columns and join keys.
        """
        selected_cols = {
            name: columns for name, columns in selected_cols.items() if columns
        }
        known_cols = {
            (name, c) for name, table in self.tables.items() for c in table.schema.names
        }
        if (
            unknown_cols := {
                (name, c) for name, columns in selected_cols.items() for c in columns
            }
            - known_cols
        ):
            raise ValueError(
                f"The database has no {', '.join(sorted(map('.'.join, unknown_cols)))}"
            )
        foreign_keys = [
            *extra_foreign_keys,
            *(fk for t in self.tables.values() for fk in t.references),
        ]
        required_cols = {name: {*columns} for name, columns in selected_cols.items()}
        for fk in find_join_paths(
            next(iter(selected_cols), ""), selected_cols, foreign_keys
        ).values():
            required_cols.setdefault(fk.child, set()).add(fk.child_column)
            required_cols.setdefault(fk.parent, set()).add(fk.parent_column)

        def load_table(name: str) -> DataFrame:
            return materialise(
                self.read(name).select(*map(named, sorted(required_cols[name])))
            )

        return auto_join(
            dict(
                zip(
                    required_cols,
                    map_concurrently(self.spark, load_table, required_cols),
                )
            ),
            selected_cols,
            foreign_keys,
        )


def read_catalog(
    spark: SparkSession, database: Database, schema: str | None = None
) -> Catalog:
    """Read table and view metadata for a schema, defaulting to the connection's current one.

    Composite and cross-schema foreign keys are skipped.
    """
    with database.connect(spark) as connection:
        metadata = connection.getMetaData()
        catalog = connection.getCatalog()
        schema = schema or connection.getSchema()

        def describe_table(name: str) -> DatabaseTable:
            qualified_name = database.quote(spark, *filter(None, [schema, name]))
            table_schema = database.read(spark, qualified_name).schema
            pk_rows = _read_result_set(
                metadata.getPrimaryKeys(catalog, schema, name), "COLUMN_NAME", "KEY_SEQ"
            )
            pk_rows.sort(key=lambda row: int(row[1]))
            foreign_keys = _parse_foreign_keys(
                metadata.getImportedKeys(catalog, schema, name), schema, name
            )
            foreign_keys.sort(key=lambda fk: table_schema.names.index(fk.child_column))
            return DatabaseTable(
                qualified_name,
                table_schema,
                tuple(column for column, _ in pk_rows),
                tuple(foreign_keys),
            )

        result_set = metadata.getTables(catalog, schema, "%", None)
        table_rows = _read_result_set(
            result_set, "TABLE_NAME", "TABLE_SCHEM", "TABLE_TYPE"
        )
        # getTables treats the schema as a LIKE pattern ('_' is a wildcard), so match it exactly.
        names = [
            name
            for name, schema_name, table_type in table_rows
            if schema_name == schema and table_type in RELATION_TYPES
        ]
        return Catalog(
            spark, database, {name: describe_table(name) for name in sorted(names)}
        )


def _parse_foreign_keys(
    imported_keys, schema: str | None, child_table: str
) -> list[Relationship]:
    fields = (
        "FK_NAME",
        "PKTABLE_SCHEM",
        "FKCOLUMN_NAME",
        "PKTABLE_NAME",
        "PKCOLUMN_NAME",
    )
    fk_rows = _read_result_set(imported_keys, *fields)
    column_counts = Counter(constraint for constraint, *_ in fk_rows)
    return [
        Relationship(child_table, *fk_fields)
        for constraint, parent_schema, *fk_fields in fk_rows
        if column_counts[constraint] == 1 and parent_schema == schema
    ]


def _read_result_set(result_set, *fields: str) -> list[tuple[str | None, ...]]:
    """Read the given fields of a JDBC result set as strings, then close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getString, fields))
            for _ in iter(result_set.next, False)
        ]
