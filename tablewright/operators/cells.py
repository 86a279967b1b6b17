"""Unpivot columns into long-format (`slot`, `value`) rows, where `slot` is the column index.

Grouping by `slot` then profiles any number of columns and tables in a single pass, with a
plan whose size does not depend on how many there are.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted
from tablewright.functions.numbers import measure_sql
from tablewright.runtime.frames import local_frame, union_all

Tables = Mapping[str, DataFrame]


def stack(df: DataFrame, expressions: Iterable[str], first_slot: int = 0) -> DataFrame:
    """Unpivot SQL expressions into (`slot`, `value`) rows, numbering slots from `first_slot`."""
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(expressions)})) AS (slot, value)"
    )
    return (
        long_df.selectExpr(f"slot + {first_slot} AS slot", "value")
        if first_slot
        else long_df
    )


def text_sql(name: str) -> str:
    """Return SQL that casts a column to string."""
    return f"CAST({quoted(name)} AS STRING)"


def stack_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns as doubles, with NaN as null; `slot` is the index in `columns`."""
    return stack(df, map(measure_sql, columns))


class ColumnSet:
    """The columns that `selector` returns for each of several tables, indexed by slot."""

    def __init__(self, tables: Tables, selector: Callable[[DataFrame], Sequence[str]]):
        self.tables = tables
        self.entries = [
            (table, column) for table, df in tables.items() for column in selector(df)
        ]
        if not self.entries:
            raise ValueError("The tables have no column of the required type")

    def cells(self, to_sql: Callable[[str], str]) -> DataFrame:
        """Unpivot all selected columns, using `to_sql` to map each name to a SQL expression."""
        return self.typed_cells(lambda _, column: to_sql(column))

    def typed_cells(self, to_sql: Callable[[DataFrame, str], str]) -> DataFrame:
        """Like `cells`, but `to_sql` also receives the DataFrame, e.g. to check the column type."""
        return union_all(
            stack(
                df,
                (to_sql(df, column) for column in columns_by_slot.values()),
                min(columns_by_slot),
            )
            for df, columns_by_slot in self.by_table()
        )

    def by_table(self) -> list[tuple[DataFrame, dict[int, str]]]:
        """Return a (DataFrame, {slot: column name}) pair for each table with selected columns."""
        columns_by_table = {}
        for slot, (table, column) in enumerate(self.entries):
            columns_by_table.setdefault(table, {})[slot] = column
        return [
            (self.tables[table], columns) for table, columns in columns_by_table.items()
        ]

    def label(self, stats_df: DataFrame, how: str = "left") -> DataFrame:
        """Replace `slot` with `table_name` and `column_name`; the default join keeps every slot."""
        slot_lookup = local_frame(
            stats_df.sparkSession,
            [(slot, *entry) for slot, entry in enumerate(self.entries)],
            "slot int, table_name string, column_name string",
        )
        return slot_lookup.join(stats_df, "slot", how).drop("slot")
