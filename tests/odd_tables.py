"""Sample tables with synthetic data quality issues: nulls, duplicates and key skew."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tablewright.plans.football.schema import SHEET_SCHEMAS
from tests.support import data_dir

# Tables whose first column is a unique row ID.
TABLES_WITH_ROW_IDS = (
    "cars",
    "passengers",
    "wines",
    "housing_lines",
    "verses",
    "embeddings",
)
NULL_FRACTION = 0.04


def write_dirty_tables(output_dir: Path) -> str:
    """Write corrupted copies of the sf0.001 tables to `output_dir` and return its path."""
    rng = np.random.default_rng(7)
    for name in (*SHEET_SCHEMAS, *TABLES_WITH_ROW_IDS, "lexicon"):
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        if name in SHEET_SCHEMAS:
            table = _corrupt_sheet(table, rng)
        elif name in TABLES_WITH_ROW_IDS:
            table = _corrupt_table_with_row_ids(table, rng)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _inject_nulls(
    table: pa.Table, columns: list[str], rng: np.random.Generator
) -> pa.Table:
    for name in columns:
        with_nulls = pc.if_else(
            rng.random(len(table)) < NULL_FRACTION, None, table[name]
        )
        table = table.set_column(table.column_names.index(name), name, with_nulls)
    return table


def _corrupt_sheet(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Add nulls, duplicates and an all-null row, and assign about a third of goals to one match."""
    if "goal_id" in table.column_names:
        skewed_match_ids = pc.if_else(
            rng.random(len(table)) < 1 / 3, "mt1", table["match_id"]
        )
        table = table.set_column(1, "match_id", skewed_match_ids)
    table = _inject_nulls(table, table.column_names, rng)
    duplicate_indices = rng.integers(len(table), size=len(table) // 10).tolist()
    return table.take(pa.array([*range(len(table)), *duplicate_indices, None]))


def _corrupt_table_with_row_ids(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Overwrite about a third of the rows with one row's values, keeping IDs, then add nulls."""
    source_indices = np.where(rng.random(len(table)) < 1 / 3, 1, np.arange(len(table)))
    duplicated = table.take(source_indices).set_column(
        0, table.column_names[0], table.column(0)
    )
    return _inject_nulls(
        duplicated, [c for c in table.column_names[1:] if c != "kind"], rng
    )
