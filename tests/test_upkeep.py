"""Warehouse compaction and rollback, using synthetic input batches."""

import math
import shutil
from pathlib import Path

import pytest
from tablewright.plans.football import upkeep
from tablewright.sources.csv_files import write_csv
from tablewright.sources.parquet import read_parquet
from tests.support import rows


def player(player_id, team):
    return (player_id, None, None, None, None, team, None, None, None, None, None)


INPUT_BATCHES = (
    {
        "teams": [("A", None, None)] * 2,
        "players": [player("p1", "A"), player("p2", "B"), player("p3", "C")],
        "managers": [("Al", "Ay", None, None, "A")],
        "football_matches": [("m1", None, None, "A", None, None, 1, 0, 0, 5)],
        "goals": [("g1", "m1", "p1", 10, None, None)],
    },
    {
        "teams": [("B", None, None), ("A", "x", None)],
        "managers": [("Al", "Ay", None, None, "A")],
    },
    {"teams": [("C", None, None)]},
)


def list_version_paths(warehouse_dir):
    return sorted(Path(warehouse_dir).glob("*/*/v*"))


def copy_retained_versions(versions_df, warehouse_dir):
    """Copy the warehouse, skipping versions that `versions_df` marks as not needed."""
    obsolete_paths = {row.path for row in versions_df.filter("NOT is_needed").collect()}
    assert obsolete_paths

    def ignore_obsolete(parent, names):
        return [name for name in names if f"{parent}/{name}" in obsolete_paths]

    return shutil.copytree(
        warehouse_dir, f"{warehouse_dir}-needed", ignore=ignore_obsolete
    )


@pytest.mark.parametrize(
    "sizes, settled",
    [([], 0), ([0], 1), ([5, 5], 0), ([100, 5], 2), ([100, 5, 5], 1), ([20, 9, 1], 0)],
)
def test_count_parts_to_keep(sizes, settled):
    assert upkeep.count_parts_to_keep(sizes) == settled


def test_part_count_and_write_amplification_grow_logarithmically():
    part_sizes = []
    rewritten_size = 0
    num_batches = 4096
    for count in range(1, num_batches + 1):
        part_sizes.append(1)
        num_kept = upkeep.count_parts_to_keep(part_sizes)
        if merged_size := sum(part_sizes[num_kept:]):
            part_sizes[num_kept:], rewritten_size = [
                merged_size
            ], rewritten_size + merged_size
        assert sum(part_sizes) == count and len(part_sizes) <= 1 + math.log(count, 3)
    assert rewritten_size <= 2 * num_batches * math.log2(num_batches)
