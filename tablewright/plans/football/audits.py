"""Data quality queries that validate the raw sheets against the warehouse constraints."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import integrity
from tablewright.plans.football.schema import TABLE_RULES
from tablewright.plans.football.warehouse import number_managers
from tablewright.sources.parquet import read_table, read_tables


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that violate the primary key constraints."""
    table_names = [name for name, rules in TABLE_RULES.items() if rules.key]
    return integrity.key_violations(
        read_tables(spark, data_dir, *table_names), TABLE_RULES
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that reference a missing team, match or player."""
    parents = {fk.parent for rules in TABLE_RULES.values() for fk in rules.foreign_keys}
    table_names = [
        name
        for name, rules in TABLE_RULES.items()
        if rules.foreign_keys or name in parents
    ]
    return integrity.foreign_key_orphans(
        read_tables(spark, data_dir, *table_names), TABLE_RULES
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that exceed the maximum length in each constrained string column."""
    table_names = [name for name, rules in TABLE_RULES.items() if rules.max_lengths]
    return integrity.length_violations(
        read_tables(spark, data_dir, *table_names), TABLE_RULES
    )


def manager_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to managers, which have no natural key."""
    return number_managers(read_table(spark, data_dir, "managers"))
