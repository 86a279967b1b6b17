"""Queries on player height, weight and categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import correlation, distributions, encoding
from tablewright.runtime.storage import create_temp_path
from tablewright.sources.parquet import read_table, write_parquet

DUMMY_COLUMNS = ("foot", "position")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin player height and weight into a 100 x 100 grid and count players by position."""
    players = read_table(spark, data_dir, "players")
    return distributions.scatter_density(players, "height", "weight", hue="position")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of player weight on height and return 100 points for plotting."""
    return correlation.linear_trend(
        read_table(spark, data_dir, "players"), "height", "weight"
    )


def dummy_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write players with foot and position one-hot encoded, dropping the first level of each.

    The dummy columns depend on the data, so they are returned in long format: `player_id`, `flag`,
    `value`.
    """
    players = read_table(spark, data_dir, "players")
    encoded_df = encoding.get_dummies(players, DUMMY_COLUMNS, drop_first=True)
    written_df = write_parquet(
        encoding.deduplicate_column_names(encoded_df),
        output or create_temp_path(spark, "player-flags"),
    )
    dummy_indices = range(
        len(players.columns) - len(DUMMY_COLUMNS), len(encoded_df.columns)
    )
    entries = F.array(
        *(
            F.struct(F.lit(encoded_df.columns[i]), written_df[i].alias("value"))
            for i in dummy_indices
        )
    )
    return written_df.select(
        "player_id", F.inline(entries.cast("array<struct<flag:string,value:int>>"))
    )


def label_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write players with low-cardinality string columns label-encoded and return the codebook."""
    players = read_table(spark, data_dir, "players")
    codes = encoding.fit_label_codes(players)
    written_df = write_parquet(
        encoding.apply_label_codes(players, codes),
        output or create_temp_path(spark, "player-codes"),
    )
    return encoding.build_codebook(written_df, codes)
