"""Read back and verify the outputs that jobs write in addition to their returned DataFrame."""

import pandas as pd
import pytest
from tablewright.plans.studies import cars
from tablewright.plans.studies.workbench import CleaningConfig, clean_csv
from tablewright.sources.csv_files import read_csv_with_schema
from tablewright.sources.parquet import read_parquet
from tests.support import data_dir, rows


def test_cleaning_report_counts_rows_removed_per_action(spark, tmp_path):
    file = tmp_path / "input.csv"
    file.write_text(
        "x,y,kind\n" + "1,5, a \n" * 20 + ",5,a\n1,5,\n1,,a\n1,,b\n1,500,a\n"
    )
    clean_csv(
        spark,
        str(file),
        CleaningConfig(["x"], ["kind"], True, ["y"]),
        f"{tmp_path}/out",
    )
    assert rows(read_parquet(spark, f"{tmp_path}/out/actions")) == [
        ("drop_incomplete", 2, 23),
        ("fill_median", 0, 25),
        ("fill_mode", 0, 25),
        ("remove_outliers", 1, 22),
        ("strip_text", 0, 25),
    ]
    assert rows(read_parquet(spark, f"{tmp_path}/out/cleaned")) == [(1, 5, "a")] * 22


def test_car_study_reports_match_pandas(spark, tmp_path):
    cars.car_study(spark, data_dir("sf0.001"), str(tmp_path))
    cars_pdf = pd.read_parquet(f"{data_dir('sf0.001')}/cars.parquet").drop(
        columns="car_id"
    )
    numeric_profile, categorical_profile, boxplot_stats = (
        read_parquet(spark, f"{tmp_path}/{name}").collect()
        for name in ("numeric_profile", "categorical_profile", "horsepower_boxes")
    )
    medians = cars_pdf.median(numeric_only=True).to_dict()
    assert {row.column_name: row.median for row in numeric_profile} == pytest.approx(
        medians
    )
    distinct_counts = cars_pdf[["origin", "name"]].nunique().to_dict()
    assert {
        row.column_name: row.distinct_values for row in categorical_profile
    } == distinct_counts
    upper_quartiles = (
        cars_pdf["horsepower"].groupby(cars_pdf["origin"] == "usa").quantile(0.75)
    )
    assert sorted(row.q3 for row in boxplot_stats) == pytest.approx(
        sorted(upper_quartiles)
    )
