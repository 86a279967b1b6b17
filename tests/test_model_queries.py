"""Sample-table tests for queries with no SQL equivalent, using brute force or held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.football.sql import GOAL_ENRICHMENT
from tablewright.plans.studies import (
    cars,
    passengers,
    profiles,
    wines,
    workbench,
)
from tablewright.sources.parquet import read_parquet, read_table
from tests import brute_force
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture
def run(spark, folder):
    """Return a helper that runs a query and indexes and sorts the result by its first column."""
    return lambda query, *args: index_by_first_column(
        query(spark, folder, *args).toArrow().to_pandas()
    )


@pytest.fixture
def source(folder):
    return lambda name: index_by_first_column(
        pd.read_parquet(f"{folder}/{name}.parquet")
    )


def index_by_first_column(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index(pdf.columns[0]).sort_index()


def standardise(pdf: pd.DataFrame, train=slice(None)) -> pd.DataFrame:
    return (pdf - pdf[train].mean()) / pdf[train].std(ddof=0).replace(0, 1)


def features(pdf: pd.DataFrame, train, numeric_cols, categorical_cols=()) -> np.ndarray:
    numeric_pdf = pdf[list(numeric_cols)]
    columns = [standardise(numeric_pdf.fillna(numeric_pdf[train].median()), train)]
    for name in categorical_cols:
        imputed = pdf[name].where(pdf[name].notna(), pdf[name][train].mode()[0])
        columns += [imputed == level for level in sorted(set(imputed[train]))]
    return np.column_stack(columns).astype(float)


def load_standardised_wines(source, *required_cols: str) -> pd.DataFrame:
    return standardise(
        source("wines").dropna(subset=[*wines.MEASURES, *required_cols])[
            [*wines.MEASURES]
        ]
    )


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def has_expected_test_size(is_test: pd.Series) -> bool:
    return is_test.sum() == -(-len(is_test) // 5)


def pooled_t_statistic(a: pd.Series, b: pd.Series) -> float:
    variance = (a.var(ddof=0) * a.count() + b.var(ddof=0) * b.count()) / (
        a.count() + b.count() - 2
    )
    return (a.mean() - b.mean()) / np.sqrt(variance / a.count() + variance / b.count())


def test_stratified_split_preserves_class_proportions(run, source):
    result = run(passengers.stratified_split)
    labels = source("passengers")["survived"].dropna()
    assert result["survived"].tolist() == labels.tolist() and has_expected_test_size(
        result["is_test"]
    )
    for _, group in result.groupby("survived"):
        assert set(group["class_test_rows"]) == {group["is_test"].sum()}
        assert abs(group["is_test"].sum() - len(group) * result["is_test"].mean()) < 1


def test_approximate_profiles_are_within_error_bounds(run, source):
    for name, row in run(profiles.approx_quantile_profile).iterrows():
        values = source(name)[row["column_name"]].dropna()
        min_rank = (values < row["estimate"]).sum() + 1
        max_rank = (values <= row["estimate"]).sum()
        target_rank = len(values) * row["percent"] / 100
        tolerance = 0.001 * len(values) + 1
        assert (
            row["n"] == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
    for name, row in run(profiles.approx_distinct_profile).iterrows():
        values = source(name).reset_index()[row["column_name"]]
        assert row["filled"] == values.count()
        assert row["distinct_estimate"] == pytest.approx(
            values.nunique(), rel=0.05, abs=1
        )


def test_horsepower_t_test(run, source):
    pdf = source("cars")
    samples = (
        pdf["horsepower"][(pdf["origin"] == "usa") == is_usa]
        for is_usa in (True, False)
    )
    assert run(cars.horsepower_t_test)["t_stat"].item() == pytest.approx(
        pooled_t_statistic(*samples)
    )


@pytest.mark.parametrize(
    ("query", "l1", "l2"),
    [
        (cars.least_squares_fit, 0, 0),
        (cars.lasso_fit, 1, 0),
        (cars.elastic_net_fit, 0.5, 0.5),
    ],
)
def test_car_coefficients(run, source, query, l1, l2):
    pdf = source("cars").dropna(subset=["mpg", *cars.MEASURES])
    x = standardise(pdf[list(cars.MEASURES)]).to_numpy()
    weights, intercept = brute_force.solve_elastic_net(x, pdf["mpg"].to_numpy(), l1, l2)
    result = run(query).loc[[*cars.MEASURES, "intercept"]]
    np.testing.assert_allclose(result["coefficient"], [*weights, intercept], rtol=1e-6)
    assert set(result["n_rows"]) == {len(pdf)}


def test_sgd_approaches_least_squares_fit(run, source):
    pdf = source("cars").dropna(subset=["mpg", "weight"])
    final = run(cars.stochastic_gradient_descent).loc[20]
    x = standardise(pdf[["weight"]])["weight"]
    assert final["mse"] == pytest.approx(
        np.mean((pdf["mpg"] - final["w"] * x - final["b"]) ** 2)
    )
    assert final["mse"] <= 1.3 * pdf["mpg"].var(ddof=0) * (1 - x.corr(pdf["mpg"]) ** 2)


def test_regression_workbench(spark, run, source, folder, tmp_path):
    result = run(cars.regression_workbench, str(tmp_path))
    pdf = source("cars").dropna(subset="mpg")
    is_test = result["is_test"]
    x = features(pdf, ~is_test, cars.MEASURES, ["origin"])
    y = pdf["mpg"][~is_test].to_numpy()
    assert has_expected_test_size(is_test) and result[~is_test].filter(
        like="pred_"
    ).isna().all(axis=None)
    expected_knn = y[brute_force.nearest_ids(x[is_test], x[~is_test], 5)].mean(axis=1)
    np.testing.assert_allclose(result["pred_knn"][is_test], expected_knn)
    for name, penalties in {
        "linear": (0, 0),
        "lasso": (1, 0),
        "elastic_net": (0.5, 0.5),
    }.items():
        weights, intercept = brute_force.solve_elastic_net(x[~is_test], y, *penalties)
        np.testing.assert_allclose(
            result[f"pred_{name}"][is_test], x[is_test] @ weights + intercept, 1e-6
        )

    rescored_df = workbench.score_table(
        read_table(spark, folder, "cars"), f"{tmp_path}/models/knn"
    )
    np.testing.assert_allclose(
        index_by_first_column(rescored_df.toPandas())["prediction"][
            is_test.index[is_test]
        ],
        expected_knn,
    )
    assert read_parquet(spark, f"{tmp_path}/metrics").count() == 4
    assert read_parquet(spark, f"{tmp_path}/residuals").count() == 4 * 30


def test_logistic_scoring(run, source):
    pdf = source("passengers")
    is_train = pdf["survived"].notna()
    x = features(pdf, is_train, passengers.NUMERIC, passengers.CATEGORICAL)
    expected = brute_force.solve_logistic(
        x[is_train], pdf["survived"][is_train].to_numpy()
    )(x)
    np.testing.assert_allclose(
        run(passengers.logistic_scoring)["probability"], expected, 1e-5
    )


@pytest.mark.parametrize(
    ("query", "name", "columns", "k", "least_area"),
    [
        (
            passengers.survival_classifier_comparison,
            "passengers",
            (passengers.NUMERIC, passengers.CATEGORICAL),
            5,
            0.72,
        ),
        (wines.wine_classifier_comparison, "wines", (wines.MEASURES,), 10, 0.8),
    ],
)
def test_classifier_comparisons(
    spark, run, source, tmp_path, query, name, columns, k, least_area
):
    result = run(query, str(tmp_path))
    is_test = result["is_test"]
    scored = result[result["is_test"]]
    x = features(source(name).loc[result.index], ~is_test, *columns)
    y = result["label"][~is_test].to_numpy()
    assert (
        has_expected_test_size(is_test)
        and abs(scored["label"].sum() - is_test.sum() * result["label"].mean()) < 1
    )
    expected_knn = y[brute_force.nearest_ids(x[is_test], x[~is_test], k)].mean(axis=1)
    np.testing.assert_allclose(scored["knn_probability"], expected_knn)
    expected_logistic = brute_force.solve_logistic(x[~is_test], y)(x[is_test])
    np.testing.assert_allclose(
        scored["logistic_probability"], expected_logistic, atol=1e-6
    )

    auc = roc_auc(scored["label"], scored["svm_probability"])
    svm_metrics = (
        read_parquet(spark, f"{tmp_path}/metrics").where("model = 'svm'").first()
    )
    assert least_area <= auc == pytest.approx(svm_metrics["auc"])


def test_wine_svm_classifiers(run, source):
    pdf = source("wines")
    is_rated = pdf["quality"].notna()
    x = features(pdf, is_rated, wines.MEASURES)
    y = 1 * (pdf["quality"][is_rated] >= 6).to_numpy()
    dual_objective, _ = brute_force.solve_svm_dual(x[is_rated] @ x[is_rated].T, y)
    assert (
        dual_objective
        <= run(wines.linear_svm_fit)["objective"].max()
        <= 1.01 * dual_objective
    )

    distances = brute_force.pairwise_distances(x[is_rated], x[is_rated])
    _, margins = brute_force.solve_svm_dual(np.exp(-(distances**2) / 8), y)
    result = run(wines.rbf_svm_scoring)[is_rated]
    assert (result["predicted"] == (margins > 0)).mean() >= 0.95
    assert result["probability"].mean() == pytest.approx(y.mean(), abs=0.001)


def test_wine_random_forest(run):
    result = run(wines.random_forest_scoring)
    test_set = result[result["is_test"]]
    assert has_expected_test_size(result["is_test"][result["label"].notna()])
    assert result["probability"].between(0, 1).all()
    assert 0.8 <= roc_auc(test_set["label"], test_set["probability"]) <= 0.97
