"""Preprocessing and quality classification queries on the wines dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import metrics
from tablewright.ml.classifiers import fit_linear_svm, fit_rbf_svm
from tablewright.ml.neighbours.models import fit_neighbours
from tablewright.ml.neighbours.search import explode_neighbours, with_neighbours
from tablewright.ml.preprocessing import Preprocessor, fit_preprocessor, fit_scaler
from tablewright.ml.trees import fit_mllib, forest_classifier
from tablewright.operators.cleaning import drop_missing, nans_to_null, remove_outliers
from tablewright.operators.sampling import holdout_split, sample_exact
from tablewright.plans.studies.workbench import Experiment, compare_classifiers
from tablewright.runtime.frames import cached, local_frame, union_all
from tablewright.runtime.sizing import repartition_if_small
from tablewright.runtime.storage import create_temp_path
from tablewright.sources.parquet import read_table

MEASURES = (
    "acidity",
    "volatile_acidity",
    "sugar",
    "chlorides",
    "sulfur_dioxide",
    "density",
    "ph",
    "alcohol",
)
GOOD_QUALITY = 6
# The approximate search may return neighbours up to twice as far away as the true ones.
APPROXIMATE_SLACK = 1.0


def is_good() -> Column:
    """Return the binary label: 1 if quality >= `GOOD_QUALITY`, 0 if lower, null if unrated."""
    return (F.col("quality") >= GOOD_QUALITY).cast("int")


def outlier_removal(
    spark: SparkSession, data_dir: str, limit: float = 3.0
) -> DataFrame:
    """Drop wines with an outlier or missing measure; return labels and max z-score for the rest."""
    wines = read_table(spark, data_dir, "wines")
    inliers = remove_outliers(wines, MEASURES, limit, strict=True, score="max_z")
    return inliers.select("wine_id", "quality", "wine_class", "max_z")


def exact_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible, fixed-size random sample of wines."""
    wines = read_table(spark, data_dir, "wines")
    sample = sample_exact(wines, "wine_id", size, seed)
    return nans_to_null(sample.select("wine_id", "alcohol", "quality", "wine_class"))


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each measure using the mean and standard deviation of the rated wines."""
    wines = read_table(spark, data_dir, "wines")
    scaled_columns = dict.fromkeys(MEASURES, F.lit(None).cast("double"))
    for feature in fit_scaler(_filter_rated(wines), MEASURES).features:
        scaled_columns[feature.name] = feature.value()
    return wines.withColumns(scaled_columns).select("wine_id", *MEASURES)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each measure as a score for good quality."""
    wines = read_table(spark, data_dir, "wines").withColumn("label", is_good())
    scores = wines.unpivot("label", list(MEASURES), "measure", "score")
    auc_by_measure = metrics.roc_auc(scores, "label", "score", by=["measure"])
    measures = local_frame(spark, zip(MEASURES), "measure string")
    return measures.join(auc_by_measure, "measure", "left").fillna(
        0, ["positives", "negatives"]
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, slack: float = 0.0
) -> DataFrame:
    """Find the k nearest rated wines to each unrated wine, excluding rows with missing measures."""
    complete_cases = drop_missing(read_table(spark, data_dir, "wines"), MEASURES)
    scaled = fit_scaler(_filter_rated(complete_cases), MEASURES).transform(
        complete_cases
    )
    unrated = scaled.filter("quality IS NULL").select("wine_id", "features")
    rated = _filter_rated(scaled).withColumnRenamed("wine_id", "id")
    return explode_neighbours(with_neighbours(unrated, rated, k, slack), "wine_id")


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Run `nearest_neighbours` with an approximate search that scans far fewer cells."""
    return nearest_neighbours(spark, data_dir, k, APPROXIMATE_SLACK)


def knn_classification(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predict whether each unrated wine is good by k-NN majority vote; ties predict 0."""
    _, examples = _prepare_examples(read_table(spark, data_dir, "wines"), is_good())
    model = fit_neighbours(examples.dropna(subset="label"), k)
    return model.predict(examples.filter("label IS NULL"), "probability").selectExpr(
        "id AS wine_id", "probability", "int(probability > 0.5) AS predicted"
    )


def knn_quality_grades(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predict each unrated wine's quality grade as the mode among its k nearest rated wines."""
    _, examples = _prepare_examples(
        read_table(spark, data_dir, "wines"), F.col("quality")
    )
    model = fit_neighbours(examples.dropna(subset="label"), k)
    predictions = model.vote(examples.filter("label IS NULL"), "grade")
    return predictions.selectExpr("id AS wine_id", "int(grade) AS predicted_quality")


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the `is_good` label and return its coefficients and objective value."""
    preprocessor, examples = _prepare_examples(
        read_table(spark, data_dir, "wines"), is_good()
    )
    with cached(examples.dropna(subset="label")) as rated:
        row_count = rated.count()
        fit_result = fit_linear_svm(rated)
    rows = []
    if fit_result:
        model, objective = fit_result
        rows = [
            (*term, objective, row_count) for term in model.terms(preprocessor.names)
        ]
    schema = "term string, coefficient double, objective double, n_rows bigint"
    return local_frame(spark, rows, schema)


def rbf_svm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine's RBF-kernel SVM margin and calibrated probability of being good."""
    _, examples = _prepare_examples(read_table(spark, data_dir, "wines"), is_good())
    examples = repartition_if_small(examples)
    with cached(examples.dropna(subset="label")) as rated:
        model = fit_rbf_svm(rated)
    return model.predict(examples, "probability", margin="margin").selectExpr(
        "id AS wine_id",
        "label",
        "margin",
        "int(margin > 0) AS predicted",
        "probability",
    )


def random_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all wines for `is_good` with a 100-tree forest, holding out 20% of the rated wines."""
    wines = read_table(spark, data_dir, "wines")
    unrated = wines.filter("quality IS NULL").withColumn("is_test", F.lit(False))
    rated = holdout_split(_filter_rated(wines), "wine_id")
    preprocessor = fit_preprocessor(rated.filter("NOT is_test"), MEASURES)
    examples = preprocessor.transform(union_all([rated, unrated])).select(
        F.col("wine_id").alias("id"), is_good().alias("label"), "is_test", "features"
    )
    model = fit_mllib(
        forest_classifier(), examples.filter("label IS NOT NULL AND NOT is_test")
    )
    return model.predict(repartition_if_small(examples), "probability").selectExpr(
        "id AS wine_id",
        "label",
        "is_test",
        "probability",
        "int(probability > 0.5) AS predicted",
    )


def wine_classifier_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare k-NN, logistic and kernel SVM classifiers for `is_good` on one stratified split."""
    return compare_classifiers(
        read_table(spark, data_dir, "wines").withColumn("is_good", is_good()),
        Experiment("wine_id", "is_good", MEASURES),
        output or create_temp_path(spark, "wine-classifiers"),
        neighbours=10,
    )


def _filter_rated(wines: DataFrame) -> DataFrame:
    return wines.dropna(subset="quality")


def _prepare_examples(
    wines: DataFrame, label: Column
) -> tuple[Preprocessor, DataFrame]:
    """Fit imputation and scaling on rated wines; return the preprocessor and all examples."""
    preprocessor = fit_preprocessor(_filter_rated(wines), MEASURES)
    examples = preprocessor.transform(wines).select(
        F.col("wine_id").alias("id"), label.alias("label"), "features"
    )
    return preprocessor, examples
