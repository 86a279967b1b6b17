"""The study queries restated in DuckDB's SQL, as a cross-check."""

from tablewright.plans.football.schema import GOAL_TABLES, SHEET_SCHEMAS
from tablewright.plans.sql_fragments import (
    histogram,
    parse_number,
    pearson,
    with_row_number,
    present,
    union_all,
)
from tablewright.plans.studies import cars, housing, passengers, wines

COLUMN_TYPES = {
    **SHEET_SCHEMAS,
    "cars": {
        "car_id": "bigint",
        "mpg": "double",
        "cylinders": "int",
        **dict.fromkeys(
            ("displacement", "horsepower", "weight", "acceleration"), "double"
        ),
        "model_year": "int",
        "origin": "string",
        "name": "string",
    },
    "passengers": {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "fare": "double",
        "embarked": "string",
        "alone": "boolean",
    },
    "wines": {
        "wine_id": "bigint",
        **dict.fromkeys(wines.MEASURES, "double"),
        "quality": "int",
        "wine_class": "int",
    },
}
MEASURED_TABLES = (*GOAL_TABLES, "cars", "passengers", "wines")
BYTES_PER_VALUE = {"int": 4, "bigint": 8, "double": 8, "boolean": 1}


def _aggregate_per_column(tables, kinds, figures) -> str:
    """`figures(table, column, kind)` over each chosen column, whose values are called `v`."""
    return union_all(
        f"""WITH cells AS (
                SELECT {present(column) if kind in ("int", "double") else column} AS v FROM {table})
            SELECT '{table}' AS table_name, '{column}' AS column_name,
                   {figures(table, column, kind)}
            FROM cells"""
        for table in tables
        for column, kind in COLUMN_TYPES[table].items()
        if kinds is None or kind in kinds
    )


def _inventory_aggregates(table: str, column: str, kind: str) -> str:
    size = (
        f"count(*) * {BYTES_PER_VALUE[kind]}" if kind != "string" else "sum(strlen(v))"
    )
    return f"""{list(COLUMN_TYPES[table]).index(column) + 1} AS ordinal, '{kind}' AS data_type,
        count(*) AS row_count, {len(COLUMN_TYPES[table])} AS column_count, count(v) AS filled,
        count(*) - count(v) AS missing, coalesce({size}, 0)::BIGINT AS data_bytes"""


def _role_aggregates(table: str, column: str, kind: str) -> str:
    role = "IF(count(*) FILTER (v NOT IN (0, 1)) = 0, 'binary', 'numeric')"
    if kind == "string":
        role = "IF(count(DISTINCT v) <= 12, 'encodable', 'other')"
    return f"count(DISTINCT v) AS distinct_values, {role} AS role"


GAPS = "count(*) - count(v) AS missing, missing / nullif(count(*), 0) AS missing_ratio"

TABLE_OVERVIEW = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(types)} AS column_count
        FROM {table}"""
    for table, types in COLUMN_TYPES.items()
)

COLUMN_INVENTORY = _aggregate_per_column(COLUMN_TYPES, None, _inventory_aggregates)

NUMERIC_PROFILE = _aggregate_per_column(
    MEASURED_TABLES,
    ("int", "double"),
    lambda *_: f"""count(v) AS n, {GAPS}, min(v) AS min_value, max(v) AS max_value,
        avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS std_dev,
        quantile_cont(v, 0.1) AS q10, quantile_cont(v, 0.25) AS q25, median(v) AS median,
        quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.9) AS q90""",
)

CATEGORICAL_PROFILE = _aggregate_per_column(
    (*GOAL_TABLES, "cars", "passengers"),
    ("string", "boolean"),
    lambda *_: f"""{GAPS}, count(DISTINCT v) AS distinct_values,
        (SELECT v::VARCHAR FROM cells WHERE v IS NOT NULL
         GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS mode_value,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(v) AS n FROM cells GROUP BY v))
        AS mode_count""",
)

FEATURE_ROLES = _aggregate_per_column((*GOAL_TABLES, "cars"), None, _role_aggregates)

HISTOGRAMS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, *
        FROM ({histogram(f"SELECT {present(column)} AS v FROM {table}", unit_bins)})"""
    for table, column, unit_bins in (
        ("goals", "duration", "count(DISTINCT v) < 20"),
        ("football_matches", "home_team_score", "count(DISTINCT v) < 20"),
        ("football_matches", "attendance", "count(DISTINCT v) < 20"),
        ("players", "weight", "false"),
    )
)

CLASS_BALANCE = """
    SELECT target, label, count(*) AS row_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS percent
    FROM (SELECT 'survived' AS target, survived AS label FROM passengers
          UNION ALL SELECT 'good_wine', (quality >= 6)::INT FROM wines)
    WHERE label IS NOT NULL GROUP BY target, label"""

CORRELATION_MATRIX = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(x + y) AS n, {pearson("x", "y")} AS r
        FROM (SELECT {present(a)} AS x, {present(b)} AS y FROM cars)"""
    for a in ("mpg", *cars.MEASURES)
    for b in ("mpg", *cars.MEASURES)
)

BOXPLOT_STATS = f"""
    WITH cells AS (SELECT IF(origin = 'usa', 'usa', 'other') AS segment,
                          {present("horsepower")} AS v FROM cars WHERE v IS NOT NULL),
    boxes AS (SELECT segment, count(*) AS n, quantile_cont(v, 0.25) AS q1, median(v) AS median,
                     quantile_cont(v, 0.75) AS q3 FROM cells GROUP BY segment)
    SELECT segment, n, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
           max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM cells JOIN boxes USING (segment))
    GROUP BY ALL"""

# With x standardised, each step closes 2% of the gap to the least-squares line.
BATCH_GRADIENT_DESCENT = f"""
    WITH used AS (
        SELECT coalesce((weight - avg(weight) OVER ()) / nullif(stddev_pop(weight) OVER (), 0), 0)
               AS x, mpg AS y
        FROM cars WHERE {present("weight")} + {present("mpg")} IS NOT NULL),
    moments AS (SELECT avg(x * y) AS xy, avg(y) AS y, avg(y * y) AS yy
                FROM used HAVING count(*) > 0)
    SELECT step::INT AS step, xy * (1 - pow(0.98, step)) AS w, y * (1 - pow(0.98, step)) AS b,
           yy - 2 * w * xy - 2 * b * y + w * w + b * b AS mse
    FROM (SELECT *, unnest(range(1, 1001)) AS step FROM moments)"""

CAR_CORRELATIONS = ", ".join(
    f"{pearson(present(a), present(b))} AS corr_{a}_{b}" for a, b in cars.STUDIED_PAIRS
)

CAR_STUDY = f"""
    WITH last_step AS (FROM ({BATCH_GRADIENT_DESCENT}) WHERE step = 1000)
    SELECT count(*) AS n_cars,
           count(power) FILTER (american) AS usa_cars,
           avg(power) FILTER (american) AS usa_horsepower,
           count(power) FILTER (NOT american) AS other_cars,
           avg(power) FILTER (NOT american) AS other_horsepower,
           {CAR_CORRELATIONS},
           (SELECT w FROM last_step) AS descent_w, (SELECT b FROM last_step) AS descent_b
    FROM (SELECT *, {present("horsepower")} AS power,
                 origin IS NOT DISTINCT FROM 'usa' AS american FROM cars)"""


def _standardise(value: str, training: str = "true") -> str:
    learnt = f"FILTER ({training}) OVER ()"
    deviation = f"coalesce(nullif(stddev_pop({value}) {learnt}, 0), 1)"
    return f"({value} - avg({value}) {learnt}) / {deviation}"


def _impute_median(column: str, training: str) -> str:
    return f"coalesce({present(column)}, median({present(column)}) FILTER ({training}) OVER ())"


def _scale_passenger_column(position: int, column: str) -> str:
    return f"""
        SELECT passenger_id, {position} AS source, '{column}' AS feature,
               {_standardise("v", "survived IS NOT NULL")} AS value
        FROM (SELECT *, {_impute_median(column, "survived IS NOT NULL")} AS v FROM passengers)
        WHERE v IS NOT NULL"""


def _one_hot_passenger_column(position: int, column: str) -> str:
    return f"""
        WITH levels AS (SELECT {column}::VARCHAR AS level, count(*) AS n FROM passengers
                        WHERE survived IS NOT NULL AND level IS NOT NULL GROUP BY level)
        SELECT passenger_id, {position}, '{column}_' || level, (level = coalesce(
            {column}::VARCHAR, (SELECT level FROM levels ORDER BY n DESC, level LIMIT 1)))::DOUBLE
        FROM passengers, levels"""


PASSENGER_FEATURES = union_all(
    (
        _scale_passenger_column
        if column in passengers.NUMERIC
        else _one_hot_passenger_column
    )(position, column)
    for position, column in enumerate((*passengers.NUMERIC, *passengers.CATEGORICAL))
)

FITTED_PREPROCESSING = f"""
    SELECT passenger_id, (dense_rank() OVER (ORDER BY source, feature) - 1)::INT AS slot,
           feature, value
    FROM ({PASSENGER_FEATURES})"""

ROC_POINTS = f"""
    WITH used AS (FROM passengers WHERE survived IN (0, 1) AND {present("fare")} IS NOT NULL),
    curve AS (
        SELECT row_number() OVER falling AS point, fare AS threshold,
               (sum(sum(survived)) OVER falling)::BIGINT AS tp,
               (sum(sum(1 - survived)) OVER falling)::BIGINT AS fp
        FROM used GROUP BY fare WINDOW falling AS (ORDER BY fare DESC)
        UNION ALL SELECT 0, NULL, 0, 0)
    SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM curve"""

HOUSING_FIELDS = ", ".join(
    f"{parse_number(f'parts[{position}]')} AS {field}"
    for position, field in enumerate(housing.FIELDS, 1)
)

HOUSING_LOCALE_READ = f"""
    SELECT line_no, {HOUSING_FIELDS}
    FROM (SELECT line_no, string_split(replace(line, ',', '.'), ';') AS parts FROM housing_lines)"""


def _housing_correlation(field: str) -> str:
    if field not in housing.CODED:
        return f"""SELECT '{field}' AS feature, NULL::DOUBLE AS level, {pearson(field, "medv")} AS r
                   FROM filled"""
    return f"""
        SELECT '{field}', level, {pearson(f"({field} = level)::DOUBLE", "medv")}
        FROM filled, (SELECT DISTINCT {field} AS level FROM filled ORDER BY level OFFSET 1)
        GROUP BY level"""


HOUSING_TARGET_CORRELATIONS = with_row_number(
    f"""WITH filled AS MATERIALIZED (
            SELECT {", ".join(f"{_impute_median(c, 'true')} AS {c}" for c in housing.FIELDS)}
            FROM ({HOUSING_LOCALE_READ}))
        {union_all(map(_housing_correlation, housing.FIELDS))}""",
    "round(r, 9) DESC, feature, level",
    100,
)


def _transform_wine_measures(source: str, expression) -> str:
    """The wines of `source`, with each measure replaced by `expression(measure)`."""
    measures = ", ".join(f"{expression(name)} AS {name}" for name in wines.MEASURES)
    return f"(SELECT wine_id, {measures}, quality, wine_class FROM {source})"


def _euclidean_distance(a: str, b: str) -> str:
    return f"sqrt({' + '.join(f'pow({a}.{name} - {b}.{name}, 2)' for name in wines.MEASURES)})"


RATED = "quality IS NOT NULL"
COMPLETE = f"wines WHERE {' + '.join(map(present, wines.MEASURES))} IS NOT NULL"
CLASSIFIED = _transform_wine_measures(
    f"{COMPLETE} AND wine_class IS NOT NULL", _standardise
)
CENTRE = ", ".join(f"avg({name}) AS {name}" for name in wines.MEASURES)

OUTLIER_REMOVAL = f"""
    SELECT wine_id, quality, wine_class,
           greatest({", ".join(f"abs({name})" for name in wines.MEASURES)}) AS max_z
    FROM {_transform_wine_measures(_transform_wine_measures("wines", present), _standardise)}
    WHERE {" + ".join(wines.MEASURES)} IS NOT NULL AND max_z < 3"""

STANDARD_SCALING = f"""
    SELECT * EXCLUDE (quality, wine_class)
    FROM {_transform_wine_measures(_transform_wine_measures("wines", present), lambda name: _standardise(name, RATED))}"""

ROC_AREA = union_all(
    f"""SELECT '{name}' AS measure, count(*) FILTER (good) AS positives,
               count(*) FILTER (NOT good) AS negatives,
               (sum(mid_rank) FILTER (good) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
        FROM (SELECT quality >= 6 AS good,
                     (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2
                     AS mid_rank
              FROM wines WHERE {RATED} AND {present(name)} IS NOT NULL)"""
    for name in wines.MEASURES
)


def _neighbours_query(scaled: str, k: int) -> str:
    return f"""
        WITH scaled AS MATERIALIZED {scaled}
        SELECT *, (row_number() OVER (
            PARTITION BY wine_id ORDER BY round(distance, 9), neighbour_id))::INT AS place
        FROM (SELECT q.wine_id, t.wine_id AS neighbour_id, t.quality AS grade,
                     {_euclidean_distance("q", "t")} AS distance
              FROM scaled AS q, scaled AS t WHERE q.quality IS NULL AND t.quality IS NOT NULL)
        QUALIFY place <= {k}"""


NEAREST_NEIGHBOURS = f"""
    SELECT wine_id, place, neighbour_id, distance
    FROM ({_neighbours_query(_transform_wine_measures(COMPLETE, lambda name: _standardise(name, RATED)), 5)})"""

TEN_NEIGHBOURS = _neighbours_query(
    _transform_wine_measures(
        _transform_wine_measures("wines", lambda name: _impute_median(name, RATED)),
        lambda name: f"coalesce({_standardise(name, RATED)}, 0)",
    ),
    10,
)

KNN_CLASSIFICATION = f"""
    SELECT wine_id, avg((grade >= 6)::INT) AS probability, (probability > 0.5)::INT AS predicted
    FROM wines LEFT JOIN ({TEN_NEIGHBOURS}) USING (wine_id)
    WHERE quality IS NULL GROUP BY wine_id"""

KNN_QUALITY_GRADES = f"""
    SELECT wine_id, grade AS predicted_quality
    FROM wines LEFT JOIN ({TEN_NEIGHBOURS}) USING (wine_id) WHERE quality IS NULL
    GROUP BY wine_id, grade
    QUALIFY row_number() OVER (PARTITION BY wine_id ORDER BY count(*) DESC, grade) = 1"""

SILHOUETTE_BY_CLASS = f"""
    WITH scaled AS MATERIALIZED {CLASSIFIED},
    means AS (
        SELECT p.wine_id, p.wine_class, p.wine_class = o.wine_class AS own,
               avg({_euclidean_distance("p", "o")}) FILTER (p.wine_id <> o.wine_id) AS distance
        FROM scaled AS p, scaled AS o GROUP BY p.wine_id, p.wine_class, o.wine_class),
    scores AS (
        SELECT wine_class, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b,
               IF(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
        FROM means GROUP BY wine_id, wine_class)
    SELECT wine_class, count(*) AS n_rows, avg(score) AS silhouette,
           (SELECT avg(score) FROM scores) AS overall
    FROM scores GROUP BY wine_class"""

CLUSTER_SEPARATION_INDICES = f"""
    WITH scaled AS MATERIALIZED {CLASSIFIED},
    centres AS (SELECT wine_class, {CENTRE} FROM scaled GROUP BY wine_class),
    classes AS (
        SELECT c.*, count(*) AS size, avg({_euclidean_distance("p", "c")}) AS spread,
               sum(pow({_euclidean_distance("p", "c")}, 2)) AS inner_squares,
               sum(pow({_euclidean_distance("c", "o")}, 2)) AS outer_squares
        FROM scaled AS p JOIN centres AS c ON p.wine_class = c.wine_class,
             (SELECT {CENTRE} FROM scaled) AS o
        GROUP BY ALL),
    worst AS (
        SELECT max((a.spread + b.spread) / {_euclidean_distance("a", "b")}) AS ratio
        FROM classes AS a JOIN classes AS b ON a.wine_class <> b.wine_class GROUP BY a.wine_class)
    SELECT coalesce(sum(size), 0)::BIGINT AS n_rows, count(*)::INT AS k,
           sum(outer_squares) * (n_rows - k) / nullif(sum(inner_squares) * (k - 1), 0)
           AS calinski_harabasz,
           (SELECT IF(isfinite(avg(ratio)), avg(ratio), NULL) FROM worst) AS davies_bouldin
    FROM classes"""

NEAREST_CENTRE_ASSIGNMENT = f"""
    WITH scaled AS MATERIALIZED {_transform_wine_measures(COMPLETE, _standardise)}
    SELECT p.wine_id, c.quality AS centre, {_euclidean_distance("p", "c")} AS distance
    FROM scaled AS p
    LEFT JOIN (SELECT quality, {CENTRE} FROM scaled WHERE {RATED} GROUP BY quality) AS c ON true
    QUALIFY row_number() OVER (PARTITION BY p.wine_id ORDER BY distance, centre) = 1"""
