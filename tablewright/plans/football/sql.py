"""The football queries restated in DuckDB's SQL, as a cross-check."""

from tablewright.plans.football.schema import TABLE_RULES, SHEET_SCHEMAS
from tablewright.plans.sql_fragments import (
    histogram,
    parse_timestamp,
    pearson,
    with_row_number,
    present,
    union_all,
)

SCORED = "goals JOIN players ON pid = player_id"

TOP_TEAMS = with_row_number(
    f"SELECT team, count(goal_id) AS goals_scored FROM {SCORED} GROUP BY team",
    "goals_scored DESC, team",
    10,
)

SEASON_TALLIES = f"""
    SELECT season, team, count(goal_id) AS goals
    FROM {SCORED} JOIN football_matches USING (match_id) GROUP BY season, team"""

TOP_TEAMS_SEASON = with_row_number(SEASON_TALLIES, "goals DESC, season, team", 10)

TOTAL_GOALS = f"""
    SELECT count(*) AS total_goals, count(*) FILTER (goal_desc ILIKE '%penalty%') AS penalty_goals
    FROM {SCORED}"""

PLAYER_STATS = """
    SELECT player_id, full_name, count(pid) AS goals_scored,
           IF(count(pid) = 0, 0.0, avg(duration)) AS avg_goal_minute
    FROM (SELECT player_id, min(concat_ws(' ', first_name, last_name)) AS full_name
          FROM players WHERE player_id IS NOT NULL GROUP BY player_id)
    LEFT JOIN goals ON pid = player_id
    GROUP BY player_id, full_name"""

PENALTY_AVG_AGE = f"""
    WITH births AS (
        SELECT ({parse_timestamp("dob")})::DATE AS born FROM {SCORED} WHERE goal_desc ILIKE '%penalty%')
    SELECT unnest(['days', 'completed', 'calendar']) AS method, count(born) AS penalties,
           unnest([avg((DATE '2024-06-30' - born) / 365.25),
                   avg(year(age(DATE '2024-06-30', born))),
                   avg(2024 - year(born))]) AS avg_age
    FROM births"""

MAX_WEIGHT_BY_POSITION = with_row_number(
    f"SELECT position, max({present('weight')}) AS max_weight FROM players GROUP BY position",
    "max_weight DESC, position",
)

HOME_MATCH_AVG_GOALS = with_row_number(
    """SELECT home_team AS team, avg(home_team_score + away_team_score) AS avg_goals
       FROM football_matches WHERE home_team IN (SELECT team FROM players) GROUP BY home_team""",
    "avg_goals DESC, team",
    10,
)

HOME_RATES = """(SELECT home_team AS team, avg(home_team_score) AS home
                 FROM football_matches WHERE home_team IS NOT NULL GROUP BY 1)"""
AWAY_RATES = """(SELECT away_team AS team, avg(away_team_score) AS away
                 FROM football_matches WHERE away_team IS NOT NULL GROUP BY 1)"""

TEAM_AVG_GOALS_MEAN = with_row_number(
    f"""SELECT team, home AS home_avg, away AS away_avg, (home + away) / 2 AS avg_goals
        FROM {HOME_RATES} JOIN {AWAY_RATES} USING (team)""",
    "round(avg_goals, 9) DESC, team",
    10,
)

TEAM_AVG_GOALS_SUM = with_row_number(
    f"""SELECT team, coalesce(home, 0) AS home_avg, coalesce(away, 0) AS away_avg,
               home_avg + away_avg AS avg_goals
        FROM {HOME_RATES} FULL JOIN {AWAY_RATES} USING (team)""",
    "round(avg_goals, 9) DESC, team",
    10,
)

GOALS_PER_HALF = """
    SELECT match_id, count(*) FILTER (duration <= 45) AS first_half,
           count(*) FILTER (duration > 45) AS second_half,
           count(*) FILTER (duration IS NULL) AS untimed
    FROM goals WHERE match_id IS NOT NULL GROUP BY match_id"""

MATCHES_BY_ATTENDANCE = """
    SELECT row_number() OVER (ORDER BY attendance DESC, match_id, home_team, away_team) AS place,
           match_id, home_team, away_team, attendance
    FROM football_matches"""


def _truncate_text(column: str) -> str:
    return (
        f"IF(length({column}) >= 200, {column}[1:200] || '...', {column}) AS {column}"
    )


GOALS_PREVIEW = f"""
    SELECT * REPLACE (
        {", ".join(map(_truncate_text, ("goal_id", "match_id", "pid", "assist", "goal_desc")))})
    FROM ({with_row_number("FROM goals", "length(goal_desc) DESC, " + ", ".join(SHEET_SCHEMAS["goals"]), 50)})"""


def _row_struct(table: str) -> str:
    cells = (
        present(name) if kind == "double" else name
        for name, kind in SHEET_SCHEMAS[table].items()
    )
    return f"row({', '.join(cells)})"


PRIMARY_KEY_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, {rules.key[0]} AS key_1,
               {(*rules.key, "NULL")[1]}::VARCHAR AS key_2,
               IF({" IS NULL OR ".join(rules.key)} IS NULL, 'null_key', 'repeated') AS problem,
               count(*) AS row_count,
               count(DISTINCT {_row_struct(table)}) AS versions
        FROM {table} GROUP BY {", ".join(rules.key)} HAVING problem = 'null_key' OR count(*) > 1"""
    for table, rules in TABLE_RULES.items()
    if rules.key
)

FOREIGN_KEY_ORPHANS = union_all(
    f"""SELECT '{table}' AS table_name, '{link.column}' AS column_name,
               {link.column} AS orphan_value, count(*) AS row_count
        FROM {table} AS child
        WHERE {link.column} IS NOT NULL AND NOT EXISTS (
            FROM {link.parent} AS parent WHERE parent.{link.parent_column} = child.{link.column})
        GROUP BY {link.column}"""
    for table, rules in TABLE_RULES.items()
    for link in rules.foreign_keys
)

LENGTH_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {bound} AS max_allowed,
               count(*) FILTER (length({column}) > {bound}) AS too_long,
               max(length({column}))::INT AS longest
        FROM {table}"""
    for table, rules in TABLE_RULES.items()
    for column, bound in rules.max_lengths.items()
)

MANAGER_SURROGATE_KEYS = """
    SELECT row_number() OVER (ORDER BY last_name, first_name, nationality, dob, team)
           AS manager_id, *
    FROM managers"""

AUTO_JOIN_EXPORT = """
    SELECT m.attendance AS football_matches__attendance, m.match_id AS football_matches__match_id,
           m.season AS football_matches__season, s.capacity AS stadiums__capacity,
           s.city AS stadiums__city, t.country AS teams__country,
           g.duration AS goals__duration, g.goal_id AS goals__goal_id
    FROM football_matches AS m
    LEFT JOIN stadiums AS s ON m.stadium = s.name
    LEFT JOIN teams AS t ON m.home_team = t.team_name
    LEFT JOIN goals AS g ON g.match_id = m.match_id"""

GOAL_ENRICHMENT = f"""
    SELECT *, coalesce(goal_desc ILIKE '%penalty%', false)::INT AS is_penalty,
           coalesce(duration <= 45, false)::INT AS first_half_goal,
           floor((epoch_us(date_time) - epoch_us(dob)) / 86400e6) / 365.25 AS player_age,
           home_team_score::BIGINT + away_team_score AS total_match_goals,
           coalesce(team = home_team, false)::INT AS home_goal
    FROM goals
    LEFT JOIN (SELECT * REPLACE ({parse_timestamp("date_time")} AS date_time) FROM football_matches)
        USING (match_id)
    LEFT JOIN (SELECT * REPLACE ({parse_timestamp("dob")} AS dob, {present("height")} AS height,
                                 {present("weight")} AS weight) FROM players)
        ON pid = player_id"""

GOAL_TARGET_CORRELATIONS = f"""
    WITH enriched AS MATERIALIZED ({GOAL_ENRICHMENT}),
    pairs AS (
        UNPIVOT (SELECT total_match_goals AS y, attendance, is_penalty, home_goal,
                        first_half_goal, player_age FROM enriched WHERE y IS NOT NULL)
        ON COLUMNS(* EXCLUDE y) INTO NAME feature VALUE x),
    features AS (SELECT unnest(['attendance', 'is_penalty', 'home_goal', 'first_half_goal',
                                'player_age']) AS feature)
    SELECT feature, count(x) AS n, {pearson("x", "y")} AS r,
           (row_number() OVER (ORDER BY round(r, 9) DESC, feature))::INT AS place
    FROM features LEFT JOIN pairs USING (feature) GROUP BY feature"""

BUILDS = f"""
    SELECT position, {present("height")} AS x, {present("weight")} AS y
    FROM players WHERE x IS NOT NULL AND y IS NOT NULL"""


def _grid_index(axis: str) -> str:
    low = f"min({axis}) OVER ()"
    high = f"max({axis}) OVER ()"
    position = f"floor(100 * ({axis} - {low}) / ({high} - {low}))"
    return f"IF({low} = {high}, 0, least(99, {position}))::INT"


SCATTER_DENSITY = f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT position, {_grid_index("x")} AS x_cell, {_grid_index("y")} AS y_cell
          FROM ({BUILDS}) WHERE position IS NOT NULL)
    GROUP BY ALL"""

LINEAR_TREND = f"""
    SELECT point::INT AS point, lo + point * (hi - lo) / 99 AS height,
           intercept + slope * height AS weight, slope, intercept
    FROM (SELECT min(x) AS lo, max(x) AS hi, regr_slope(y, x) AS slope,
                 regr_intercept(y, x) AS intercept, unnest(range(100)) AS point FROM ({BUILDS}))
    WHERE lo < hi"""

DUMMY_ENCODING = union_all(
    f"""SELECT player_id, '{column}_' || level AS flag,
               ({column} IS NOT DISTINCT FROM level)::INT AS value
        FROM players, (SELECT DISTINCT {column} AS level FROM players
                       WHERE level IS NOT NULL ORDER BY level OFFSET 1)"""
    for column in ("foot", "position")
)

LABEL_ENCODING = union_all(
    f"""SELECT '{column}' AS column_name, coalesce({column}, 'nan') AS level,
               (row_number() OVER (ORDER BY level) - 1)::INT AS code, count(*) AS row_count
        FROM players WHERE (SELECT count(DISTINCT {column}) FROM players) <= 12 GROUP BY level"""
    for column, kind in SHEET_SCHEMAS["players"].items()
    if kind == "string"
)


def _impute_mode(column: str) -> str:
    return f"""coalesce({column}, (
        SELECT {column} FROM football_matches WHERE attendance IS NOT NULL AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"""


ATTENDANCE_KNN_SCORING = f"""
    WITH filled AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_id,
               {_impute_mode("season")} AS a, {_impute_mode("home_team")} AS b,
               {_impute_mode("away_team")} AS c, {_impute_mode("stadium")} AS d
        FROM football_matches),
    nearest AS (
        SELECT r.row_id, t.attendance AS crowd
        FROM filled AS r, filled AS t WHERE r.attendance IS NULL AND t.attendance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY
            IF(r.a = t.a, 0, 1) + IF(r.b = t.b, 0, 1) + IF(r.c = t.c, 0, 1) + IF(r.d = t.d, 0, 1),
            t.match_id, t.attendance) <= 5)
    SELECT match_id, season, home_team, away_team, stadium,
           (SELECT trunc(avg(crowd)) FROM nearest WHERE row_id = filled.row_id)::INT
           AS predicted_attendance
    FROM filled WHERE attendance IS NULL"""

CAPACITY_ERRORS = """
    SELECT * FROM (
        SELECT attendance,
               attendance::DOUBLE - (SELECT max(capacity) FROM stadiums WHERE name = stadium) AS v
        FROM football_matches)
    WHERE v IS NOT NULL"""

REGRESSION_METRICS = f"""
    SELECT count(*) AS n, avg(abs(v)) AS mae, avg(v * v) AS mse, sqrt(mse) AS rmse,
           1 - mse / nullif(var_pop(attendance), 0) AS r2,
           coalesce(100 * avg(abs(v / attendance)) FILTER (attendance <> 0), 0) AS mape
    FROM ({CAPACITY_ERRORS})"""

RESIDUAL_HISTOGRAM = histogram(CAPACITY_ERRORS)
