"""Shared SQL fragments for the DuckDB reference queries in the `sql` modules.

Those queries cross-check the Spark plans and share no code with them. They favour the simplest
formulation, even when it causes join fan-out.
"""

WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def present(column: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"IF(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(text: str) -> str:
    """Return SQL that parses a decimal string to a finite double, or null if invalid."""
    trimmed = strip_whitespace(text)
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"IF(regexp_full_match({trimmed}, '{NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a date string to a timestamp, or null if invalid."""
    normalized = f"upper({strip_whitespace(text)})"
    return rf"""CASE
        WHEN regexp_full_match({normalized}, '\d\d-[A-Z]{{3}}-\d\d \d\d\.\d\d\.\d\d\.\d{{9}} [AP]M')
        THEN try_strptime({normalized}[1:25] || {normalized}[29:], '%d-%b-%y %I.%M.%S.%f %p')
        WHEN regexp_full_match({normalized}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
        THEN try_strptime({normalized}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for Pearson correlation over non-null pairs, null if undefined."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def with_row_number(query: str, order_by: str, limit: int | None = None) -> str:
    """Prepend a `place` row number column, ordered by `order_by`. DuckDB sorts nulls last."""
    numbered = f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS place, * FROM ({query})"
    return f"{numbered} QUALIFY place <= {limit}" if limit else numbered


def histogram(query: str, unit_bins: str = "false") -> str:
    """Return SQL for a histogram of the query's `v` column.

    Uses 30 equal-width bins, or bins of width 1 when the `unit_bins` aggregate expression is true.
    """
    return f"""
        WITH cells AS (SELECT v FROM ({query}) WHERE v IS NOT NULL),
        span AS (SELECT min(v) AS least_v, max(v) AS most_v, {unit_bins} AS unit FROM cells),
        axis AS (
            SELECT least_v - IF(NOT unit AND least_v = most_v, 0.5, 0) AS lo,
                   most_v + IF(unit, 1, IF(least_v = most_v, 0.5, 0)) AS hi,
                   IF(unit, most_v - least_v + 1, 30)::INT AS bins
            FROM span WHERE least_v IS NOT NULL),
        binned AS (SELECT least(floor(bins * (v - lo) / (hi - lo)), bins - 1) AS b FROM cells, axis)
        SELECT bin::INT AS bin, lo + bin * (hi - lo) / bins AS lower_edge,
               lo + (bin + 1) * (hi - lo) / bins AS upper_edge,
               (SELECT count(*) FROM binned WHERE b = bin) AS row_count
        FROM (SELECT *, unnest(range(bins)) AS bin FROM axis)"""
