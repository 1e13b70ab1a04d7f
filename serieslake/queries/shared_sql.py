"""DuckDB subqueries and expressions shared across the SQL query modules."""

SILVER_COLUMNS = "series_code, source, obs_date, value, run_date"


def utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def cast_points(points: str) -> str:
    """Build a subquery that parses the strings in ``points`` into ``obs_date`` and ``value``."""
    return rf"""(
        SELECT *,
               CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d\d\d\d')
                    THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS obs_date,
               CASE WHEN regexp_full_match(trim(value_text), '[0-9.eE+-]+|[+-]?(Infinity|NaN)')
                    THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS value
        FROM {points}
    )"""


def filter_valid_points(points: str) -> str:
    """Build a subquery that casts ``points`` and keeps rows with a non-null date and value."""
    return (
        f"(FROM {cast_points(points)} WHERE obs_date IS NOT NULL AND value IS NOT NULL)"
    )


def explode_points(snapshots: str) -> str:
    """Build a subquery with one row per element of the ``points`` array in ``snapshots``."""
    return f"""(
        SELECT * EXCLUDE (point), point IS NULL AS is_null_point,
               point.date AS date_text, point.value AS value_text
        FROM (
            SELECT * EXCLUDE (points), unnest(points) AS point,
                   CAST(generate_subscripts(points, 1) - 1 AS INTEGER) AS position
            FROM {snapshots}
        )
    )"""


def latest_per_key(points: str, keys: str = "series_code, obs_date") -> str:
    """Build a subquery that deduplicates ``points``, keeping the latest row per key."""
    return f"""(
        FROM {points}
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY run_date DESC, snapshot_id DESC, position DESC
        ) = 1
    )"""


def percent_change(current: str, base: str) -> str:
    """Build a percent change expression, rounded to two decimals with -0.0 normalized to 0.0."""
    return f"round(({current} - {base}) / nullif({base}, 0) * 100, 2) + 0.0"


def gold(silver: str) -> str:
    """Build a subquery that aggregates ``silver`` into monthly metrics."""
    return f"""(
        SELECT *,
               lag(avg_value) OVER (PARTITION BY series_code ORDER BY year_month) AS prev_avg_value,
               {percent_change("avg_value", "prev_avg_value")} AS mom_pct
        FROM (
            SELECT series_code, strftime(obs_date, '%Y-%m') AS year_month, avg(value) AS avg_value,
                   min(value) AS min_value, max(value) AS max_value, count(*) AS obs_count
            FROM {silver}
            GROUP BY ALL
        )
    )"""


def ranked_moves(silver: str) -> str:
    """Build a subquery ranking each series' non-null, non-NaN monthly changes by magnitude."""
    return f"""(
        SELECT series_code, year_month, mom_pct,
               CAST(row_number() OVER (
                   PARTITION BY series_code ORDER BY abs(mom_pct) DESC, year_month
               ) AS INTEGER) AS move_rank
        FROM {gold(silver)}
        WHERE NOT isnan(mom_pct)
    )"""


def latest(silver: str) -> str:
    """Build a subquery for the latest observation of each series."""
    return f"(FROM {silver} QUALIFY obs_date = max(obs_date) OVER (PARTITION BY series_code))"


def card_figures(silver: str) -> str:
    """Build a subquery for the latest value and largest monthly change of each catalog series."""
    return f"""(
        SELECT series_code, name, unit, obs_date, value, year_month AS move_month, mom_pct
        FROM series_catalog
        LEFT JOIN {latest(silver)} USING (series_code)
        LEFT JOIN (FROM {ranked_moves(silver)} WHERE move_rank = 1) USING (series_code)
    )"""


def cards(silver: str) -> str:
    """Build a query for the dashboard card metrics and their display text."""
    return f"""
        SELECT * EXCLUDE (name, unit),
               coalesce(name || ' (' || obs_date || ')', name) AS label,
               coalesce(
                   CASE WHEN value < 0 THEN '-' ELSE '' END
                   || CASE WHEN isnan(value) THEN 'NaN' WHEN isinf(value) THEN 'Infinity'
                           ELSE abs(value)::VARCHAR::DECIMAL(38, 4)::VARCHAR END
                   || ' ' || unit,
                   'sem dado'
               ) AS value_text,
               'Maior variação: ' || replace(printf('%+.2f', mom_pct), 'inf', 'Infinity')
                   || '% em ' || move_month AS move_text
        FROM {card_figures(silver)}
    """


def json_points(json_expr: str) -> str:
    """Build an expression that parses a JSON array into structs of date and value strings."""
    return f"""list_transform(
        CAST(CAST({json_expr} AS JSON) AS JSON[]),
        lambda point: CASE WHEN json_type(point) = 'OBJECT'
                           THEN {{'date': point ->> '$.data', 'value': point ->> '$.valor'}} END
    )"""


POINTS = explode_points("(SELECT DISTINCT * FROM snapshots)")
VALID_POINTS = filter_valid_points(POINTS)
LATEST_POINTS = latest_per_key(VALID_POINTS)
GOLD = gold("observations")
FINITE = "(FROM observations WHERE isfinite(value))"

LATEST_SNAPSHOTS = """(
    FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY series_code, run_date ORDER BY snapshot_id DESC) = 1
)"""

MONTHLY_CLOSES = f"""(
    WITH closes AS (
        SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month,
               arg_max(value, obs_date) AS close
        FROM {FINITE}
        GROUP BY ALL
    )
    SELECT this.*, this.close - earlier.close AS change
    FROM closes AS this
    LEFT JOIN closes AS earlier
        ON earlier.series_code = this.series_code AND earlier.month + INTERVAL 1 MONTH = this.month
)"""

REQUESTS = rf"""(
    SELECT * EXCLUDE (mention), {utc_date("started_at")} AS run_date,
           CAST(row_number() OVER (PARTITION BY run_id ORDER BY mention) AS INTEGER) AS position
    FROM (
        SELECT run_id, started_at, source, coalesce(lookback_days, 90) AS lookback_days,
               regexp_replace(entry, '^\s+|\s+$', '', 'g') AS series_code, min(place) AS mention
        FROM ingest_runs,
             unnest(string_split(coalesce(series_codes, '11'), ','))
                 WITH ORDINALITY AS entries(entry, place)
        GROUP BY ALL
    )
    WHERE series_code <> ''
)"""

ANSWERS = """(
    SELECT DISTINCT *,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN 'ok'
                ELSE 'bad_body' END AS outcome
    FROM api_responses
)"""

FETCHES = f"""(
    SELECT *, min(position) FILTER (outcome <> 'ok') OVER (PARTITION BY run_id) AS stop,
           coalesce(position < stop, true) AS landed
    FROM (
        SELECT requests.*, response_id, coalesce(answers.outcome, 'no_answer') AS outcome,
               CASE WHEN answers.outcome = 'ok' THEN body END AS body
        FROM {REQUESTS} AS requests
        LEFT JOIN (
            FROM {ANSWERS}
            QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, series_code)
        ) AS answers USING (run_id, series_code)
    )
)"""

LANDED_FILES = rf"""(
    SELECT path, address.code AS series_code, CAST(address.day AS DATE) AS run_date,
           0 AS snapshot_id, file IS NOT NULL AS ok, file ->> '$.fonte' AS source,
           CASE WHEN json_type(file, '$.quantidade_pontos') IN ('BIGINT', 'UBIGINT')
                THEN CAST(file ->> '$.quantidade_pontos' AS BIGINT) END AS point_count,
           {json_points("json_extract(file, '$.dados')")} AS points
    FROM (
        SELECT path,
               regexp_extract(
                   path, '^bronze/serie=([^/]+)/data_execucao=(\d\d\d\d-\d\d-\d\d)/dados\.json$',
                   ['code', 'day']
               ) AS address,
               CASE WHEN json_type(TRY_CAST(content AS JSON), '$.dados') = 'ARRAY'
                    THEN content END AS file
        FROM bronze_files
    )
    WHERE TRY_CAST(address.day AS DATE) IS NOT NULL
)"""

LATEST_FILE_POINTS = latest_per_key(filter_valid_points(explode_points(LANDED_FILES)))
