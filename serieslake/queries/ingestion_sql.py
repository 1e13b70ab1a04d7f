"""DuckDB reference implementations of the ``ingestion`` queries."""

from serieslake.queries import shared_sql as shared

_URL = """
    'https://series.example/' || series_code || '/dados?formato=json&dataInicial='
        || strftime(start_date, '%d/%m/%Y') || '&dataFinal=' || strftime(run_date, '%d/%m/%Y')
"""

REQUEST_PLAN = f"""
    SELECT run_id, series_code, position, run_date - lookback_days AS start_date, run_date,
           {_URL} AS url
    FROM {shared.REQUESTS}
"""

SHARED_FETCH_PLAN = f"""
    SELECT source, series_code, run_date, run_date - max(lookback_days) AS start_date,
           count(*) - 1 AS requests_saved, {_URL} AS url
    FROM {shared.REQUESTS}
    GROUP BY source, series_code, run_date
"""

SERIES_FETCH = f"""
    SELECT run_id, series_code, run_date, response_id, outcome, body FROM {shared.FETCHES}
"""

_DECODED = f"""(
    SELECT response_id, series_code, {shared.json_points("body")} AS points
    FROM {shared.ANSWERS}
    WHERE outcome = 'ok'
)"""

RESPONSE_DECODE = f"""
    SELECT response_id, position, series_code, date_text, value_text
    FROM {shared.explode_points(_DECODED)}
"""

BRONZE_ENVELOPE = f"""
    SELECT response_id AS snapshot_id, series_code, run_date, source,
           CAST(json_array_length(body) AS BIGINT) AS point_count,
           CAST(to_json({shared.json_points("body")}) AS VARCHAR) AS points_json
    FROM {shared.FETCHES}
    WHERE outcome = 'ok'
"""

INGEST_BRONZE = f"""
    SELECT run_id, series_code, run_date, source,
           'bronze/serie=' || series_code || '/data_execucao=' || run_date || '/dados.json' AS path,
           CAST(json_array_length(body) AS BIGINT) AS point_count
    FROM {shared.FETCHES}
    WHERE landed
"""

RUN_MANIFEST_LOG = f"""
    SELECT run_id, series_code, position, run_date,
           CASE WHEN position = stop THEN 'failed'
                WHEN NOT landed THEN 'not_reached'
                WHEN run_id = keeper THEN 'stored'
                ELSE 'replaced' END AS status,
           path, point_count, CASE WHEN status = 'replaced' THEN keeper END AS replaced_by
    FROM (
        SELECT *, arg_max(run_id, response_id) FILTER (landed)
                      OVER (PARTITION BY series_code, run_date) AS keeper
        FROM {shared.FETCHES}
    )
    LEFT JOIN ({INGEST_BRONZE}) USING (run_id, series_code, run_date)
"""

INGEST_MANIFEST = f"""
    SELECT series_code, run_date, source, path, len(points) AS point_count
    FROM {shared.LANDED_FILES}
    WHERE ok
"""

INGEST_RESUME = f"""
    SELECT series_code, run_date, max(lookback_days) AS lookback_days, count(*) AS run_count,
           CASE WHEN bool_or(position = stop) THEN 'failed' ELSE 'not_reached' END AS reason
    FROM {shared.FETCHES}
    GROUP BY ALL
    HAVING NOT bool_or(landed)
"""

BACKFILL_PLAN = """
    WITH covering AS (
        SELECT DISTINCT series_code, run_date FROM snapshots WHERE points IS NOT NULL
    ),
    uncovered AS (
        SELECT series_code, CAST(unnest(generate_series(
                   min(run_date), (SELECT max(run_date) FROM snapshots), INTERVAL 1 DAY
               )) AS DATE) AS day
        FROM covering
        GROUP BY series_code
        EXCEPT
        SELECT series_code, run_date - CAST(unnest(range(91)) AS INTEGER) FROM covering
    ),
    stretches AS (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY series_code ORDER BY day) AS INTEGER)
                   AS stretch
        FROM uncovered
    ),
    pieces AS (
        SELECT *, (day - min(day) OVER (PARTITION BY series_code, stretch)) // 91 AS piece
        FROM stretches
    )
    SELECT series_code, min(day) AS start_date, max(day) AS end_date,
           CAST(count(*) AS INTEGER) AS day_count
    FROM pieces
    GROUP BY series_code, stretch, piece
"""

BRONZE_FILE_SCAN = f"""
    SELECT series_code, run_date, CASE WHEN ok THEN 'ok' ELSE 'corrupt' END AS status, source,
           point_count, len(points) AS points_read
    FROM {shared.LANDED_FILES}
"""

FETCH_FAILURE_STREAKS = f"""
    SELECT series_code, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
           min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
           count(*) AS failures, last(next_at ORDER BY fetched_at, response_id) AS recovered_at
    FROM (
        SELECT *, count(*) FILTER (outcome = 'ok') OVER in_order AS good_so_far,
               lead(fetched_at) OVER in_order AS next_at
        FROM {shared.ANSWERS}
        WINDOW in_order AS (PARTITION BY series_code ORDER BY fetched_at, response_id)
    )
    WHERE outcome <> 'ok'
    GROUP BY series_code, good_so_far
    HAVING failures >= 3
"""

DAILY_DURATIONS = f"""
    SELECT {shared.utc_date("fetched_at")} AS fetch_date, count(*) AS answers,
           answers - count(http_status) AS timeouts, list(elapsed_ms) AS durations
    FROM {shared.ANSWERS}
    WHERE elapsed_ms IS NOT NULL
    GROUP BY fetch_date
"""

FIELD_DRIFT = f"""
    SELECT {shared.utc_date("fetched_at")} AS fetch_date,
           array_to_string(list_sort(json_keys(point)), ',') AS fields,
           count(DISTINCT response_id) AS answers, fields = 'data,valor' AS expected
    FROM (
        SELECT *, unnest(CAST(CAST(body AS JSON) AS JSON[])) AS point
        FROM {shared.ANSWERS}
        WHERE outcome = 'ok'
    )
    WHERE json_type(point) = 'OBJECT'
    GROUP BY fetch_date, fields
"""

MOST_FETCHED_SERIES = """
    SELECT series_code, count(*) AS deliveries
    FROM snapshots
    GROUP BY series_code
    HAVING deliveries * 100 >= (SELECT count(*) FROM snapshots)
"""
