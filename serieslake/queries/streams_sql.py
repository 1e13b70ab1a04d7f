"""DuckDB SQL equivalents of the final output of each ``streams`` job."""

from serieslake.queries import shared_sql as shared

INCREMENTAL_REFRESH = f"SELECT * FROM {shared.gold(shared.LATEST_POINTS)}"

STREAM_BRONZE_LANDING = f"""
    SELECT DISTINCT series_code, {shared.utc_date("started_at")} AS run_date, response_id, source,
           CAST(json_array_length(body) AS BIGINT) AS point_count
    FROM {shared.ANSWERS}
    JOIN ingest_runs USING (run_id)
    WHERE outcome = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY series_code, run_date)
"""

STREAM_FILES_TO_SILVER = (
    f"SELECT {shared.SILVER_COLUMNS} FROM {shared.LATEST_FILE_POINTS}"
)

STREAM_LATEST_VALUE = f"""
    SELECT series_code, obs_date, value, run_date FROM {shared.latest(shared.LATEST_POINTS)}
"""

STREAM_REVISION_ALERTS = f"""
    SELECT series_code, obs_date,
           first(value ORDER BY run_date, snapshot_id, position) AS first_value,
           last(value ORDER BY run_date, snapshot_id, position) AS latest_value,
           count(DISTINCT value) AS distinct_values
    FROM {shared.VALID_POINTS}
    WHERE isfinite(value)
    GROUP BY ALL
    HAVING distinct_values > 1
"""

STREAM_SILENT_SERIES = """
    SELECT series_code, landed_at AS silent_from,
           lead(landed_at) OVER (PARTITION BY series_code ORDER BY landed_at) AS resumed_at,
           (epoch_us(coalesce(resumed_at, max(landed_at) OVER ())) - epoch_us(landed_at)) / 3.6e9
               AS silent_hours
    FROM (SELECT DISTINCT series_code, landed_at FROM snapshots)
    QUALIFY silent_hours > 84
"""

STREAM_FETCH_HEALTH = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
           count(*) AS answers, count(*) FILTER (outcome = 'ok') AS good_answers,
           count(*) FILTER (outcome = 'timeout') AS timeouts,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
           avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
    FROM {shared.ANSWERS}
    GROUP BY ALL
"""

STREAM_RUN_COMPLETION = f"""
    WITH requests AS (
        SELECT run_id, EXISTS (
                   FROM {shared.ANSWERS} AS answer
                   WHERE answer.run_id = request.run_id AND answer.series_code = request.series_code
                     AND outcome = 'ok'
                     AND fetched_at BETWEEN started_at AND started_at + INTERVAL 15 MINUTES
               ) AS on_time
        FROM {shared.REQUESTS} AS request
    )
    SELECT run_id, run_date, count(on_time) AS requested, count(*) FILTER (on_time) AS served,
           CASE WHEN served = requested THEN 'complete'
                WHEN served = 0 THEN 'failed'
                ELSE 'partial' END AS status
    FROM (SELECT DISTINCT run_id, {shared.utc_date("started_at")} AS run_date FROM ingest_runs)
    LEFT JOIN requests USING (run_id)
    GROUP BY run_id, run_date
"""
