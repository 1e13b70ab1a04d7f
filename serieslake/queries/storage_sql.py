"""DuckDB SQL equivalents of the ``storage`` queries."""

from serieslake.queries import shared_sql as shared

BRONZE_WRITE = f"""
    SELECT series_code, run_date, source, point_count, len(points) AS stored_points
    FROM {shared.LANDED_FILES}
    WHERE ok
"""

BRONZE_SCAN = f"""
    SELECT series_code, run_date, position, date_text AS date, value_text AS value
    FROM {shared.explode_points(shared.LANDED_FILES)}
"""

BRONZE_RERUN_REPLACE = f"""
    SELECT series_code, run_date, snapshot_id, source, point_count, len(points) AS stored_points
    FROM {shared.LATEST_SNAPSHOTS}
"""

BRONZE_COMPACTION = f"""
    SELECT snapshot_id, series_code, run_date, coalesce(wins, 0) AS winning_points,
           row_number() OVER (
               PARTITION BY series_code ORDER BY run_date DESC, snapshot_id DESC
           ) = 1 AS is_newest
    FROM (SELECT DISTINCT snapshot_id, series_code, run_date FROM snapshots)
    LEFT JOIN (
        SELECT snapshot_id, count(*) AS wins FROM {shared.LATEST_POINTS} GROUP BY ALL
    ) USING (snapshot_id)
    QUALIFY is_newest OR winning_points > 0
"""

BRONZE_TO_SILVER = f"SELECT {shared.SILVER_COLUMNS} FROM {shared.LATEST_POINTS}"

SILVER_WRITE = f"SELECT {shared.SILVER_COLUMNS} FROM {shared.LATEST_FILE_POINTS}"

SILVER_SCAN = f"SELECT {shared.SILVER_COLUMNS} FROM observations"

SILVER_TO_GOLD = f"SELECT * FROM {shared.GOLD}"

GOLD_WRITE = f"SELECT * FROM {shared.gold(shared.LATEST_POINTS)}"

GOLD_SCAN = f"SELECT * EXCLUDE (obs_count, prev_avg_value) FROM {shared.GOLD}"

SILVER_UPSERT = f"""
    WITH judged AS (
        SELECT series_code, obs_date, kept, loaded,
               CASE WHEN kept.value IS NULL THEN 'inserted'
                    WHEN loaded.value IS NULL OR kept.run_date > loaded.run_date THEN 'kept'
                    WHEN loaded.value = kept.value THEN 'confirmed'
                    ELSE 'updated' END AS action
        FROM observations AS kept
        FULL JOIN {shared.LATEST_POINTS} AS loaded USING (series_code, obs_date)
    )
    SELECT series_code, if(action = 'kept', kept.source, loaded.source) AS source, obs_date,
           if(action = 'kept', kept.value, loaded.value) AS value,
           if(action = 'kept', kept.run_date, loaded.run_date) AS run_date, action
    FROM judged
"""

GOLD_UPSERT = f"""
    WITH merged AS ({SILVER_UPSERT}),
    months AS (
        SELECT series_code, strftime(obs_date, '%Y-%m') AS year_month,
               bool_or(action IN ('inserted', 'updated')) AS touched
        FROM merged
        GROUP BY ALL
    )
    SELECT restated.*, original.avg_value AS old_avg_value,
           CASE WHEN original.avg_value IS NULL THEN 'new'
                WHEN touched THEN 'changed'
                ELSE 'follows' END AS reason
    FROM {shared.gold("merged")} AS restated
    JOIN months USING (series_code, year_month)
    LEFT JOIN {shared.GOLD} AS original USING (series_code, year_month)
    QUALIFY touched OR lag(touched) OVER (PARTITION BY series_code ORDER BY year_month)
"""

CATALOG_REGISTER = f"""
    SELECT layer, series_code, count(*) AS row_count, min(period) AS first_period,
           max(period) AS last_period
    FROM (
        SELECT 'bronze' AS layer, series_code, CAST(run_date AS VARCHAR) AS period
        FROM {shared.LATEST_SNAPSHOTS}
        UNION ALL
        SELECT 'silver', series_code, CAST(obs_date AS VARCHAR) FROM observations
        UNION ALL
        SELECT 'gold', series_code, year_month FROM {shared.GOLD}
    )
    GROUP BY ALL
"""

FILES_TO_DASHBOARD = f"SELECT * FROM {shared.card_figures(shared.LATEST_FILE_POINTS)}"

BRONZE_TO_CARDS = shared.cards(shared.LATEST_POINTS)

_BRONZE_AFTER_RUNS = f"""(
    FROM (
        SELECT 0 AS fetched, snapshot_id, series_code, run_date, points FROM snapshots
        UNION ALL
        SELECT 1, response_id, series_code, run_date, {shared.json_points("body")}
        FROM {shared.FETCHES}
        WHERE landed
    )
    QUALIFY row_number() OVER (
        PARTITION BY series_code, run_date ORDER BY fetched DESC, snapshot_id DESC
    ) = 1
)"""

DAILY_CYCLE = f"""
    SELECT * FROM {shared.gold(shared.latest_per_key(shared.filter_valid_points(shared.explode_points(_BRONZE_AFTER_RUNS))))}
"""

_IN_BAD_LOAD = """(
    source IS NOT DISTINCT FROM 'VELDA-OPEN' AND run_date BETWEEN '2024-06-17' AND '2024-06-30'
)"""

LOAD_ROLLBACK = f"""
    WITH remaining AS {shared.latest_per_key(f"(FROM {shared.VALID_POINTS} WHERE NOT {_IN_BAD_LOAD})")}
    SELECT series_code, obs_date, old_value, value, run_date,
           CASE WHEN value IS NULL THEN 'deleted'
                WHEN value = old_value THEN 'confirmed'
                ELSE 'restored' END AS action,
           avg_value, obs_count, mom_pct
    FROM (
        SELECT series_code, obs_date, value AS old_value, strftime(obs_date, '%Y-%m') AS year_month
        FROM {shared.LATEST_POINTS}
        WHERE {_IN_BAD_LOAD}
    )
    LEFT JOIN remaining USING (series_code, obs_date)
    LEFT JOIN {shared.gold("remaining")} USING (series_code, year_month)
"""

PUBLISHED_SERIES_SQL = f"""
    SELECT series_code AS codigo_serie, source AS fonte, obs_date AS data_referencia,
           value AS valor, CAST(run_date AS VARCHAR) AS data_execucao, year_month AS ano_mes,
           avg_value AS valor_medio, min_value AS valor_minimo, max_value AS valor_maximo,
           obs_count AS qtd_observacoes, prev_avg_value AS valor_medio_mes_anterior,
           mom_pct AS variacao_percentual_mom
    FROM observations
    JOIN {shared.GOLD} USING (series_code)
    WHERE series_code = '11' AND year_month = strftime(obs_date, '%Y-%m')
"""

DASHBOARD_FROM_LAKE = f"""
    SELECT 'card' AS panel, series_code, 'all' AS year_month, label, value_text, move_text
    FROM ({shared.cards("observations")})
    UNION ALL BY NAME
    SELECT 'history' AS panel, * EXCLUDE (prev_avg_value) FROM {shared.GOLD}
    UNION ALL BY NAME
    SELECT 'detail' AS panel, * EXCLUDE (prev_avg_value) FROM {shared.GOLD} WHERE series_code = '11'
    UNION ALL BY NAME
    SELECT 'trend' AS panel, series_code, year_month, avg_value, mom_pct,
           'Média mensal — ' || name AS label, 'Valor médio (' || unit || ')' AS value_text
    FROM {shared.GOLD}
    JOIN series_catalog USING (series_code)
    WHERE series_code = '11'
"""
