"""DuckDB reference implementations of the ``dashboard`` queries."""

from serieslake.queries import shared_sql as shared

SQL_SERVING = f"""
    SELECT series_code, obs_date, value, year_month, min_value, avg_value, max_value
    FROM {shared.latest("observations")}
    JOIN {shared.GOLD} USING (series_code)
    WHERE year_month = strftime(obs_date, '%Y-%m')
"""

MONTHLY_HISTORY = f"""
    SELECT * EXCLUDE (prev_avg_value) FROM {shared.GOLD} ORDER BY series_code, year_month
"""

SERIES_FILTER = "SELECT * FROM observations WHERE series_code = '11'"

SERIES_HISTORY = (
    f"SELECT * FROM {shared.GOLD} WHERE series_code = '11' ORDER BY year_month"
)

SERIES_DETAIL = (
    f"SELECT * EXCLUDE (series_code, prev_avg_value) FROM ({SERIES_HISTORY})"
)

SERIES_TREND = f"""
    SELECT series_code, name, unit, year_month, avg_value, mom_pct
    FROM series_catalog
    JOIN {shared.GOLD} USING (series_code)
"""

LATEST_DATE = (
    "SELECT series_code, max(obs_date) AS latest_date FROM observations GROUP BY ALL"
)

LATEST_VALUE = (
    f"SELECT series_code, obs_date, value FROM {shared.latest('observations')}"
)

DEFINED_CHANGES = f"SELECT * FROM {shared.GOLD} WHERE NOT isnan(mom_pct)"

RANK_MOVES = f"SELECT * FROM {shared.ranked_moves('observations')}"

LARGEST_MOVE = f"SELECT * EXCLUDE (move_rank) FROM ({RANK_MOVES}) WHERE move_rank = 1"

LARGEST_MOVE_ARGMAX = LARGEST_MOVE

LARGEST_MOVE_FROM_SNAPSHOTS = f"""
    SELECT * EXCLUDE (move_rank) FROM {shared.ranked_moves(shared.LATEST_POINTS)} WHERE move_rank = 1
"""

KPI_CARDS = shared.cards("observations")

TOP_MOVERS = f"""
    SELECT year_month,
           CAST(row_number() OVER (
               PARTITION BY year_month ORDER BY abs(mom_pct) DESC, series_code
           ) AS INTEGER) AS place,
           series_code, name, mom_pct
    FROM {shared.GOLD}
    LEFT JOIN series_catalog USING (series_code)
    WHERE isfinite(mom_pct)
    QUALIFY place <= 10
"""

SERIES_FRESHNESS = f"""
    SELECT series_code, name IS NOT NULL AS listed, latest_date,
           CAST(max(latest_date) OVER () - latest_date AS INTEGER) AS days_behind,
           CASE WHEN latest_date IS NULL THEN 'no_data'
                WHEN days_behind > 90 THEN 'stale'
                ELSE 'fresh' END AS status
    FROM series_catalog
    FULL JOIN ({LATEST_DATE}) USING (series_code)
"""
