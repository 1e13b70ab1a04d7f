"""DuckDB reference implementations of the deterministic parts of the ``modelling`` queries."""

from serieslake.queries import shared_sql as shared

SERIES_AUTOREGRESSION = f"""
    WITH months AS {shared.MONTHLY_CLOSES},
    fits AS (
        SELECT series_code, count(*) AS pair_count,
               regr_intercept(later.change, earlier.change) AS intercept,
               regr_slope(later.change, earlier.change) AS slope
        FROM months AS later
        JOIN months AS earlier USING (series_code)
        WHERE later.month = earlier.month + INTERVAL 1 MONTH AND earlier.change IS NOT NULL
        GROUP BY ALL
        HAVING pair_count >= 12 AND count(DISTINCT earlier.change) > 1
    )
    SELECT fits.*, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
           close + intercept + slope * change AS forecast
    FROM fits
    JOIN months USING (series_code)
    QUALIFY month = max(month) OVER (PARTITION BY series_code)
"""

BACKTEST_MONTHS = f"""
    WITH closes AS {shared.MONTHLY_CLOSES}
    SELECT series_code, strftime(this.month, '%Y-%m') AS year_month,
           earlier.close AS previous_close, this.close AS actual
    FROM closes AS this
    JOIN closes AS earlier USING (series_code)
    WHERE this.month = earlier.month + INTERVAL 1 MONTH AND year(this.month) = 2023
      AND series_code IN (
          SELECT series_code FROM closes WHERE year(month) < 2023 GROUP BY ALL HAVING count(*) >= 36
      )
"""

LABELLED_RELEASES = f"""(
    SELECT series_code, obs_date, first_seen,
           bool_or(value <> first_value AND run_date <= first_seen + 30) AS revised
    FROM (
        SELECT *, first(run_date) OVER seen AS first_seen, first(value) OVER seen AS first_value
        FROM {shared.VALID_POINTS}
        WHERE isfinite(value)
        WINDOW seen AS (PARTITION BY series_code, obs_date ORDER BY run_date, snapshot_id, position)
    ) AS points
    WHERE obs_date >= (SELECT min(run_date) FROM snapshots WHERE series_code = points.series_code)
    GROUP BY ALL
)"""

PROFILE_CHANGES = f"""
    SELECT series_code, list(change ORDER BY month) AS changes
    FROM {shared.MONTHLY_CLOSES}
    WHERE month BETWEEN '2021-10-01' AND '2023-09-01'
    GROUP BY ALL
    HAVING count(change) = 24 AND min(change) < max(change)
"""
