"""DuckDB reference implementations of the ``analysis`` queries that can be expressed in SQL."""

from serieslake.queries import shared_sql as shared

_MONTHLY_FACTORS = f"""(
    SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month,
           strftime(obs_date, '%Y-%m') AS year_month, product(1 + value / 100) AS factor
    FROM {shared.FINITE}
    WHERE value > -100
    GROUP BY ALL
)"""

_MONTHLY_MEANS = f"""(
    SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month,
           strftime(obs_date, '%Y-%m') AS year_month, avg(value) AS avg_value
    FROM {shared.FINITE}
    GROUP BY ALL
)"""

YEAR_OVER_YEAR = f"""
    SELECT series_code, year_month, avg_value, year_ago_value,
           {shared.percent_change("avg_value", "year_ago_value")} AS yoy_pct
    FROM {shared.GOLD}
    LEFT JOIN (
        SELECT series_code, strftime(obs_date + INTERVAL 1 YEAR, '%Y-%m') AS year_month,
               avg(value) AS year_ago_value
        FROM observations
        GROUP BY ALL
    ) USING (series_code, year_month)
"""

PERIOD_ROLLUP = """
    SELECT series_code, grain, period, avg(value) AS avg_value, min(value) AS min_value,
           max(value) AS max_value, count(*) AS obs_count,
           count(DISTINCT date_trunc('month', obs_date)) AS month_count
    FROM (
        SELECT *, unnest(['quarter', 'year', 'all']) AS grain,
               unnest([
                   strftime(obs_date, '%Y-Q') || quarter(obs_date), strftime(obs_date, '%Y'), 'all'
               ]) AS period
        FROM observations
    )
    GROUP BY ALL
"""

MONTHLY_OPEN_CLOSE = f"""
    SELECT series_code, strftime(month, '%Y-%m') AS year_month, open_date, open_value, close_date,
           close AS close_value, change AS close_change
    FROM {shared.MONTHLY_CLOSES}
    JOIN (
        SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month,
               min(obs_date) AS open_date, arg_min(value, obs_date) AS open_value,
               max(obs_date) AS close_date
        FROM {shared.FINITE}
        GROUP BY ALL
    ) USING (series_code, month)
"""

ROLLING_STATS = f"""
    SELECT series_code, obs_date, count(*) OVER recent AS window_count,
           avg(value) OVER recent AS avg_value, stddev_samp(value) OVER recent AS stddev_value,
           min(value) OVER recent AS min_value, max(value) OVER recent AS max_value
    FROM {shared.FINITE}
    WINDOW recent AS (
        PARTITION BY series_code ORDER BY obs_date
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW
    )
"""

DAILY_FILL = f"""
    SELECT series_code, obs_date + age AS calendar_date, max(obs_date) AS obs_date,
           arg_max(value, obs_date) AS value, min(age) AS age_days
    FROM (SELECT *, CAST(unnest(range(91)) AS INTEGER) AS age FROM {shared.FINITE})
    WHERE calendar_date <= (SELECT max(obs_date) FROM observations)
    GROUP BY ALL
"""

LEVEL_SPELLS = f"""
    SELECT series_code, min(obs_date) AS start_date, max(obs_date) AS end_date,
           count(*) AS obs_count, value, last(successor ORDER BY obs_date) AS next_value
    FROM (
        SELECT *, lead(value) OVER in_order AS successor,
               row_number() OVER in_order
                   - row_number() OVER (PARTITION BY series_code, value ORDER BY obs_date) AS spell
        FROM {shared.FINITE}
        WINDOW in_order AS (PARTITION BY series_code ORDER BY obs_date)
    )
    GROUP BY series_code, value, spell
    HAVING obs_count >= 2
"""

RETURN_VOLATILITY = f"""
    SELECT series_code, strftime(obs_date, '%Y-%m') AS year_month, count(*) AS return_count,
           avg(log_return) AS mean_return, stddev_samp(log_return) AS volatility
    FROM (
        SELECT *, ln(value / lag(value) OVER in_order) AS log_return
        FROM {shared.FINITE}
        WHERE value > 0
        WINDOW in_order AS (PARTITION BY series_code ORDER BY obs_date)
        QUALIFY obs_date - lag(obs_date) OVER in_order <= 7
    )
    GROUP BY ALL
    HAVING return_count >= 2
"""

MAX_DRAWDOWN = f"""
    WITH positive AS (
        FROM {shared.FINITE} QUALIFY min(value) OVER (PARTITION BY series_code) > 0
    ),
    troughs AS (
        SELECT DISTINCT ON (series_code) series_code, obs_date AS trough_date,
               max(value) OVER (PARTITION BY series_code ORDER BY obs_date) AS peak,
               value / peak AS ratio
        FROM positive
        ORDER BY ratio, obs_date
    )
    SELECT series_code, min(obs_date) FILTER (value = peak) AS peak_date, trough_date,
           min(obs_date) FILTER (value >= peak AND obs_date > trough_date) AS recovery_date,
           (ratio - 1) * 100 AS drawdown_pct
    FROM troughs
    JOIN positive USING (series_code)
    WHERE ratio < 1
    GROUP BY series_code, trough_date, ratio
"""

COMPOUNDED_RATES = f"""
    SELECT series_code, year_month, (factor - 1) * 100 AS month_pct,
           (product(factor) OVER this_year - 1) * 100 AS ytd_pct,
           CASE WHEN count(*) OVER twelve = 12
                THEN (product(factor) OVER twelve - 1) * 100 END AS twelve_month_pct
    FROM {_MONTHLY_FACTORS}
    JOIN series_catalog USING (series_code)
    WHERE unit IN ('% per day', '% per month')
    WINDOW this_year AS (PARTITION BY series_code, year(month) ORDER BY month),
           twelve AS (
               PARTITION BY series_code ORDER BY month
               RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW
           )
"""

REAL_INTEREST_RATES = f"""
    SELECT series_code, year_month, (factor - 1) * 100 AS nominal_pct,
           (inflation - 1) * 100 AS inflation_pct, (factor / inflation - 1) * 100 AS real_pct
    FROM {_MONTHLY_FACTORS}
    JOIN series_catalog USING (series_code)
    LEFT JOIN (
        SELECT month, factor AS inflation FROM {_MONTHLY_FACTORS} WHERE series_code = '433'
    ) USING (month)
    WHERE unit = '% per day'
"""

INFLATION_ADJUSTED = f"""
    SELECT series_code, year_month, avg_value, price_factor, avg_value * price_factor AS real_value
    FROM {_MONTHLY_MEANS}
    JOIN series_catalog USING (series_code)
    LEFT JOIN (
        SELECT month,
               product(factor) OVER () / product(factor) OVER (ORDER BY month) AS price_factor
        FROM {_MONTHLY_FACTORS}
        WHERE series_code = '433'
    ) USING (month)
    WHERE unit = 'LCU'
"""

CURRENCY_CONVERSION = f"""
    SELECT series_code, obs_date, unit, rate_date, rate,
           if(unit = 'LCU', value, value * rate) AS lcu_value,
           if(unit = 'FCU', value, value / rate) AS fcu_value
    FROM {shared.FINITE}
    JOIN series_catalog USING (series_code)
    LEFT JOIN (
        SELECT obs_date AS rate_date, value AS rate
        FROM {shared.FINITE}
        WHERE series_code = '1' AND value > 0
    ) ON rate_date BETWEEN obs_date - 7 AND obs_date
    WHERE unit IN ('LCU', 'FCU')
    QUALIFY row_number() OVER (PARTITION BY series_code, obs_date ORDER BY rate_date DESC) = 1
"""

HEADLINE_CORRELATION = f"""
    WITH changes AS (FROM {shared.MONTHLY_CLOSES} WHERE change IS NOT NULL)
    SELECT own.series_code, headline.series_code AS headline_code, lag_months,
           count(*) AS pair_count,
           CASE WHEN count(DISTINCT own.change) > 1 AND count(DISTINCT headline.change) > 1
                THEN corr(own.change, headline.change) END AS correlation
    FROM changes AS own
    JOIN (
        SELECT *, unnest([0, 1, 2, 3]) AS lag_months
        FROM changes
        WHERE series_code IN ('11', '1', '433')
    ) AS headline ON own.month = headline.month + to_months(lag_months)
    WHERE own.series_code <> headline.series_code
    GROUP BY ALL
    HAVING pair_count >= 12
"""

EXPONENTIAL_SMOOTHING = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT series_code, obs_date, value,
               row_number() OVER (PARTITION BY series_code ORDER BY obs_date) AS step
        FROM {shared.FINITE}
    ),
    smoothed AS (
        SELECT *, NULL::DOUBLE AS expected_value, value AS level, 0::DOUBLE AS slope
        FROM steps
        WHERE step = 1
        UNION ALL
        SELECT steps.*, level + slope AS expected, 0.3 * steps.value + 0.7 * expected AS moved,
               0.1 * (moved - level) + 0.9 * slope
        FROM smoothed
        JOIN steps ON steps.series_code = smoothed.series_code AND steps.step = smoothed.step + 1
    )
    SELECT * EXCLUDE (step) FROM smoothed
"""

SEASONAL_ADJUSTMENT = f"""
    WITH trends AS (
        SELECT centre.*, month(centre.month) AS season,
               CASE WHEN count(*) = 13 THEN sum(
                   other.avg_value
                   / if(abs(date_diff('month', centre.month, other.month)) = 6, 24, 12)
               ) END AS trend
        FROM {_MONTHLY_MEANS} AS centre
        JOIN {_MONTHLY_MEANS} AS other USING (series_code)
        WHERE abs(date_diff('month', centre.month, other.month)) <= 6
        GROUP BY ALL
    ),
    effects AS (
        SELECT series_code, season, effect - avg(effect) OVER (PARTITION BY series_code) AS seasonal
        FROM (SELECT series_code, season, avg(avg_value - trend) AS effect FROM trends GROUP BY ALL)
        QUALIFY count(effect) OVER (PARTITION BY series_code) = 12
    )
    SELECT series_code, year_month, avg_value, trend, seasonal,
           avg_value - seasonal AS adjusted_value
    FROM trends
    JOIN effects USING (series_code, season)
"""
