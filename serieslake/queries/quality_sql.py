"""DuckDB SQL equivalents of the ``quality`` queries."""

from serieslake.queries import shared_sql as shared

_POINTS_SINCE_FIRST_RUN = f"""(
    FROM {shared.VALID_POINTS}
    JOIN (SELECT series_code, min(run_date) AS first_run FROM snapshots GROUP BY ALL)
        USING (series_code)
    WHERE obs_date >= first_run
)"""


def _build_versions_sql(points: str) -> str:
    return f"""
        SELECT series_code, obs_date, CAST(row_number() OVER runs AS INTEGER) AS version, value,
               run_date AS valid_from, lead(run_date) OVER runs AS valid_to
        FROM (
            FROM {shared.latest_per_key(points, "series_code, obs_date, run_date")}
            QUALIFY value IS DISTINCT FROM lag(value) OVER (
                PARTITION BY series_code, obs_date ORDER BY run_date
            )
        )
        WINDOW runs AS (PARTITION BY series_code, obs_date ORDER BY run_date)
    """


POINT_QUARANTINE = f"""
    SELECT snapshot_id, position, series_code, run_date, date_text, value_text,
           CASE WHEN is_null_point THEN 'null_point'
                WHEN coalesce(trim(date_text, ' '), '') = '' THEN 'missing_date'
                WHEN obs_date IS NULL THEN 'bad_date'
                WHEN coalesce(trim(value_text, ' '), '') = '' THEN 'missing_value'
                ELSE 'bad_value' END AS reason
    FROM {shared.cast_points(shared.POINTS)}
    WHERE obs_date IS NULL OR value IS NULL
"""

SNAPSHOT_VALIDATION = f"""
    WITH dated AS (
        SELECT snapshot_id, count(*) > count(DISTINCT obs_date) AS repeated_date,
               bool_or(obs_date < earlier) AS unordered, bool_or(obs_date > run_date) AS future_date
        FROM (
            SELECT *, lag(obs_date) OVER (PARTITION BY snapshot_id ORDER BY position) AS earlier
            FROM {shared.cast_points(shared.POINTS)}
            WHERE obs_date IS NOT NULL
        )
        GROUP BY ALL
    ),
    verdicts AS (
        SELECT DISTINCT snapshot_id, series_code, run_date, repeated_date, unordered, future_date,
               coalesce(trim(source, ' '), '') = '' AS no_source, points IS NULL AS no_points,
               points IS NOT NULL AND point_count IS DISTINCT FROM len(points) AS count_mismatch
        FROM snapshots
        LEFT JOIN dated USING (snapshot_id)
    )
    SELECT snapshot_id, rule, series_code, run_date
    FROM verdicts
    UNPIVOT (
        broken FOR rule IN (
            no_source, no_points, count_mismatch, repeated_date, unordered, future_date
        )
    )
    WHERE broken
"""

LAYER_RECONCILIATION = f"""
    SELECT series_code, any_value(snapshots) AS snapshot_count, count(position) AS raw_points,
           raw_points - count(day) AS rejected_points,
           count(day) - count(DISTINCT day) AS superseded_points,
           count(DISTINCT day) AS silver_rows,
           count(DISTINCT date_trunc('month', day)) AS gold_rows,
           count(DISTINCT day) AS gold_observations
    FROM (SELECT series_code, count(DISTINCT snapshot_id) AS snapshots FROM snapshots GROUP BY ALL)
    LEFT JOIN (
        SELECT *, CASE WHEN value IS NOT NULL THEN obs_date END AS day
        FROM {shared.cast_points(shared.POINTS)}
    ) USING (series_code)
    GROUP BY series_code
"""

EXACT_DISTINCT_OBSERVATIONS = f"""
    SELECT coalesce(month, 'all') AS run_month, count(*) AS valid_points,
           count(DISTINCT (series_code, obs_date)) AS distinct_observations,
           count(DISTINCT series_code) AS distinct_series
    FROM (SELECT *, strftime(run_date, '%Y-%m') AS month FROM {shared.VALID_POINTS})
    GROUP BY ROLLUP (month)
"""

CONTESTED_OBSERVATIONS = f"""
    SELECT series_code, obs_date, run_date, last(value ORDER BY snapshot_id, position) AS value,
           min(value) AS min_value, max(value) AS max_value
    FROM (
        FROM {shared.VALID_POINTS}
        QUALIFY run_date = max(run_date) OVER (PARTITION BY series_code, obs_date)
    )
    GROUP BY ALL
    HAVING min_value <> max_value
"""

REVISION_HISTORY = _build_versions_sql(shared.VALID_POINTS)

REVISION_SUMMARY = f"""
    SELECT series_code, count(*) AS obs_count, count(revision) AS revised_count,
           avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
           max(abs(revision)) AS max_abs_revision
    FROM (
        SELECT series_code,
               nullif(
                   last(value ORDER BY run_date, snapshot_id, position)
                   - first(value ORDER BY run_date, snapshot_id, position), 0
               ) AS revision
        FROM {shared.VALID_POINTS}
        WHERE isfinite(value)
        GROUP BY series_code, obs_date
    )
    GROUP BY ALL
"""

_POINTS_BEFORE_CUTOFF = (
    f"(FROM {shared.VALID_POINTS} WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00Z')"
)

SILVER_AS_OF = f"""
    SELECT series_code, known.source, obs_date, known.value, known.run_date,
           today.value AS current_value
    FROM {shared.latest_per_key(_POINTS_BEFORE_CUTOFF)} AS known
    JOIN {shared.LATEST_POINTS} AS today USING (series_code, obs_date)
"""

_POINTS_BY_VINTAGE = f"""(
    FROM (SELECT DISTINCT strftime(run_date, '%Y-%m') AS vintage FROM snapshots)
    JOIN {shared.VALID_POINTS} ON strftime(run_date, '%Y-%m') <= vintage
)"""

GOLD_VINTAGES = f"""
    SELECT vintage, series_code, strftime(obs_date, '%Y-%m') AS year_month,
           avg(value) AS avg_value, count(*) AS obs_count
    FROM {shared.latest_per_key(_POINTS_BY_VINTAGE, "vintage, series_code, obs_date")}
    GROUP BY ALL
"""

WITHDRAWN_OBSERVATIONS = f"""
    SELECT series_code, obs_date, value, run_date AS last_seen,
           count(DISTINCT skipped_on) AS skipping_days
    FROM {shared.LATEST_POINTS}
    JOIN (
        SELECT DISTINCT series_code, run_date AS skipped_on, min(obs_date) AS earliest,
               max(obs_date) AS latest
        FROM {shared.VALID_POINTS}
        GROUP BY snapshot_id, series_code, run_date
    ) USING (series_code)
    WHERE skipped_on > run_date AND earliest < obs_date AND obs_date < latest
    GROUP BY ALL
    HAVING skipping_days >= 3
"""

PUBLICATION_LAG = f"""
    SELECT series_code, count(*) AS obs_count, min(lag_days) AS min_lag_days,
           quantile_disc(lag_days, 0.5) AS median_lag_days, max(lag_days) AS max_lag_days
    FROM (
        SELECT series_code, CAST(min(run_date) - obs_date AS INTEGER) AS lag_days
        FROM {_POINTS_SINCE_FIRST_RUN}
        GROUP BY series_code, obs_date
    )
    GROUP BY ALL
"""

RELEASE_CALENDAR = f"""
    WITH dates AS (
        SELECT series_code, obs_date, min(run_date) AS first_seen,
               lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS earlier
        FROM {shared.VALID_POINTS}
        WHERE obs_date <= run_date
        GROUP BY series_code, obs_date
    ),
    rhythms AS (
        SELECT series_code, max(obs_date) AS latest,
               CAST(quantile_disc(obs_date - earlier, 0.5) AS INTEGER) AS gap,
               quantile_disc(first_seen - obs_date, 0.5) FILTER (first_seen > first_run) AS delay,
               2 * count_if(
                   day(obs_date) = day(earlier) OR (day(obs_date + 1) = 1 AND day(earlier + 1) = 1)
               ) > count(earlier) AS by_month,
               max(isodow(obs_date)) <= 5 AS on_working_days,
               (SELECT max(run_date) FROM snapshots) AS last_run
        FROM (SELECT series_code, min(run_date) AS first_run FROM snapshots GROUP BY ALL)
        LEFT JOIN dates USING (series_code)
        GROUP BY series_code
    )
    SELECT series_code, latest AS latest_date,
           CASE WHEN by_month AND gap >= 28 THEN if(day(latest + 1) = 1, last_day(later), later)
                WHEN on_working_days AND isodow(latest + gap) > 5
                    THEN CAST(date_trunc('week', latest + gap) AS DATE) + 7
                ELSE latest + gap END AS next_date,
           next_date + CAST(coalesce(delay, 0) AS INTEGER) AS due_on,
           CAST(if(due_on > last_run, 0, last_run - due_on) AS INTEGER) AS days_overdue,
           CASE WHEN latest IS NULL THEN 'no_data'
                WHEN days_overdue = 0 THEN 'on_time'
                WHEN last_run - latest > 180 THEN 'stopped'
                WHEN gap IS NULL THEN 'unknown'
                ELSE 'overdue' END AS status
    FROM (
        SELECT *, CAST(latest + to_months(CAST(round(gap / 30.4375) AS INTEGER)) AS DATE) AS later
        FROM rhythms
    )
"""

LOOKBACK_SIZING = f"""
    SELECT lookback_days,
           count(*) FILTER (version = 1 AND age <= lookback_days) AS releases_caught,
           count(*) FILTER (version = 1 AND age > lookback_days) AS releases_missed,
           count(*) FILTER (version > 1 AND age <= lookback_days) AS revisions_caught,
           count(*) FILTER (version > 1 AND age > lookback_days) AS revisions_missed
    FROM (SELECT unnest([7, 14, 30, 60, 90, 180]) AS lookback_days)
    LEFT JOIN (
        SELECT version, valid_from - obs_date AS age FROM ({_build_versions_sql(_POINTS_SINCE_FIRST_RUN)})
    ) ON true
    GROUP BY lookback_days
"""

SERIES_PROFILE = """
    SELECT series_code, count(*) AS obs_count, min(obs_date) AS first_date,
           max(obs_date) AS last_date, count(*) - count(finite) AS non_finite_count,
           min(finite) AS min_value, quantile_disc(finite, 0.5) AS median_value,
           max(finite) AS max_value, CAST(quantile_disc(gap, 0.5) AS INTEGER) AS usual_gap_days,
           CASE WHEN usual_gap_days BETWEEN 1 AND 4 THEN 'daily'
                WHEN usual_gap_days BETWEEN 5 AND 10 THEN 'weekly'
                WHEN usual_gap_days BETWEEN 28 AND 31 THEN 'monthly'
                WHEN usual_gap_days BETWEEN 89 AND 92 THEN 'quarterly'
                ELSE 'other' END AS frequency
    FROM (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS finite,
               obs_date - lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS gap
        FROM observations
    )
    GROUP BY series_code
"""

OBSERVATION_GAPS = """
    SELECT *, quantile_disc(gap_days, 0.5) OVER (PARTITION BY series_code) AS usual_gap_days,
           CAST(greatest(date_diff('month', before_date, after_date) - 1, 0) AS INTEGER)
               AS missing_months
    FROM (
        SELECT series_code,
               lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS before_date,
               obs_date AS after_date, CAST(after_date - before_date AS INTEGER) AS gap_days
        FROM observations
    )
    QUALIFY gap_days > 4 AND gap_days > 1.5 * usual_gap_days
"""

MONTH_COVERAGE = f"""
    WITH months AS (
        SELECT series_code, year_month, obs_count,
               quantile_disc(obs_count, 0.5) OVER (PARTITION BY series_code) AS usual_count,
               obs_count >= 0.75 * usual_count AS complete
        FROM {shared.GOLD}
    )
    SELECT *, complete AND (series_code, strptime(year_month, '%Y-%m') - INTERVAL 1 MONTH) IN (
               SELECT (series_code, strptime(year_month, '%Y-%m')) FROM months WHERE complete
           ) AS comparable
    FROM months
"""

VALUE_SPIKES = f"""
    SELECT series_code, obs_date, value, local_median,
           list_sort(list_transform(around, lambda other: abs(other - local_median)))[6]
               AS local_spread
    FROM (
        SELECT *, list(value) OVER nearby AS around, median(value) OVER nearby AS local_median
        FROM {shared.FINITE}
        WINDOW nearby AS (
            PARTITION BY series_code ORDER BY obs_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
        )
    )
    WHERE len(around) = 11 AND local_spread > 0 AND abs(value - local_median) > 10 * local_spread
"""

DUPLICATE_SERIES = """
    SELECT series_code, min(series_code) OVER twins AS canonical_code,
           count(*) OVER twins AS group_size, len(history) AS obs_count
    FROM (
        SELECT series_code, list((obs_date, value + 0.0) ORDER BY obs_date) AS history
        FROM observations
        GROUP BY ALL
    )
    WHERE len(history) >= 12
    WINDOW twins AS (PARTITION BY history)
    QUALIFY group_size > 1
"""

BRONZE_RETENTION = f"""
    WITH readings AS (
        SELECT *, value IS DISTINCT FROM lag(value) OVER (
                   PARTITION BY series_code, obs_date ORDER BY run_date, snapshot_id
               ) AS begins
        FROM {shared.latest_per_key(shared.VALID_POINTS, "snapshot_id, obs_date")}
    ),
    needed AS (
        SELECT snapshot_id
        FROM (
            SELECT *, count_if(begins) OVER (
                       PARTITION BY series_code, obs_date ORDER BY run_date, snapshot_id
                   ) AS stretch
            FROM readings
        )
        QUALIFY begins OR row_number() OVER (
            PARTITION BY series_code, obs_date, stretch ORDER BY landed_at, snapshot_id
        ) = 1
    )
    SELECT DISTINCT snapshot_id, series_code, run_date,
           if(snapshot_id IN (SELECT snapshot_id FROM readings), 'redundant', 'no_valid_points')
               AS reason
    FROM snapshots
    ANTI JOIN needed USING (snapshot_id)
"""

_MIRROR_POINTS = f"""(
    FROM {shared.filter_valid_points(shared.explode_points("mirror_snapshots"))}
    WHERE isfinite(value) AND source IS NOT NULL
)"""

SOURCE_STALENESS = f"""
    WITH readings AS {shared.latest_per_key(_MIRROR_POINTS, "source, series_code, obs_date, run_date")},
    retirements AS (
        SELECT source AS retirer, series_code, obs_date, last.value, min(run_date) AS retired
        FROM (
            SELECT source, series_code, obs_date, value, max(run_date) AS last_read
            FROM readings
            GROUP BY ALL
        ) AS last
        JOIN readings USING (source, series_code, obs_date)
        WHERE run_date > last_read
        GROUP BY ALL
    ),
    cases AS (
        SELECT source, count(DISTINCT run_date) AS stale, max(run_date) - min(retired) AS days
        FROM readings
        JOIN retirements USING (series_code, obs_date, value)
        WHERE retirer <> source AND retired < run_date
        GROUP BY source, series_code, obs_date, value
    )
    SELECT source, readings, CAST(coalesce(sum(stale), 0) AS BIGINT) AS stale_readings,
           count(days) AS stale_cases, avg(days) AS mean_days,
           CAST(max(days) AS INTEGER) AS max_days
    FROM (SELECT source, count(*) AS readings FROM readings GROUP BY ALL)
    LEFT JOIN cases USING (source)
    GROUP BY ALL
"""

_PROPOSALS = f"""(
    SELECT series_code, obs_date, value, local_median, CAST(exponent AS INTEGER) AS exponent,
           value / 10 ** exponent AS proposed_value, strftime(obs_date, '%Y-%m') AS year_month
    FROM (
        SELECT *, (len(around) + 1) // 2 AS middle, list_sort(around)[middle] AS local_median
        FROM (
            SELECT *, list(value) OVER (
                       PARTITION BY series_code ORDER BY obs_date
                       ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
                   ) AS around
            FROM {shared.FINITE}
            QUALIFY count(*) OVER (PARTITION BY series_code) >= 6
        )
    ), range(-308, 309) AS powers(exponent)
    WHERE exponent <> 0 AND local_median <> 0
      AND abs(proposed_value - local_median) <= abs(local_median) * 0.1
      AND abs(value - local_median)
          > 10 * list_sort(list_transform(around, lambda other: abs(other - local_median)))[middle]
)"""

_REPAIRED = f"""(
    SELECT series_code, obs_date, coalesce(proposed_value, observations.value) AS value
    FROM observations
    LEFT JOIN {_PROPOSALS} USING (series_code, obs_date)
)"""

SPIKE_REPAIR_MONTHS = f"""
    SELECT series_code, year_month, coalesce(proposals, 0) AS proposals,
           was.avg_value AS old_avg_value, now.avg_value AS new_avg_value,
           was.min_value AS old_min_value, now.min_value AS new_min_value,
           was.max_value AS old_max_value, now.max_value AS new_max_value,
           was.prev_avg_value AS old_prev_avg_value, now.prev_avg_value AS new_prev_avg_value,
           was.mom_pct AS old_mom_pct, now.mom_pct AS new_mom_pct
    FROM {shared.GOLD} AS was
    JOIN {shared.gold(_REPAIRED)} AS now USING (series_code, year_month)
    LEFT JOIN (
        SELECT series_code, year_month, count(*) AS proposals FROM {_PROPOSALS} GROUP BY ALL
    ) USING (series_code, year_month)
    QUALIFY proposals > 0 OR lag(proposals) OVER (PARTITION BY series_code ORDER BY year_month) > 0
"""

SPIKE_REPAIR = f"""
    SELECT proposed.*, old_avg_value, new_avg_value, old_mom_pct, new_mom_pct
    FROM {_PROPOSALS} AS proposed
    JOIN ({SPIKE_REPAIR_MONTHS}) USING (series_code, year_month)
"""
