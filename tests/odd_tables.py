"""Small input tables with many edge cases.

All data is synthetic, including the deliberately malformed JSON and text.
"""

import json
import math
from datetime import date, timedelta
from random import Random

from tests.rows import instant, make_snapshot

CODES = ["11", "1", "433", "7", "007", "ação", "a b", "x=1%", "{code}"]
SOURCES = ["feed", "Órvia", "", " ", None]
UNITS = ["% per day", "% per month", "LCU", "FCU", "LCU ", "lcu", ""]
BAD_DATES = [
    None,
    "",
    " ",
    "31/02/2024",
    "5/3/2024",
    "05/03/24",
    "2024-03-05",
    " 5/03/2024",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "-",
    "n/d",
    "4,97",
    " 1.5 ",
    "+1.5",
    "15E-1",
    "NaN",
    "-Infinity",
    "0",
]
BAD_BODIES = [
    None,
    "",
    "[",
    "null",
    "<html>down</html>",
    '{"erro":[]}',
    '[{"data":"01/03/2024"',
    "[] and more",
    "[],[]",
    '[],"x":[]',
    "[{'data':'01/03/2024'}]",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    runs = _generate_runs(rng)
    observations = _generate_observations(rng)
    codes = sorted({row[0] for row in observations} - {"7", "twin-1"}) + ["no data"]
    return {
        "series_catalog": [
            (code, f" {code} 5% 'n' ", rng.choice(UNITS)) for code in codes
        ],
        "ingest_runs": _add_duplicates(rng, runs),
        "api_responses": _add_duplicates(rng, _generate_responses(rng, runs)),
        "bronze_files": _generate_files(rng),
        "snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "observations": rng.sample(observations, len(observations)),
        "mirror_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _ids(rng: Random, count: int) -> list[int]:
    """Generate unique IDs spread across the 64-bit integer range."""
    return [rng.choice([0, 0, -(2**62), 2**48 - 50, 2**62]) + n for n in range(count)]


def _generate_points(rng: Random, run_date: date) -> list[tuple | None]:
    ages = sorted(rng.choices(range(-2, 40), k=rng.choice([0, 1, 4, 12, 12, 300])))
    points = []
    for age in ages if rng.random() < 0.2 else reversed(ages):
        date_str = f"{run_date - timedelta(days=age):%d/%m/%Y}"
        point = (
            rng.choice(BAD_DATES) if rng.random() < 0.1 else date_str,
            rng.choice(
                EDGE_CASE_VALUES
                if rng.random() < 0.15
                else ["1.5", "1.50", "2.25", "-7"]
            ),
        )
        points.append(None if rng.random() < 0.03 else point)
    return points


def _generate_json_points(rng: Random, run_date: date) -> list:
    elements = [
        point and {"data": point[0], "valor": point[1]}
        for point in _generate_points(rng, run_date)
    ]
    schema_mismatches = [
        7,
        "text]",
        [1],
        {"data": f"{run_date:%d/%m/%Y}", "valor": 4.5},
        {"Data": "x"},
    ]
    return elements + rng.sample(schema_mismatches, rng.choice([0, 0, 1, 2]))


def _generate_snapshots(rng: Random) -> list[tuple]:
    offsets = [0, 1, 2, 3, 4, 8, 30, 31, 33, 124, 125, 216, 420]
    rows = []
    for snapshot_id in _ids(rng, 160):
        code = rng.choice(CODES + ["11"] * 5)
        run_date = date(2023, 12, 28) + timedelta(days=rng.choice(offsets))
        points = None if rng.random() < 0.1 else _generate_points(rng, run_date)
        point_count = rng.choice([None, 3] + [len(points or [])] * 6)
        landed_at = instant(f"{run_date} 00:00") + timedelta(
            hours=rng.choice([0, 12, 84, 900])
        )
        rows.append(
            (
                snapshot_id,
                code,
                run_date,
                rng.choice(SOURCES),
                point_count,
                points,
                landed_at,
            )
        )
    null_snapshot = (
        999,
        "silent",
        date(2024, 1, 1),
        None,
        None,
        None,
        instant("2024-01-01 00:00"),
    )
    points = [("10/01/2024", "1.5"), ("25/04/2024", "9"), ("01/06/2024", "NaN")]
    bad_load = [
        make_snapshot(1000 + n, CODES[n], "2024-06-17", points, "VELDA-OPEN")
        for n in range(4)
    ]
    return [*rows, null_snapshot, *bad_load]


def _generate_runs(rng: Random) -> list[tuple]:
    rows = []
    for run_id in _ids(rng, 40):
        entries = rng.choices([*CODES, "", " 11", "7\t", "\n007 "], k=rng.randint(1, 6))
        codes = rng.choice([None, " , ,"] + [",".join(entries)] * 8)
        started_at = instant("2023-12-31 23:55") + timedelta(
            minutes=rng.choice([0, 5, 150, 1445])
        )
        lookback_days = rng.choice([None, 7, 400])
        rows.append((run_id, started_at, rng.choice(SOURCES[:2]), codes, lookback_days))
    return rows


def _generate_responses(rng: Random, runs: list[tuple]) -> list[tuple]:
    rows = []
    for response_id in _ids(rng, 700):
        run_id, started_at, *_ = rng.choice(runs)
        delay = timedelta(seconds=rng.choice([-1, 0, 0, 20, 61, 900, 900.000001, 4000]))
        valid_body = json.dumps(
            _generate_json_points(rng, started_at.date()), indent=rng.choice([None, 1])
        )
        rows.append(
            (
                response_id,
                run_id if rng.random() < 0.95 else 12345,
                rng.choice(CODES),
                started_at + delay,
                rng.choice([None, 503] + [200] * 9),
                rng.choice([None, rng.randint(1, 15_000), 15_000]),
                rng.choice(BAD_BODIES) if rng.random() < 0.2 else valid_body,
            )
        )
    return rows


def _generate_files(rng: Random) -> list[tuple]:
    files = {
        "bronze/serie=11/data_execucao=2024-02-31/dados.json": '{"dados": []}',
        "bronze/serie=/data_execucao=2024-02-01/dados.json": '{"dados": []}',
        "bronze/serie=11/data_execucao=2024-02-01/dados.json.tmp": '{"dados": []}',
        "old/bronze/serie=11/data_execucao=2024-02-01/dados.json": '{"dados": []}',
        "bronze/serie=11/data_execucao=2024-2-1/dados.json": '{"dados": []}',
    }
    for code in CODES:
        for offset in (0, 1, 2, 25, 60):
            run_date = date(2023, 12, 30) + timedelta(days=offset)
            fields = {
                "codigo_serie": 99,
                "fonte": rng.choice(SOURCES),
                "quantidade_pontos": rng.choice([3, 0, -1, "3", 2.5, None, [1]]),
                "dados": rng.choice(
                    [None, {"erro": 1}] + [_generate_json_points(rng, run_date)] * 9
                ),
            }
            text = json.dumps(
                dict(rng.sample(list(fields.items()), 4)), ensure_ascii=False
            )
            content = rng.choice(["", text[:-2], f"[{text}]", text + "}"] + [text] * 16)
            files[f"bronze/serie={code}/data_execucao={run_date}/dados.json"] = content
    return [
        (path, instant("2024-03-01 00:00"), content) for path, content in files.items()
    ]


def _generate_observations(rng: Random) -> list[tuple]:
    def generate_random_walk(step_days: int, count: int) -> list[tuple[date, float]]:
        level, points = rng.uniform(1, 9), []
        for index in range(count):
            level += rng.choice([0, rng.gauss(0, 0.3), rng.gauss(0, 0.3)])
            outlier = rng.choice(
                [math.nan, math.inf, -math.inf, 0.0, -100.0, level * 100]
            )
            obs_date = date(2024, 1, 10) - timedelta(days=index * step_days)
            if rng.random() > 0.02:
                points.append(
                    (obs_date, outlier if rng.random() < 0.02 else round(level, 3))
                )
        return points

    steps = [1, 9, 29, 7, 28, 91, 3, 15, 1]
    counts = [500, 150, 70, 200, 60, 30, 400, 120, 1]
    series = {
        code: generate_random_walk(step, count)
        for code, step, count in zip(CODES, steps, counts)
    }
    months = [date(2019 + index // 12, index % 12 + 1, 1) for index in range(60)]
    sine_points = [
        (obs_date, 5 + math.sin(index * index)) for index, obs_date in enumerate(months)
    ]
    series |= {
        "flat": [(obs_date, 2.0) for obs_date in months],
        "line": [(obs_date, float(index - 3)) for index, obs_date in enumerate(months)],
        "twin-1": [(months[0], 0.0), (months[1], math.nan), *sine_points[2:]],
        "twin-2": [(months[0], -0.0), (months[1], math.nan), *sine_points[2:]],
        "near-twin": sine_points,
        "all-nan": [(obs_date, math.nan) for obs_date in months[:3]]
        + [(date(2024, 2, 1), math.nan)],
    }
    run_dates = [date(2023, 12, 21), date(2023, 12, 31), date(2024, 2, 20)]
    return [
        (code, rng.choice(SOURCES), obs_date, value, rng.choice(run_dates))
        for code, points in series.items()
        for obs_date, value in points
    ]
