"""A small synthetic bronze dataset and its hand-computed expected gold output."""

from tests.rows import make_snapshot

SNAPSHOTS = [
    make_snapshot(
        1,
        "11",
        "2024-03-01",
        [
            ("30/01/2024", "10"),
            ("31/01/2024", "12"),
            ("01/02/2024", "11"),
            ("02/02/2024", "13"),
        ],
    ),
    # A newer but invalid duplicate, an unchanged duplicate, a revision and an invalid date.
    make_snapshot(
        2,
        "11",
        "2024-03-02",
        [
            ("31/01/2024", ""),
            ("01/02/2024", "11.0"),
            ("02/02/2024", "16.5"),
            ("31/02/2024", "9.0"),
            ("01/03/2024", "10.3125"),
        ],
    ),
    # Percent change from a zero baseline, then from a negative baseline across a missing month.
    make_snapshot(
        3,
        "433",
        "2024-03-02",
        [("01/01/2024", "0.5"), ("01/02/2024", "0"), ("01/03/2024", "-0.25")],
    ),
    make_snapshot(4, "433", "2024-06-01", [("01/05/2024", "0.25")]),
    make_snapshot(
        5, "1", "2024-03-02", [("29/02/2024", "4,97"), ("01/03/2024", "4.95")]
    ),
    make_snapshot(6, "1", "2024-03-03", []),
    make_snapshot(
        7, "999", "2024-03-02", [("01/03/2024", "1.0"), ("01/03/2024", "2.0")]
    ),
]

CATALOG = [
    ("11", "Policy rate", "% per day"),
    ("1", "Exchange rate", "LCU per FCU"),
    ("433", " Prices, 100% ", ""),
    ("7", "Not fetched yet", "LCU"),
]

GOLD = [
    ("1", "2024-03", 4.95, 4.95, 4.95, 1, None, None),
    ("11", "2024-01", 11.0, 10.0, 12.0, 2, None, None),
    ("11", "2024-02", 13.75, 11.0, 16.5, 2, 11.0, 25.0),
    ("11", "2024-03", 10.3125, 10.3125, 10.3125, 1, 13.75, -25.0),
    ("433", "2024-01", 0.5, 0.5, 0.5, 1, None, None),
    ("433", "2024-02", 0.0, 0.0, 0.0, 1, 0.5, -100.0),
    ("433", "2024-03", -0.25, -0.25, -0.25, 1, 0.0, None),
    ("433", "2024-05", 0.25, 0.25, 0.25, 1, -0.25, -200.0),
    ("999", "2024-03", 2.0, 2.0, 2.0, 1, None, None),
]
