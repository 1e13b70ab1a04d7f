"""Tests that packing point arrays is lossless and the daily cycle shuffles only packed arrays."""

import pytest
from pyspark.sql import DataFrame

from serieslake.operators import packing
from serieslake.plans import ingest, rebuild
from tests.rows import make_df, make_snapshot, collect_sorted_tuples

# The malformed strings are synthetic test data.
POINT_LISTS = [
    None,
    [],
    [None],
    [(None, None)],
    [("01/03/2024", "4.970"), None, (None, "1E0"), ("02/03/2024", None), (None, None)],
    [("", " "), ("null", "NaN"), ('"],\\', "\0\n\t"), ("ñ😀", "\\u0041")],
]
SNAPSHOTS = [
    make_snapshot(n, str(n), "2024-03-02", points)
    for n, points in enumerate(POINT_LISTS)
]


@pytest.mark.parametrize("unpack", [packing.unpack_points, packing.unpack_points_once])
def test_pack_unpack_round_trip_is_lossless(spark, unpack):
    snapshots = make_df(spark, "snapshots", SNAPSHOTS).repartition(2)
    restored = unpack(packing.pack_points(snapshots).repartition("series_code"))
    assert restored.dtypes == snapshots.dtypes and collect_sorted_tuples(
        restored
    ) == collect_sorted_tuples(snapshots)


def test_bronze_write_and_rebuild_shuffle_only_packed_arrays(spark, lake, monkeypatch):
    snapshots = make_df(spark, "snapshots", SNAPSHOTS)
    shuffled_dtypes = []

    def make_spy(shuffle):
        def spy(df: DataFrame, *args) -> DataFrame:
            shuffled_dtypes.extend(
                dtype for name, dtype in df.dtypes if name == "points"
            )
            return shuffle(df, *args)

        return spy

    for name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            type(snapshots), name, make_spy(getattr(type(snapshots), name))
        )
    ingest.land_snapshots(snapshots, lake.bronze)
    rebuild.rebuild(lake)
    assert len(shuffled_dtypes) == 2 and all(
        dtype.startswith("struct<dates:string") for dtype in shuffled_dtypes
    )
    assert collect_sorted_tuples(
        lake.bronze.read().drop("response_id")
    ) == collect_sorted_tuples(snapshots)
    assert collect_sorted_tuples(lake.gold.read(), "series_code", "avg_value") == [
        ("4", 4.97)
    ]
