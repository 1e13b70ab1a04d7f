"""Table specs and storage paths for the bronze, silver and gold layers."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from serieslake import schemas
from serieslake.session import scratch_path
from serieslake.sources.table import TableSpec, Table

# Time-based partitioning schemes, mapping each partition column to its SQL expression.
BY_RUN_DATE = {"run_date": "run_date"}
BY_RUN_MONTH = {"run_month": "trunc(run_date, 'month')"}
BY_OBS_YEAR = {"obs_year": "year(obs_date)"}

# ``response_id`` is set for snapshots fetched by the ingest job and null for imported ones.
BRONZE = TableSpec(
    "bronze",
    f"{schemas.SNAPSHOTS}, response_id bigint",
    key=["series_code", "run_date"],
    periods=BY_RUN_DATE,
    optional=["response_id"],
    buckets=2,
    format="json",
    options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
)

# ``snapshot_id`` records each row's source snapshot, so loads can be merged in any order.
SILVER = TableSpec(
    "silver",
    f"{schemas.SILVER}, snapshot_id bigint",
    key=schemas.OBSERVATION_KEY,
    periods={"obs_month": "trunc(obs_date, 'month')"},
    optional=["snapshot_id"],
    buckets=2,
)

GOLD = TableSpec(
    "gold",
    schemas.GOLD,
    key=schemas.MONTH_KEY,
    periods={"obs_year": "int(left(year_month, 4))"},
    buckets=2,
)


@dataclass(frozen=True)
class Lake:
    """A root directory with one subdirectory per table. ``buckets`` applies to new tables only.

    The default bucket counts suit a few thousand series and are independent of cluster size.
    ``json_compression`` is the codec used to write JSON files, such as ``gzip``. Reads support
    both compressed and uncompressed files, even within the same table.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None
    json_compression: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at ``root``, defaulting to a new, empty one in the shared directory.

        JSON is written with gzip because snapshots repeat field names and most of their points.
        """
        return cls(spark, root or scratch_path(spark, "lake"), json_compression="gzip")

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec`` in this lake."""
        if self.json_compression and spec.format == "json":
            options = {**spec.options, "compression": self.json_compression}
            spec = replace(spec, options=options)
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.buckets)

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/{job_name}"

    @property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @property
    def silver(self) -> Table:
        return self.table(SILVER)

    @property
    def gold(self) -> Table:
        return self.table(GOLD)

    def observations(self) -> DataFrame:
        """Read the silver table without its ``snapshot_id`` metadata column."""
        return self.silver.read().select(*schemas.SILVER_COLUMNS)
