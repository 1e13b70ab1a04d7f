"""Input tables in a data directory, each a Parquet file or directory named ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from serieslake import schemas
from serieslake.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        reader = spark.readStream.schema(self.schema).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams treat a plain path as a directory; a glob can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


CATALOG = InputTable("series_catalog", schemas.CATALOG)
RUNS = InputTable("ingest_runs", schemas.RUNS)
RESPONSES = InputTable("api_responses", schemas.RESPONSES)
FILES = InputTable("bronze_files", schemas.FILES)
SNAPSHOTS = InputTable("snapshots", schemas.SNAPSHOTS)
OBSERVATIONS = InputTable("observations", schemas.SILVER)
MIRRORS = InputTable("mirror_snapshots", schemas.SNAPSHOTS)

ALL_INPUTS = (CATALOG, RUNS, RESPONSES, FILES, SNAPSHOTS, OBSERVATIONS, MIRRORS)
