"""Partitioned Parquet or JSON tables that support full overwrites and merges.

Partitioning by series would create millions of small files. Series are hashed into *buckets*
instead and sorted within each file, so a single-series read scans one bucket and skips most of it.
Large tables are also partitioned by period, so loading recent days rewrites only recent partitions.
Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lead, lit
from pyspark.sql.types import StructType

from serieslake.operators.packing import pack_points, unpack_points
from serieslake.session import checkpoint
from serieslake.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Folder

_MANAGED_PREFIXES = ("bucket=", "_", "._", ".spark-staging")
_BUCKET_DIR_PATTERN = re.compile(r"bucket=\d+of(\d+)")
# A full overwrite deletes this marker first and recreates it last.
_COMPLETION_MARKER = "_whole"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, or a write to it is in progress or was interrupted."""


@dataclass(frozen=True)
class TableSpec:
    """Schema and partitioning of a table.

    ``key`` identifies and sorts the rows, and its first column is hashed into one of ``buckets``.
    ``periods`` maps additional partition columns to their SQL expressions. Columns listed in
    ``optional`` are filled with nulls when missing from the input.
    """

    name: str
    schema: str
    key: Sequence[str]
    periods: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    buckets: int = 1
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Table:
    """A table defined by a ``TableSpec`` and stored at a given path.

    ``buckets`` overrides the spec's bucket count on the first write or a full overwrite. Partition
    names encode the count (``bucket=3of8``), so later merges and lookups can infer it.
    All read methods raise ``IncompleteTableError`` if the table is partially written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError("A table needs one bucket at least")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.folder_columns = ["bucket", *layout.periods]
        self._new_buckets = buckets or layout.buckets
        self._folder = Folder(spark, self.path)

    def has_data(self) -> bool:
        """Return whether the table has at least one partition."""
        return self._stored_buckets() is not None

    def required(self) -> "Table":
        """Return this table, or raise if it has not been written. An empty table is accepted."""
        self.check_whole()
        if not (self._folder / _COMPLETION_MARKER).exists():
            raise IncompleteTableError(f"There is no {self.layout.name} at {self.path}")
        return self

    def check_whole(self) -> None:
        """Raise if an overwrite or merge has started modifying the table but has not finished."""
        names = set(self._folder.names())
        if (names and _COMPLETION_MARKER not in names) or self._unpublished_stages():
            raise IncompleteTableError(
                f"The {self.layout.name} at {self.path} is half written. "
                "Wait for the job that writes it, or run that job again."
            )

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. A missing or empty table returns no rows."""
        self.check_whole()
        return self._declared(self._scan(self.path)) if self.has_data() else self._empty

    def read_prunable(self) -> DataFrame:
        """Like ``read``, but let Spark prune bucket partitions when filtering on one series."""
        self.check_whole()
        if not self.has_data():
            return self._empty
        return self._declared(
            self._scan(self.path).filter(f"bucket = {self.bucket_sql()}")
        )

    def lookup(self, *key_values: object) -> DataFrame:
        """Return rows whose leading key columns match the values, scanning only their bucket."""
        dtypes = dict(self._empty.dtypes)
        literals = {
            name: lit(value).cast(dtypes[name])
            for name, value in zip(self.layout.key, key_values)
        }
        bucket_df = self._read_folders_of(
            self.spark.range(1, numPartitions=1).withColumns(literals), 1
        )
        predicates = (col(name) == value for name, value in literals.items())
        return reduce(DataFrame.where, predicates, bucket_df)

    def read_series(self, df: DataFrame) -> DataFrame:
        """Read the rows of every series in ``df``, scanning only their buckets."""
        series_df = df.select(self.layout.key[0]).distinct()
        existing_df = self.read_buckets(series_df)
        return existing_df.join(series_df, series_df.columns, "left_semi").select(
            *existing_df.columns
        )

    def read_buckets(self, df: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the series in ``df`` hash to."""
        return self._read_folders_of(df, levels=1)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read all rows from the partitions that ``df`` maps to, without scanning any others."""
        return self._read_folders_of(df)

    def stream(self) -> DataFrame:
        """Stream the rows of each file as it appears.

        A merge re-emits the existing rows of the partitions it rewrites, so files replaced before
        the stream reads them can safely be skipped.
        """
        self.check_whole()
        reader = self.spark.readStream.format(self.layout.format).schema(
            self.stored_schema
        )
        reader = reader.options(
            ignoreMissingFiles=True, **NO_FILE_AGE_LIMIT_OPTIONS, **self.layout.options
        )
        return self._declared(reader.load(self.path))

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table with ``df``.

        Set ``arranged`` to skip the shuffle when each input partition already spans few periods.
        """
        self._refuse_foreign_content()
        bucketed_df = self._placed(self._declared(df), self._new_buckets)
        balanced_df = (
            bucketed_df
            if arranged
            else bucketed_df.hint("rebalance", *self.folder_columns)
        )
        self._write(balanced_df, self.path, "static")
        (self._folder / _COMPLETION_MARKER).touch()

    def upsert(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """For each key in ``df``, keep the existing or incoming row that sorts last by ``order``.

        Ties go to the incoming row. Existing rows with other keys are preserved, including
        duplicates. All rows are shuffled once and sorted once, in output file order.
        """
        partition_cols = list(dict.fromkeys([*self.folder_columns, *self.layout.key]))
        key_window = Window.partitionBy(*partition_cols).orderBy(*order, "is_new")
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        should_keep = lead("is_new").over(key_window).isNull() | ~F.max("is_new").over(
            unbounded_window
        )

        def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = updates_df.selectExpr("*", "true AS is_new").union(
                existing_df.selectExpr("*", "false")
            )
            partitioned_df = pack_points(self._placed(combined_df)).repartitionByRange(
                *partition_cols
            )
            latest_df = (
                partitioned_df.withColumn("stays", should_keep)
                .filter("stays")
                .drop("is_new", "stays")
            )
            return unpack_points(latest_df)

        self._rewrite(df, merge_latest)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``df`` maps to with ``merge_fn(existing_df, df)``."""

        def merge_and_rebalance(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            bucketed_df = self._placed(
                self._declared(merge_fn(existing_df, updates_df))
            )
            return bucketed_df.hint("rebalance", *self.folder_columns)

        self._rewrite(df, merge_and_rebalance)

    def replace_series(self, series_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows of the given series with ``df``, skipping unchanged partitions."""
        self.recover()
        old_df = self.read_series(series_df)
        new_df = self._declared(df)
        signed_df = old_df.selectExpr("*", "-1 AS sign").union(
            new_df.selectExpr("*", "1")
        )
        net_counts_df = signed_df.groupBy(*new_df.columns).agg(
            F.sum("sign").alias("sign")
        )
        changes_df = checkpoint(net_counts_df.filter("sign != 0"))
        added_df = self._declared(changes_df.filter("sign > 0"))
        key_cols = list(self.layout.key)
        self.merge(
            changes_df,
            lambda existing_df, updates_df: existing_df.join(
                updates_df, key_cols, "anti"
            ).unionByName(added_df),
        )

    def recover(self) -> None:
        """Complete any merge that was interrupted while publishing its staged partitions."""
        for staging_dir in self._unpublished_stages():
            self._publish(staging_dir)

    def bucket_sql(self, buckets: int | None = None) -> str:
        """Return the SQL expression for the ``bucket`` partition column."""
        buckets = buckets or self._stored_buckets() or self._new_buckets
        return f"concat(string(pmod(xxhash64(`{self.layout.key[0]}`), {buckets})), 'of{buckets}')"

    @cached_property
    def stored_schema(self) -> StructType:
        """The declared schema plus the partition columns."""
        return self._placed(self._empty, 1).schema.toNullable()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    @cached_property
    def _empty(self) -> DataFrame:
        null_struct = lit(None).cast(self.schema).alias("row")
        return self.spark.range(1).filter("false").select(null_struct).select("row.*")

    def _declared(self, df: DataFrame) -> DataFrame:
        missing_cols = set(self.layout.optional) - set(df.columns)
        exprs = {
            name: "NULL" if name in missing_cols else f"`{name}`"
            for name in self.schema.names
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self._empty.dtypes
            )
        )

    def _rewrite(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``df`` maps to with the output of ``merge_fn``.

        The output must include the partition columns. Partition overwrites are not atomic, so it
        is fully staged first. If the job fails at any point, every row is either in the table or
        in a complete staging directory that ``recover`` can publish.
        """
        self._refuse_foreign_content()
        self.recover()
        self.check_whole()
        partitions = []
        if self.has_data():
            df = unpack_points(checkpoint(pack_points(df)))
            partitions = self._stored_folders(self._declared(df))
        merged_df = merge_fn(self._read_folders(partitions), self._declared(df))
        if not partitions:
            (self._folder / _COMPLETION_MARKER).touch()
            self._write(merged_df, self.path, "dynamic")
            return
        with (self._folder / "_staged").work_folder(marker="complete") as staging_dir:
            self._write(merged_df, (staging_dir / "rows").path, "static")
            for partition in set(partitions).difference(
                (staging_dir / "rows").existing(partitions)
            ):
                (staging_dir / "emptied" / quote(partition, safe="")).touch()
            (staging_dir / "complete").touch()
            self._publish(staging_dir)

    def _refuse_foreign_content(self) -> None:
        """Raise if the path contains unmanaged files, so a wrong path cannot cause data loss."""
        for name in self._folder.names():
            if not name.startswith(_MANAGED_PREFIXES):
                raise FileExistsError(
                    f"{self.path} holds {name!r}, so it is not a table of a lake"
                )

    def _unpublished_stages(self) -> list[Folder]:
        staging_root = self._folder / "_staged"
        staging_dirs = (staging_root / name for name in staging_root.names())
        return [
            d
            for d in staging_dirs
            if (d / "complete").exists() and not (d / "published").exists()
        ]

    def _stored_buckets(self) -> int | None:
        matches = filter(None, map(_BUCKET_DIR_PATTERN.fullmatch, self._folder.names()))
        return next((int(match[1]) for match in matches), None)

    def _stored_folders(self, df: DataFrame, levels: int | None = None) -> list[str]:
        """List the existing partitions that ``df`` maps to.

        The number of names collected to the driver is bounded by buckets times periods.
        """
        partition_exprs = [("bucket", self.bucket_sql()), *self.layout.periods.items()][
            :levels
        ]
        segments = (
            F.expr(f"concat('{name}=', string({expr}))")
            for name, expr in partition_exprs
        )
        partitions = df.select(concat_ws("/", *segments)).distinct().collect()
        return self._folder.existing([name for (name,) in partitions])

    def _read_folders_of(self, df: DataFrame, levels: int | None = None) -> DataFrame:
        self.check_whole()
        return self._read_folders(
            self._stored_folders(df, levels) if self.has_data() else []
        )

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return self._declared(self._scan(self.path, paths)) if paths else self._empty

    def _scan(self, base_path: str, paths: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.layout.format).schema(self.stored_schema)
        return reader.options(basePath=base_path, **self.layout.options).load(
            paths or base_path
        )

    def _placed(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        partition_exprs = {"bucket": self.bucket_sql(buckets), **self.layout.periods}
        return df.withColumns(
            {name: F.expr(expr) for name, expr in partition_exprs.items()}
        )

    def _write(self, bucketed_df: DataFrame, path: str, overwrite_mode: str) -> None:
        (
            bucketed_df.sortWithinPartitions(
                *dict.fromkeys([*self.folder_columns, *self.layout.key])
            )
            .write.format(self.layout.format)
            .options(partitionOverwriteMode=overwrite_mode, **self.layout.options)
            .partitionBy(*self.folder_columns)
            .save(path, mode="overwrite")
        )

    def _publish(self, staging_dir: Folder) -> None:
        self._write(self._scan((staging_dir / "rows").path), self.path, "dynamic")
        # Dynamic overwrite skips partitions with no output rows, so clear them explicitly.
        for name in (staging_dir / "emptied").names():
            self._empty.write.save(
                f"{self.path}/{unquote(name)}", self.layout.format, "overwrite"
            )
        (staging_dir / "published").touch()
