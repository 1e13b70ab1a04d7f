"""Register the lake layers as SQL tables and views."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from serieslake.sources.filesystem import Folder
from serieslake.sources.lake import Lake
from serieslake.sources.table import Table

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Portuguese aliases for the silver and gold columns, for compatibility with existing SQL.
PORTUGUESE_COLUMNS = {
    "series_code": "codigo_serie",
    "source": "fonte",
    "obs_date": "data_referencia",
    "value": "valor",
    "run_date": "data_execucao",
    "year_month": "ano_mes",
    "avg_value": "valor_medio",
    "min_value": "valor_minimo",
    "max_value": "valor_maximo",
    "obs_count": "qtd_observacoes",
    "prev_avg_value": "valor_medio_mes_anterior",
    "mom_pct": "variacao_percentual_mom",
}

_LOCATION_PROPERTY = "serieslake.location"


class PublishError(RuntimeError):
    """Raised when a layer's data is not queryable under its table name."""


def register_views(
    column_mapping: Mapping[str, str] | None = None, **layers: DataFrame
) -> None:
    """Register each DataFrame as a temp view named after its keyword, with columns renamed."""
    for name, df in layers.items():
        df.withColumnsRenamed(dict(column_mapping or {})).createOrReplaceTempView(name)


def register_lake_views(lake: Lake, portuguese: bool = False) -> None:
    """Register the stored layers as the temp views ``bronze``, ``silver`` and ``gold``."""
    for table in (lake.bronze, lake.silver, lake.gold):
        df = table.read_prunable().selectExpr(*_build_select_list(table, portuguese))
        df.createOrReplaceTempView(table.layout.name)


def register_layers(
    lake: Lake, database: str, portuguese: bool = False, layers: Sequence[str] = LAYERS
) -> None:
    """Publish each of the stored ``layers`` as a view of the same name in ``database``.

    Each view wraps the table ``stored_NAME``. It hides the storage layout and adds a bucket
    predicate, so a simple filter on the series is pruned to that series' bucket.
    Call this again after a load to add new partitions and drop deleted ones.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"Not a plain database name: {database!r}")
    spark = lake.spark
    db_location = _quote_sql_string(Folder(spark, f"{lake.root}/catalog").qualified())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {db_location}")
    for layer in layers:
        table = getattr(lake, layer)
        view = f"`{database}`.{layer}"
        table_name = f"`{database}`.stored_{layer}"
        bucket_filter = f"bucket = {table.bucket_sql()}"
        table.check_whole()
        _register_table(table, table_name)
        select_sql = f"SELECT {', '.join(_build_select_list(table, portuguese))} FROM {table_name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {select_sql} WHERE {bucket_filter}"
        )
        if not (_has_rows(spark, table_name, bucket_filter) or table.read().isEmpty()):
            raise PublishError(f"{view} shows no rows although {table.path} holds data")
    log.info("Published %s as the database %s", lake.root, database)


def _build_select_list(table: Table, portuguese: bool) -> list[str]:
    """Build a select list without metadata columns. In Portuguese, the run date is a string."""
    columns = [name for name in table.schema.names if name not in table.layout.optional]
    if not portuguese:
        return columns
    expressions = {name: name for name in columns} | {"run_date": "string(run_date)"}
    return [
        f"{expressions[name]} AS {PORTUGUESE_COLUMNS.get(name, name)}"
        for name in columns
    ]


def _register_table(table: Table, name: str) -> None:
    spark, spec = table.spark, table.layout
    location = Folder(spark, table.path).qualified()
    options = {**spec.options, "path": location}
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()})
        USING {spec.format}
        OPTIONS ({", ".join(f"{key} {_quote_sql_string(value)}" for key, value in options.items())})
        PARTITIONED BY ({", ".join(table.folder_columns)})
        TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {_quote_sql_string(location)})
        """)
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('{_LOCATION_PROPERTY}')").first().value
        != location
    ):
        raise PublishError(f"{name} already names a table that is not {location}")
    if Folder(spark, location).exists():
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _has_rows(spark: SparkSession, table_name: str, condition: str) -> bool:
    """Check for matching rows, trying one partition first to avoid listing the whole table."""
    df = spark.table(table_name).filter(condition)
    if partition := spark.sql(f"SHOW PARTITIONS {table_name}").first():
        key_values = (segment.split("=") for segment in partition[0].split("/"))
        predicate = " AND ".join(
            f"{key} = {_quote_sql_string(value)}" for key, value in key_values
        )
        if not df.filter(predicate).isEmpty():
            return True
    return not df.isEmpty()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
