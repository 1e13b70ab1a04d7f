"""Reference change profiles, computed with DuckDB and NumPy, for validating searches and models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from serieslake.queries.modelling_sql import PROFILE_CHANGES
from tests.comparison import run_sql

Profiles = dict[str, np.ndarray]


def standardise(changes) -> np.ndarray:
    return (changes - np.mean(changes)) / np.std(changes)


def load_profiles(data_dir: str) -> Profiles:
    rows = run_sql(PROFILE_CHANGES, data_dir).to_pylist()
    return {row["series_code"]: standardise(row["changes"]) for row in rows}


def make_profiles_df(spark: SparkSession, profiles: Profiles) -> DataFrame:
    columns = {"series_code": list(profiles), "profile": list(profiles.values())}
    return spark.createDataFrame(pa.table(columns))
