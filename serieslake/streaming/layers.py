"""Streaming jobs that load bronze, silver and gold. See ``run_foreach_batch`` for ``every``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from serieslake.functions.dates import utc_date
from serieslake.operators import answers
from serieslake.plans import ingest, repair, upsert
from serieslake.session import checkpoint
from serieslake.sources.lake import Lake
from serieslake.streaming.batches import run_foreach_batch


def land_answers(
    responses_df: DataFrame, runs_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Ingest each successful response of a known run into bronze, even if other requests failed.

    Failed responses and those from unknown runs go to ``rejected_answers``, including their body.
    """
    run_dates_df = runs_df.select(
        "run_id", "source", utc_date("started_at").alias("run_date")
    ).distinct()
    is_ok = col("outcome") == "ok"
    is_orphan = is_ok & col("run_date").isNull()

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = checkpoint(
            answers.decode_points(
                batch_df.join(checkpoint(run_dates_df), "run_id", "left")
            )
            .withColumn(
                "outcome", when(is_orphan, "unknown_run").otherwise(col("outcome"))
            )
            .withColumn("body", when(~is_ok, col("body")))
        )
        lake.table(ingest.REJECTED_ANSWERS).upsert(classified_df.filter(~is_ok))
        ingest.land_snapshots(
            answers.to_envelopes(classified_df.filter(is_ok)), lake.bronze
        )

    return run_foreach_batch(
        responses_df, lake.progress_path("land_answers"), process_batch, every
    )


def files_to_silver(
    files_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge points from landed JSON files into silver, quarantining corrupt files."""

    def process_batch(batch_df: DataFrame) -> None:
        upsert.merge_into_silver(
            ingest.extract_valid_snapshots(batch_df, lake), lake.silver
        )

    return run_foreach_batch(
        files_df, lake.progress_path("files_to_silver"), process_batch, every
    )


def refresh_layers(
    snapshots_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally update silver and gold to match a full rebuild from all streamed snapshots.

    Snapshots are treated as append-only; use ``follow_bronze`` for the lake's own bronze table.
    """

    def process_batch(batch_df: DataFrame) -> None:
        upsert.upsert_layers(batch_df, lake.silver, lake.gold)

    return run_foreach_batch(
        snapshots_df, lake.progress_path("refresh_layers"), process_batch, every
    )


def follow_bronze(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Keep silver and gold consistent with a full rebuild from bronze, even after reruns."""

    def process_batch(batch_df: DataFrame) -> None:
        repair.apply_landed_snapshots(batch_df, lake)

    return run_foreach_batch(
        lake.bronze.stream(), lake.progress_path("follow_bronze"), process_batch, every
    )
