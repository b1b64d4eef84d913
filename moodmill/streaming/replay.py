"""Backfill a streaming job by replaying an existing table in ordered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodmill.operators.batches import split_ordered_batches
from moodmill.session import default_settings
from moodmill.storage.scratch import create_scratch_folder
from moodmill.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, order: str = "seq", num_batches: int = 3
) -> DataFrame:
    """Stream ``df`` through a job that has not run before, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    landing_dir = create_scratch_folder(spark, "landing")
    for batch in split_ordered_batches(df, order, num_batches):
        batch.write.mode("append").parquet(landing_dir)
        # AQE cannot coalesce state store partitions, so use one per core instead of Spark's default 200.
        num_cores = str(spark.sparkContext.defaultParallelism)
        with default_settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            query = job.start(job.read_landing(landing_dir))
        query.awaitTermination()
    return job.result()
