"""Base class for checkpointed streaming jobs, and the shared rule for rejecting late or early deliveries."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logloom.functions.times import HOUR, seconds
from logloom.operators.cleaning import is_valid

ALLOWED_DELAY_SECONDS = HOUR


def refusal(allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS) -> Column:
    """Return why streaming metrics reject a delivery: ``invalid``, ``too_late``, ``too_early``, or null if accepted.

    Each row's event time is compared with its own ``received_at``. A watermark would depend on which rows
    were read earlier, so a replay could produce different results.
    """
    delay = col("received_at") - col("timestamp")
    return (
        when(~is_valid(), "invalid")
        .when(delay > seconds(allowed_delay_seconds), "too_late")
        .when(delay < seconds(-allowed_delay_seconds), "too_early")
    )


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in its folder whenever it is started."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes ``source`` into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main table."""

    def start(self, source: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` options. Defaults to a one-minute trigger."""
        return (
            self.writer(source)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all currently available data, then stop and return the main table."""
        self.start(source, availableNow=True).awaitTermination()
        return self.read()
