"""Topic interfaces used by the jobs, and the base class for file-backed topics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderfeed.operators.offsets import (
    DEFAULT_BATCH_RECORDS,
    POSITIONS_SCHEMA,
    get_end_positions,
    find_offset_gaps,
    filter_from_positions,
    max_positions,
)
from orderfeed.paths import SharedPath
from orderfeed.schema import RECORD_SCHEMA

EARLIEST = "earliest"
LATEST = "latest"

# Messages repeat their field names, which this codec compresses far better than Spark's default.
RECORD_CODEC = "zstd"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a topic as a stream.

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or a DataFrame of ``partition_id`` and
    ``next_offset``. It only applies to the first run; restarts resume from the checkpoint.
    ``group_id`` is the consumer group id reported to the broker.
    """

    starting_offsets: str | DataFrame = LATEST
    max_records_per_batch: int | None = DEFAULT_BATCH_RECORDS
    fail_on_data_loss: bool = True
    group_id: str | None = None

    def __post_init__(self) -> None:
        if self.given_positions is None and self.starting_offsets not in (
            EARLIEST,
            LATEST,
        ):
            raise ValueError(f"Unknown starting offsets: {self.starting_offsets!r}")
        if self.max_records_per_batch is not None and self.max_records_per_batch < 1:
            raise ValueError("A batch must be allowed at least one record")

    @property
    def given_positions(self) -> DataFrame | None:
        return (
            self.starting_offsets
            if isinstance(self.starting_offsets, DataFrame)
            else None
        )


class Topic(Protocol):
    """A readable topic whose records follow ``RECORD_SCHEMA``."""

    spark: SparkSession

    def records(self) -> DataFrame:
        """Return all records that the topic currently retains."""

    def stream(
        self, options: ReadOptions, checkpoint: str, reached: DataFrame | None = None
    ) -> DataFrame:
        """Stream records for the job at ``checkpoint``; ``reached`` holds its committed offsets."""


class WritableTopic(Topic, Protocol):
    def send(
        self,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        send_id: str | None = None,
    ) -> None:
        """Append encoded ``messages`` sorted by ``order_by``, which must uniquely identify them.

        Without ``order_by`` there is no ordering guarantee and no shuffle. Messages get the current
        timestamp unless they have an ``arrived_at`` column.
        """


class FileTopic(ABC):
    """Base class for topics stored under ``path``. Adds starting offsets and data loss detection,
    which Spark's file source lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def records(self) -> DataFrame:
        """Return all records that the topic currently retains."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    @abstractmethod
    def file_stream(
        self, limit: int | None, start: DataFrame, checkpoint: SharedPath
    ) -> DataFrame:
        """Stream records from ``start``, batched in arrival order. May include earlier records."""

    def refuse_lost_offsets(self, positions: DataFrame) -> None:
        find_offset_gaps(self.records(), positions, fail_if_ahead=True)

    def latest_positions(self) -> DataFrame:
        return get_end_positions(self.records())

    def stream(
        self, options: ReadOptions, checkpoint: str, reached: DataFrame | None = None
    ) -> DataFrame:
        checkpoint_dir = SharedPath(self.spark, checkpoint)
        start = self._saved_start(options, checkpoint_dir / "starting_offsets")
        if options.fail_on_data_loss:
            self.refuse_lost_offsets(
                start if reached is None else max_positions(start, reached)
            )
        return filter_from_positions(
            self.file_stream(options.max_records_per_batch, start, checkpoint_dir),
            start,
        )

    def _saved_start(self, options: ReadOptions, offsets_dir: SharedPath) -> DataFrame:
        """Return the starting offsets, saved on first use to pin ``latest`` across restarts."""
        if not offsets_dir.exists():
            if options.given_positions is not None:
                save_offsets(options.given_positions, offsets_dir)
            elif options.starting_offsets == LATEST:
                save_offsets(self.latest_positions(), offsets_dir)
            else:
                offsets_dir.make_folder()
        return load_offsets(self.spark, offsets_dir)


def save_offsets(positions: DataFrame, offsets_dir: SharedPath) -> None:
    """Commit ``positions`` to ``offsets_dir``, unless another writer commits first."""
    temp_dir = offsets_dir.parent.new_draft()
    columns = (col(name).cast("bigint") for name in ("partition_id", "next_offset"))
    positions.select(*columns).write.parquet(str(temp_dir))
    temp_dir.publish_as(offsets_dir)


def load_offsets(spark: SparkSession, offsets_dir: SharedPath) -> DataFrame:
    positions = spark.read.schema(POSITIONS_SCHEMA).parquet(str(offsets_dir))
    # With no saved offsets, limit(0) lets Spark optimize the join out of every micro-batch.
    return positions if positions.inputFiles() else positions.limit(0)
