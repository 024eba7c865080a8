"""The streaming source protocol and its file-based implementation."""

import re
from dataclasses import dataclass
from typing import ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradestream.storage import SharedPath

# Where a stream starts when it has no checkpoint: earliest, latest, or after the given row ID.
StartingPosition = Literal["earliest", "latest"] | int


class Source(Protocol):
    """An input that a job can read as a stream."""

    @property
    def rate_limited(self) -> bool:
        """Whether a backlog may be split across multiple micro-batches."""

    def stream(
        self, spark: SparkSession, starting: StartingPosition, metadata_dir: str
    ) -> DataFrame:
        """Return a streaming DataFrame. ``metadata_dir`` holds this reader's state across restarts."""


@dataclass(frozen=True)
class FileSource:
    """A single file or a directory of incoming files. The first column is an increasing ID."""

    path: str
    schema: StructType
    file_format: str = "parquet"
    files_per_batch: int | None = None
    # Whether to read subdirectories recursively instead of inferring partition columns from them.
    plain_folders: ClassVar[bool] = False

    @property
    def rate_limited(self) -> bool:
        return self.files_per_batch is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents as a batch DataFrame."""
        reader = spark.read.format(self.file_format).schema(self.schema)
        df = reader.load(self.path, recursiveFileLookup=self.plain_folders)
        return df.select(*self.schema.names)

    def stream(
        self, spark: SparkSession, starting: StartingPosition, metadata_dir: str
    ) -> DataFrame:
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if self.rate_limited:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        df = reader.load(self._pattern(spark), recursiveFileLookup=self.plain_folders)
        df = df.select(*self.schema.names)
        start_after_id = self._last_skipped_id(spark, starting, metadata_dir)
        return df if start_after_id is None else df.filter(self._id > start_after_id)

    @property
    def _id(self) -> Column:
        return F.col(self.schema.names[0])

    def _pattern(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since file streams require a directory or glob."""
        if not SharedPath(spark, self.path).is_file():
            return self.path
        return re.sub(r"[^/]+$", r"{\g<0>}", self.path)

    def _last_skipped_id(
        self, spark: SparkSession, starting: StartingPosition, metadata_dir: str
    ) -> int | None:
        if starting == "earliest":
            return None
        if starting != "latest":
            return int(starting)
        # Persist the max ID on the first run, so rows that arrive during downtime are not skipped.
        offset_file = SharedPath(spark, f"{metadata_dir}/started-after")
        return offset_file.remember(
            lambda: self.read(spark).agg(F.max(self._id)).first()[0]
        )
