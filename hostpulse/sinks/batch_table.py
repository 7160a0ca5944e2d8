"""A Parquet table that takes each batch id exactly once.

Structured Streaming's ``foreachBatch`` is at least once: after a failure the
last micro-batch runs again with the same id.  A batch is written in two
steps:

1. its rows replace the folder ``batch_id=<id>`` (dynamic partition
   overwrite, so a half-written earlier attempt is replaced, never added to);
2. one ledger row ``(batch_id, rows)`` is appended under ``_ledger``.

Readers only see batches that have a ledger row, so the ledger append is the
commit: a batch is visible with all its rows or not at all.  A batch id that
already has a ledger row is skipped, so a replay adds nothing.  The table's
schema is kept under ``_schema`` so that empty batches and empty tables read
back with their columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
LEDGER_SCHEMA = T.StructType([
    T.StructField(BATCH_COLUMN, T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BatchTable:
    """An append-only table whose batches are idempotent by id."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/_ledger"
        self.schema_path = f"{self.path}/_schema"
        self.partition_by = list(partition_by)
        self._committed: set[int] = set()
        self._max_committed: int | None = None
        self._schema_cache: T.StructType | None = None

    def ledger(self) -> DataFrame | None:
        return if_present(lambda: self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path))

    def committed(self, batch_id: int) -> bool:
        """Whether the ledger holds ``batch_id``.

        Micro-batch ids grow, so the ledger's largest id (one aggregate, read
        once) answers most questions: an id above it is new.  Other ids take
        one filtered count; only the ids this instance has seen are
        remembered, so the ledger never comes to the Spark driver whole.
        """
        if batch_id in self._committed:
            return True
        if self._max_committed is None:
            ledger = self.ledger()
            top = None if ledger is None else ledger.agg(F.max(BATCH_COLUMN)).first()[0]
            self._max_committed = -1 if top is None else int(top)
        if batch_id > self._max_committed:
            return False
        ledger = self.ledger()
        if ledger is None or not ledger.where(F.col(BATCH_COLUMN) == F.lit(batch_id)).limit(1).count():
            return False
        self._committed.add(batch_id)
        return True

    def _schema(self) -> T.StructType | None:
        if self._schema_cache is None:
            stored = if_present(lambda: self.spark.read.schema("schema string").parquet(self.schema_path))
            text = stored.first() if stored is not None else None
            if text:
                self._schema_cache = T.StructType.fromJson(json.loads(text[0]))
        return self._schema_cache

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id``; return False when it was already committed."""
        if self.committed(batch_id):
            return False
        # Counted on their way into the files, so that these need not be read again.  The id comes
        # behind the count: Spark then sees one constant there and does not sort by it.
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        rows_df = counted.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        if self._schema() is None:
            self.spark.createDataFrame([(json.dumps(rows_df.schema.jsonValue()),)], "schema string") \
                .write.mode("overwrite").parquet(self.schema_path)
        (rows_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, BATCH_COLUMN).parquet(self.path))
        entry = self.spark.createDataFrame([(batch_id, written.get["rows"])], "batch_id long, rows long")
        entry.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(self.ledger_path)
        self._committed.add(batch_id)
        self._max_committed = max(self._max_committed, batch_id)
        return True

    def _data(self) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise RuntimeError(f"no batch was ever written to {self.path}")
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self, with_batch: bool = False) -> DataFrame:
        """Rows of committed batches only."""
        data = self._data()
        ledger = self.ledger()
        if ledger is None:
            data = data.limit(0)
        else:
            data = data.join(ledger.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_semi")
        return data if with_batch else data.drop(BATCH_COLUMN)

    def exists(self) -> bool:
        return self.ledger() is not None
