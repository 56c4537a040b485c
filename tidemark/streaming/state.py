"""Batch-versioned state for the ``foreachBatch`` fold of the GMV series.

A fold keeps its state as Parquet. Micro-batch ``n`` writes to a fresh folder
``<root>/<kind>/batch=<n>/<attempt>`` and then creates an empty marker file
``<root>/_commits/<n>-<kind>-<time>-<attempt>``, which is the commit point (the pattern Spark's own
checkpoints use). Readers list the markers through the Hadoop file system, without running a
Spark job, and take the newest attempt of each batch, so a batch that failed half-way leaves
nothing visible and a retried batch simply commits another attempt of the same ``n``. Nothing is
overwritten or deleted. The state before batch ``n`` only reads batches below ``n``, which keeps a
retried batch from folding its own earlier attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.cdc import latest_of
from tidemark.schemas import LOG_SCHEMAS
from tidemark.sources.files import names_in, write_text


class Commits:
    """Commit markers of one state folder: ``(batch_id, kind) -> location`` of the newest attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = f"{self.root}/_commits"

    def entries(self, before: int | None = None) -> dict[tuple[int, str], str]:
        """Committed locations of batches below ``before``, the newest attempt of each."""
        newest: dict[tuple[int, str], tuple[int, str]] = {}
        for name in names_in(self.spark, self.folder):
            parts = name.split("-")
            if len(parts) != 4 or not parts[0].isdigit():
                continue
            batch_id, kind, stamp, attempt = int(parts[0]), parts[1], int(parts[2]), parts[3]
            if before is not None and batch_id >= before:
                continue
            if (batch_id, kind) not in newest or stamp > newest[(batch_id, kind)][0]:
                newest[(batch_id, kind)] = (stamp, attempt)
        return {
            (b, k): f"{self.root}/{k}/batch={b}/{attempt}" for (b, k), (_, attempt) in newest.items()
        }

    def write(self, df: DataFrame, columns: list[str], batch_id: int, kind: str) -> str:
        """Write ``df`` to a fresh folder of batch ``batch_id``, then commit it."""
        attempt = uuid.uuid4().hex[:12]
        loc = f"{self.root}/{kind}/batch={batch_id}/{attempt}"
        df.select(*columns).write.mode("errorifexists").parquet(loc)
        write_text(self.spark, f"{self.folder}/{int(batch_id):012d}-{kind}-{time.time_ns():020d}-{attempt}", "")
        return loc


class BatchState:
    """The whole state of one fold, one Parquet folder per committed micro-batch; for small,
    aggregate-sized states."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        self.commits = Commits(spark, root)

    def read(self, before: int | None = None) -> DataFrame | None:
        """State as of the newest batch committed (below ``before``), or None if there is none."""
        entries = self.commits.entries(before)
        if not entries:
            return None
        return self.spark.read.schema(self.schema).parquet(entries[max(entries)])

    def read_or_empty(self, before: int | None = None) -> DataFrame:
        """As :meth:`read`, with an empty frame when nothing was committed."""
        df = self.read(before)
        return self.spark.createDataFrame([], self.schema) if df is None else df

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Store the state after batch ``batch_id``."""
        self.commits.write(df, [f.name for f in self.schema.fields], batch_id, "state")


class LatestState:
    """Latest images of one change log, kept as a base plus one delta per micro-batch.

    A batch writes only its own rows reduced to one image per key, so its cost grows with the
    batch, not with the state. Readers reduce the base and the later deltas together with the
    same latest-image rule, which makes older or repeated images lose wherever they were stored.
    Every ``compact_every`` batches the deltas are folded into a new base.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, compact_every: int = 8):
        self.spark = spark
        self.name = name
        self.schema = LOG_SCHEMAS[name]
        self.columns = [f.name for f in self.schema.fields]
        self.compact_every = compact_every
        self.commits = Commits(spark, root)

    def listing(self, before: int | None = None) -> tuple[list[str], int]:
        """Base and later delta locations of batches below ``before``, and the number of deltas.

        One listing of the commit folder; a micro-batch takes it once and passes it on.
        """
        entries = self.commits.entries(before)
        bases = sorted(b for (b, k) in entries if k == "base")
        base_id = bases[-1] if bases else -1
        deltas = [entries[(b, k)] for (b, k) in sorted(entries) if k == "delta" and b > base_id]
        return ([entries[(base_id, "base")]] if bases else []) + deltas, len(deltas)

    def rows(self, before: int | None = None, listing: tuple[list[str], int] | None = None) -> DataFrame:
        """Stored images (base and deltas, not yet reduced) of batches below ``before``, or of a
        listing taken earlier."""
        paths, _ = listing if listing is not None else self.listing(before)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """One row per key: the newest image stored by batches below ``before``."""
        return latest_of(self.name, self.rows(before))

    def add(self, batch: DataFrame, batch_id: int, listing: tuple[list[str], int] | None = None) -> None:
        """Store the batch's newest image per key; compact when enough deltas piled up.

        ``listing`` is the state before this batch, if the caller already took it.
        """
        self.commits.write(latest_of(self.name, batch), self.columns, batch_id, "delta")
        deltas_before = (listing if listing is not None else self.listing(batch_id))[1]
        if deltas_before + 1 >= self.compact_every:
            self.commits.write(self.latest(batch_id + 1), self.columns, batch_id, "base")
