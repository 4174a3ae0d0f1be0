"""A current-listings table kept by merging scraped batches.

The table lives in a folder of versions. Each merge writes a new version
(previous version upserted with one batch, keeping the later ``scraped_at``
per ``listing_id``) and then records it in a commit log. A restart reads the
log, skips batches already committed and continues with the next one, so no
batch is lost or applied twice; since the merge keeps the latest row per key,
re-applying a batch would not change the table either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.sources.tables import LISTINGS, latest_rows, read_if_present


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "listing_id",
                 order: str = "scraped_at", schema=LISTINGS):
        self.spark, self.root, self.key, self.order, self.schema = spark, root.rstrip("/"), key, order, schema

    # The commit log is a small JSON-lines text table: one line per committed batch.
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[dict]:
        log = read_if_present(lambda: self.spark.read.text(self._log_path()))
        entries = [json.loads(r.value) for r in log.collect() if r.value] if log is not None else []
        return sorted(entries, key=lambda e: e["version"])

    def current(self) -> DataFrame | None:
        log = self.commits()
        if not log:
            return None
        return self.spark.read.schema(self.schema).parquet(log[-1]["path"])

    def merge(self, batch_id: str, batch: DataFrame) -> None:
        """Upsert one batch unless it is already committed."""
        log = self.commits()
        if any(e["batch"] == batch_id for e in log):
            return
        version = (log[-1]["version"] + 1) if log else 0
        path = f"{self.root}/v{version:06d}"
        batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        base = self.current()
        merged = batch if base is None else base.unionByName(batch)
        latest_rows(merged, self.key, self.order).select(*self.schema.fieldNames()) \
            .write.mode("overwrite").parquet(path)
        entry = json.dumps({"version": version, "batch": batch_id, "path": path})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1) \
            .write.mode("append").text(self._log_path())
