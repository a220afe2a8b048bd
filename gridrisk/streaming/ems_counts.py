"""Per-zone yearly ambulance activation counts kept current by a stream.

Records arrive as files in ``reported_at`` order, including reports months
late and resubmissions that may move an activation to another zone.  Late
rows are never dropped (there is no watermark: correctness needs every
row).  Each micro-batch writes two small folders under its own number:

1. ``submissions``: the latest submission of each activation in the batch;
2. ``changes``: what the batch changes in the counts -- for every activation
   with a new latest submission, -1 for the old zone and year and +1 for the new.

The counts are the sum of all changes.  A batch reads only folders of earlier
batches, so replaying it after a stop at any point writes the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.plans.ems import COUNTED_COLUMNS, count_by_zone_year, latest_submissions
from gridrisk.session import checkpoint_dir
from gridrisk.sources.tables import EMS_ACTIVATIONS
from gridrisk.sources.versions import finished, read_numbered

_SUBMISSIONS = T.StructType([f for f in EMS_ACTIVATIONS.fields if f.name in COUNTED_COLUMNS])
_COUNTS = T.StructType([T.StructField("zone_id", T.StringType()), T.StructField("year", T.IntegerType()),
                        T.StructField("activations", T.LongType()), T.StructField("late", T.LongType())])


def _total(changes: DataFrame) -> DataFrame:
    return changes.groupBy("zone_id", "year").agg(F.sum("activations").alias("activations"), F.sum("late").alias("late"))


def apply_batch(spark: SparkSession, state: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of activation records into the state under ``state``."""
    path = f"{state}/submissions"
    latest_submissions(batch.select(*COUNTED_COLUMNS)).drop("zone_id").write.mode("overwrite").parquet(
        f"{path}/batch={batch_id}")
    new = read_numbered(spark, path, "batch", [batch_id], _SUBMISSIONS)
    earlier = read_numbered(spark, path, "batch", [n for n in finished(spark, path, "batch") if n < batch_id], _SUBMISSIONS)
    old = latest_submissions(earlier.join(new.select("activation_id"), "activation_id", "left_semi"))
    now = latest_submissions(old.select(*COUNTED_COLUMNS).unionByName(new.select(*COUNTED_COLUMNS)))
    gone = count_by_zone_year(old).select("zone_id", "year", (-F.col("activations")).alias("activations"),
                                          (-F.col("late")).alias("late"))
    changes = _total(count_by_zone_year(now).unionByName(gone))
    changes.filter("activations != 0 or late != 0").write.mode("overwrite").parquet(f"{state}/changes/batch={batch_id}")


def start_counts_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                        files_per_batch: int | None = None):
    """Start the counting stream over ``landing``, a folder or a pattern of paths; returns the StreamingQuery."""
    reader = spark.readStream.schema(EMS_ACTIVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, state, batch, batch_id)

    return (reader.parquet(landing).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, state: str) -> DataFrame:
    """Counts after all complete batches."""
    path = f"{state}/changes"
    return _total(read_numbered(spark, path, "batch", finished(spark, path, "batch"), _COUNTS)).filter("activations > 0")


def ems_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed activations through the counter until caught up; return the counts."""
    base = f"{checkpoint_dir(spark)}/ems-counts-{uuid.uuid4().hex}"
    landed = f"{root}/ems_activations.parquet*"  # one file or a folder of parts
    start_counts_stream(spark, landed, f"{base}/state", f"{base}/stream").awaitTermination()
    return read_counts(spark, f"{base}/state")
