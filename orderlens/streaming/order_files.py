"""Loading order dump files from a folder as they arrive.

Each file is loaded once, however often the job is stopped and started: Spark's
checkpoint records which files a batch holds, and a batch that runs again replaces its own
output. Rejected lines are set aside with their file, position and reason. Prices are
32-bit floats, read straight from the text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import trim_ws
from ..schemas import FLOAT_ORDERS, ORDER_COLUMNS, ORDER_KEY
from ..sources.text_files import landing_text_lines, with_line_numbers, with_rows
from ..sources.dump_lines import classify_lines
from . import batches

QUARANTINED_LINES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())])

#: A batch's ids start at its number times this, so no two batches share an id.
BATCH_IDS = 1 << 40


def parsed_lines(lines: DataFrame) -> DataFrame:
    """(line, path, split_start, ...) -> each line's order, its place, and why it is rejected.

    Which lines are headers is known only once lines are numbered, so all are parsed.
    """
    parsed = classify_lines(with_rows(lines).withColumn("line_no", F.lit(0).cast("long")))
    price = F.when(F.col("price").isNotNull(), trim_ws(F.col("f.price")).cast("float"))
    return parsed.select("path", "split_start", "row", "skipped", "reason",
                         *[price.alias(c) if c == "price" else c for c in ORDER_KEY])


def _without_repeats(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*ORDER_KEY).agg(F.max("id").alias("id")).select(*ORDER_COLUMNS)


def load_arrived_files(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 10_000) -> None:
    """Load the files of ``folder`` that no earlier run has loaded."""
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = with_line_numbers(parsed).where((F.col("line_no") > 1) & ~F.col("skipped"))
            rejected = lines.where(F.col("reason").isNotNull()).select(*QUARANTINED_LINES.fieldNames())
            batches.write_batch(rejected, out_dir, "quarantine", batch_id)
            orders = lines.where(F.col("reason").isNull()).withColumn("id", F.col("position") + batch_id * BATCH_IDS)
            batches.write_batch(_without_repeats(orders), out_dir, "orders", batch_id)
        finally:
            parsed.unpersist()

    stream = landing_text_lines(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)
    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def loaded_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders of all loaded files, one for each group of equal ones."""
    loaded = batches.read_batches(spark, out_dir, "orders", FLOAT_ORDERS)
    return spark.createDataFrame([], FLOAT_ORDERS) if loaded is None else _without_repeats(loaded)


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines of all loaded files: path, line_no, reason."""
    rejected = batches.read_batches(spark, out_dir, "quarantine", QUARANTINED_LINES)
    return spark.createDataFrame([], QUARANTINED_LINES) if rejected is None else rejected.select(*QUARANTINED_LINES.fieldNames())
