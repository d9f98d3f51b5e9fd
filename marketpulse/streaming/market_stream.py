"""Keep combined_metrics current from landed bars read as a stream.

The landing folder is read with Structured Streaming's file source, oldest
file first. Each micro-batch is merged into the versioned table store through
``foreachBatch``, as the next version after the newest, so a stream can take over a
store that batch runs filled, and they can go on after it. The stream's checkpoint makes
sure no landed file is lost; a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpulse import schemas
from marketpulse.plans.incremental import merge_bars
from marketpulse.plans.store import TableStore
from marketpulse.sources.landing import DEFAULT_START_DATE, landed_bars


def start_market_stream(
    spark: SparkSession,
    landing_path: str,
    watchlist: DataFrame,
    sentiment: DataFrame,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    start_date: str | dt.date = DEFAULT_START_DATE,
    format: str = "parquet",
    available_now: bool = True,
    keep_versions: int = 10,
) -> StreamingQuery:
    """Start the stream of landed bar files into the table store.

    ``watchlist`` and ``sentiment`` are static inputs. With ``available_now``
    the stream processes every file present and stops; otherwise it runs until
    stopped. Of the versions that the stream writes, those behind the newest ``keep_versions``
    are removed. The files must land in the order of their bars' ``landed_at``, from which a later
    batch run goes on.
    """
    reader = spark.readStream.schema(schemas.LANDED_BARS).format(format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    stream = reader.load(landing_path)
    store = TableStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        base = store.current()
        wanted = None if base else watchlist.select("symbol").where("symbol IS NOT NULL").distinct()
        latest = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        seen = base.watermark_micros if base else None
        merge_bars(store, landed_bars(batch, watchlist, start_date), sentiment, None, max(filter(None, (latest, seen)), default=None), wanted)
        store.remove_outdated(keep_versions)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
