"""Zone reports kept current as monthly trip files arrive."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright import storage
from tripwright.datasets import GREEN, MONTH_COLUMN, DatasetSpec
from tripwright.operators.tips import max_tip_from_zone
from tripwright.operators.zones import label_trips, with_dropoff_zone, zone_id_for_name
from tripwright.plans.zone_reports import LABELLED_YELLOW_COLUMNS, ZONE_TIP_COLUMNS
from tripwright.sinks.lake import register_external_table
from tripwright.streaming.ingest import (
    file_schema,
    monthly_file_stream,
    read_month_partitioned,
    run_until_caught_up,
)


def streaming_trips_with_zones(
    spark: SparkSession,
    spec: DatasetSpec,
    watch: str,
    zones: DataFrame,
    target: str,
    checkpoint: str,
    *,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Label trips with both zones as monthly files arrive and append them to ``target``.

    A stream-static join against the fixed zone table (broadcast after a size check), so
    each batch is a map-only pass over its new files.
    """
    trips = monthly_file_stream(spark, spec, watch, max_files_per_batch=max_files_per_batch)
    columns = LABELLED_YELLOW_COLUMNS + [MONTH_COLUMN]
    labelled = label_trips(trips, zones).select(*columns)
    query = (
        labelled.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(MONTH_COLUMN)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_month_partitioned(spark, target, columns)


TIP_COLUMNS = T.StructType(
    [
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("PULocationID", T.LongType(), True),
        T.StructField("DOLocationID", T.LongType(), True),
    ]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("PULocationID", T.LongType(), True),
        T.StructField("DOLocationID", T.LongType(), True),
    ]
)


# A batch that finds this many parts of the candidates joins them into one.
PARTS_BEFORE_COMPACTION = 16


@dataclass(frozen=True)
class _State:
    """After a batch: the zone's highest tip so far, and the folders that hold the candidates."""

    top: float | None
    parts: list[str]


def _record(state: str, batch_id: int) -> str:
    return storage.join(state, "batches", f"{batch_id:012d}.json")


def _state_before(spark: SparkSession, state: str, batch_id: int) -> _State:
    """The state that the newest earlier batch left."""
    names = [name for name in storage.child_names(spark, storage.join(state, "batches")) if name.endswith(".json") and int(name[:-5]) < batch_id]
    return _State(**json.loads(storage.read_text(spark, storage.join(state, "batches", max(names))))) if names else _State(None, [])


def streaming_zone_max_tip_trips(
    spark: SparkSession,
    watch: str,
    zones: DataFrame,
    zone_name: str,
    state: str,
    checkpoint: str,
    result_table: str,
    *,
    spec: DatasetSpec = GREEN,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Keep "every trip whose tip equals one pickup zone's highest tip" current.

    Rows only arrive, so the zone's maximum only grows and a trip with a lower tip can never
    match again.  Candidates are therefore the trips whose tip is at least the current maximum (all
    trips until the zone has one).  Each batch writes only its own, as one more part.  When the
    maximum has grown or there are many parts, those that still count are joined into one.  A small
    record per batch names the maximum and the parts; a batch that comes again finds it and changes
    nothing.  Parts that this run wrote and no longer needs are removed.
    """
    zone_id = zone_id_for_name(zones, zone_name)
    work = storage.Workspace(spark, "parts", within=state)
    tip_schema = T.StructType(
        [f for f in file_schema(spec).fields if f.name in TIP_COLUMNS.fieldNames()]
    )

    def write_part(trips: DataFrame, name: str) -> str:
        work.store(trips, name)
        return storage.join(work.folder, name)

    def update(batch: DataFrame, batch_id: int) -> None:
        before = _state_before(spark, state, batch_id + 1 if storage.exists(spark, _record(state, batch_id)) else batch_id)
        if not storage.exists(spark, _record(state, batch_id)):
            arrived = batch.select(*TIP_COLUMNS.fieldNames()).where(F.col("tip_amount").isNotNull() if zone_id is not None else F.lit(False))
            if before.top is not None:
                arrived = arrived.where(F.col("tip_amount") >= F.lit(before.top))
            parts = [*before.parts, write_part(arrived, f"batch-{batch_id}")]
            newest = max_tip_from_zone(spark.read.schema(TIP_COLUMNS).parquet(parts[-1]), zone_id)
            top = before.top if newest is None else newest
            if top != before.top or len(parts) > PARTS_BEFORE_COMPACTION:
                kept = spark.read.schema(TIP_COLUMNS).parquet(*parts)
                joined = write_part(kept if top is None else kept.where(F.col("tip_amount") >= F.lit(top)), f"joined-{batch_id}")
                work.drop(*(part.rsplit("/", 1)[-1] for part in parts if part.startswith(work.folder)))
                parts = [joined]
            before = _State(top, parts)
            storage.write_new_text(spark, _record(state, batch_id), json.dumps(asdict(before)))
        matching = spark.read.schema(TIP_COLUMNS).parquet(*before.parts).where(F.col("tip_amount") == F.lit(before.top).cast("double"))
        folder = storage.join(work.folder, f"result-{batch_id}")
        with_dropoff_zone(matching, zones).select(*ZONE_TIP_COLUMNS).write.parquet(folder)
        register_external_table(spark, result_table, folder, partitioned=False, schema=RESULT_SCHEMA)

    trips = monthly_file_stream(
        spark, spec, watch, schema=tip_schema, max_files_per_batch=max_files_per_batch
    )
    query = (
        trips.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.table(result_table)
