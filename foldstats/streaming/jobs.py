"""Incremental versions of the intake and annotation jobs (Structured Streaming).

Every job reads a stream of listing or hit-file rows, keeps what it must
remember in Spark's checkpointed state store, and writes through a sink that
tolerates a replayed micro-batch, so a restart from the checkpoint neither
loses nor double-counts a row.

* :func:`start_structure_intake` judges each listed file as it arrives and
  appends every taken file once to a work queue (Parquet file sink, whose
  commit log makes it exactly-once).
* :func:`start_incremental_annotation` keeps each structure's mean pLDDT
  current: state per structure holds the counts of its hit files' versions, and
  every change of a structure is written to a keyed change table.
* :func:`start_stream_class_totals` keeps class totals per dataset: state per
  hit file remembers the labels of its versions, so a newer version
  retracts the older one's counts exactly (integer deltas).
* :func:`start_hourly_output_arrivals` counts distinct file versions per
  dataset and hour; there is no watermark, so late rows still count.
* :func:`start_live_confidence_stats` keeps each dataset's confidence mean and
  spread current, equal to the batch result to the last bit.
* :func:`start_live_search_outputs` keeps a table of the current version of
  every hit file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldstats import layout
from foldstats.functions import paths
from foldstats.operators import exact_stats, listing, outputs
from foldstats.operators import hits as hit_ops
from foldstats.operators.summaries import UNASSIGNED
from foldstats.sources import keyed_tables, sinks

ANNOTATION_SCHEMA = "dataset string, structure_id string, n_hits bigint, mean_plddt double, present boolean"
CLASS_DELTA_SCHEMA = "dataset string, cath_id string, delta bigint, new_files bigint"
HOURLY_SCHEMA = "dataset string, hour timestamp, n_files bigint, n_bytes bigint"
OUTPUT_SCHEMA = "dataset string, structure_id string, path string, modification_time timestamp, length bigint"


def _start(stream: DataFrame, frame_writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start a query on ``stream`` that keeps its state in no more parts than the cluster has cores.

    Each part's store is opened and committed in every micro-batch, however
    little changes in it, so the many parts that suit large joins would take most
    of a stream's time.  The first start fixes their number for the checkpoint.
    """
    writer = frame_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark, parts = stream.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(parts)
    spark.conf.set(parts, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start(path)  # the query keeps a copy of the settings
    finally:
        spark.conf.set(parts, usual)


# Intake


def taken_stream(listing_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Taken structure files of a listing stream, each path once."""
    return listing.list_structures(listing_stream, root).dropDuplicates(["path"])


def start_structure_intake(listing_stream: DataFrame, queue_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Append every taken structure file once to the search work queue at ``queue_dir``."""
    writer = taken_stream(listing_stream, root).writeStream.format("parquet").outputMode("append")
    return _start(listing_stream, writer, checkpoint, available_now, queue_dir)


# Per-structure annotation


def file_contributions(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Per hit-file version: its accepted hit count and pLDDT sum (0 when rejected)."""
    parsed = hit_ops.parse_hit_files(
        hit_stream.select("path", "modification_time", "content")
    )
    accepted = F.col("n_bad") == 0
    total = F.aggregate("hits", F.lit(0.0), lambda acc, h: acc + h["plddt"])
    return parsed.select(
        paths.dataset_of(F.col("path"), root).alias("dataset"),
        paths.structure_id_of_hit_file(F.col("path")).alias("structure_id"),
        "path",
        F.unix_micros("modification_time").alias("mtime"),
        F.when(accepted, F.size("hits")).otherwise(0).cast("bigint").alias("n"),
        F.when(accepted, total).otherwise(0.0).alias("total"),
    )


def _latest(versions: str) -> Column:
    """The latest version of every file in a sorted array of versions."""
    return F.filter(versions, lambda v, i: F.coalesce(F.get(versions, i + 1)["path"] != v["path"], F.lit(True)))


def changed_files(files: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """Per group of ``keys`` that a micro-batch touches: the current version of its files, ``now`` and ``before`` the batch.

    A version is a struct of ``path, mtime`` and ``values``.  The state of a group
    keeps every version with the time of the micro-batch that brought it, which a
    replayed micro-batch repeats.
    """
    version = F.struct("path", "mtime", "arrived", *values)
    groups = files.withColumn("arrived", F.current_timestamp()).groupBy(*keys).agg(F.collect_set(version).alias("versions"))
    groups = groups.select(*keys, F.array_sort("versions").alias("versions"), F.current_timestamp().alias("batch"))
    groups = groups.withColumn("earlier", F.filter("versions", lambda v: v["arrived"] != F.col("batch")))
    return groups.select(*keys, _latest("versions").alias("now"), _latest("earlier").alias("before"))


def annotation_changes(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Stream of per-structure results, one row each time a structure changes."""
    n_hits = F.aggregate("now", F.lit(0).cast("bigint"), lambda acc, f: acc + f["n"])
    total = F.aggregate("now", F.lit(0.0), lambda acc, f: acc + f["total"])
    structures = changed_files(file_contributions(hit_stream, root), ["dataset", "structure_id"], "n", "total")
    return structures.select("dataset", "structure_id", n_hits.alias("n_hits"), total.alias("total")).select(
        "dataset", "structure_id", "n_hits",
        F.when(F.col("n_hits") > 0, F.col("total") / F.col("n_hits")).alias("mean_plddt"), (F.col("n_hits") > 0).alias("present"),
    )


def start_incremental_annotation(hit_stream: DataFrame, table_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Keep the per-structure annotation table at ``table_dir`` current."""
    writer = annotation_changes(hit_stream, root).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: sinks.append_changes(batch, batch_id, table_dir)
    )
    return _start(hit_stream, writer, checkpoint, available_now)


def read_annotation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-structure results: ``dataset, structure_id, n_hits, mean_plddt``."""
    rows = sinks.current_rows(spark, table_dir, ANNOTATION_SCHEMA, ["dataset", "structure_id"], "present")
    return rows.drop("present")


# Class totals with retraction


def file_labels(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Per hit-file version: the labels of its accepted hits (empty when rejected)."""
    parsed = hit_ops.parse_hit_files(hit_stream.select("path", "modification_time", "content"))
    labels = F.transform("hits", lambda h: h["cath_id"])
    return parsed.select(
        paths.dataset_of(F.col("path"), root).alias("dataset"),
        "path",
        F.unix_micros("modification_time").alias("mtime"),
        F.when(F.col("n_bad") == 0, labels).otherwise(F.array().cast("array<string>")).alias("labels"),
    )


def class_total_deltas(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Stream of class-count deltas: a newer file version retracts its predecessor.

    A file's first version also gives a row without a class, which counts the file.
    """
    def counted(versions: str, delta: int) -> Column:
        labels = F.flatten(F.transform(versions, lambda f: f["labels"]))
        return F.transform(labels, lambda label: F.struct(label.alias("cath_id"), F.lit(delta).cast("bigint").alias("delta"), F.lit(0).cast("bigint").alias("new_files")))

    new_file = F.struct(F.lit(None).cast("string").alias("cath_id"), F.lit(0).cast("bigint").alias("delta"), F.lit(1).cast("bigint").alias("new_files"))
    first = F.filter(F.array(new_file), lambda _: F.size("before") == 0)
    files = changed_files(file_labels(hit_stream, root), ["dataset", "path"], "labels")
    return files.select("dataset", F.inline(F.concat(counted("before", -1), counted("now", 1), first)))


def _store_deltas(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    summed = batch.groupBy("dataset", "cath_id").agg(
        F.sum("delta").alias("delta"), F.sum("new_files").alias("new_files")
    ).where("delta != 0 OR new_files != 0")
    sinks.append_changes(summed, batch_id, table_dir)


def start_stream_class_totals(hit_stream: DataFrame, table_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Keep per-dataset class totals at ``table_dir`` current."""
    writer = class_total_deltas(hit_stream, root).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _store_deltas(batch, batch_id, table_dir)
    )
    return _start(hit_stream, writer, checkpoint, available_now)


def read_class_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current class totals; every dataset with a current hit file has its UNASSIGNED row."""
    changes = sinks.read_changes(spark, table_dir, CLASS_DELTA_SCHEMA)
    totals = (
        changes.filter(F.col("cath_id").isNotNull())
        .groupBy("dataset", "cath_id")
        .agg(F.sum("delta").cast("bigint").alias("hit_count"))
        .filter(F.col("hit_count") != 0)
    )
    datasets = changes.groupBy("dataset").agg(F.sum("new_files").alias("files")).filter(F.col("files") > 0)
    zeros = datasets.select("dataset", F.lit(UNASSIGNED).alias("cath_id"), F.lit(0).cast("bigint").alias("hit_count"))
    return (
        totals.unionByName(zeros)
        .groupBy("dataset", "cath_id")
        .agg(F.sum("hit_count").cast("bigint").alias("hit_count"))
    )


# Hourly arrivals


def hourly_arrivals(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Distinct hit-file versions and bytes per dataset and UTC hour."""
    versions = hit_stream.select("path", "modification_time", "length").dropDuplicates(
        ["path", "modification_time"]
    )
    return versions.groupBy(
        paths.dataset_of(F.col("path"), root).alias("dataset"),
        F.date_trunc("hour", "modification_time").alias("hour"),
    ).agg(F.count("*").alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes"))


def start_hourly_output_arrivals(hit_stream: DataFrame, table_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly arrival counts at ``table_dir`` current."""
    writer = hourly_arrivals(hit_stream, root).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: sinks.append_changes(batch, batch_id, table_dir)
    )
    return _start(hit_stream, writer, checkpoint, available_now)


def read_hourly_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current hourly arrival counts."""
    return sinks.current_rows(spark, table_dir, HOURLY_SCHEMA, ["dataset", "hour"])


# Confidence statistics per dataset


def file_scores(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Per hit-file version: the pLDDT values of its accepted hits (none when rejected)."""
    parsed = hit_ops.parse_hit_files(hit_stream.select("path", "modification_time", "content"))
    scores = F.transform("hits", lambda h: h["plddt"])
    return parsed.select(
        paths.dataset_of(F.col("path"), root).alias("dataset"),
        paths.structure_id_of_hit_file(F.col("path")).alias("structure_id"),
        "path",
        F.unix_micros("modification_time").alias("mtime"),
        F.when(F.col("n_bad") == 0, scores).otherwise(F.array().cast("array<double>")).alias("scores"),
    )


def mean_changes(hit_stream: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Stream of structure means ``before`` and ``after`` a change, as text; a structure's first file always gives a row."""
    structures = changed_files(file_scores(hit_stream, root), ["dataset", "structure_id"], "scores")
    before, after = (F.flatten(F.transform(versions, lambda f: f["scores"])) for versions in ("before", "now"))
    return exact_stats.structure_means(structures.select("dataset", before.alias("before"), after.alias("after")))


def _merge_stats(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    keyed_tables.merge_rows(
        exact_stats.change_moments(batch), table_dir, batch_id, "dataset",
        exact_stats.merge_moments, exact_stats.STATS_SCHEMA,
    )


def start_live_confidence_stats(hit_stream: DataFrame, table_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Keep one row of confidence statistics per dataset at ``table_dir`` current."""
    writer = mean_changes(hit_stream, root).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _merge_stats(batch, batch_id, table_dir)
    )
    return _start(hit_stream, writer, checkpoint, available_now)


def read_confidence_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``dataset, n_structures, mean_plddt, std_plddt``."""
    return exact_stats.confidence_columns(keyed_tables.read_rows(spark, table_dir, exact_stats.STATS_SCHEMA))


# Current version of every hit file


def merge_search_outputs(search_files: DataFrame, merge_id: int, table_dir: str, root: str = layout.DEFAULT_ROOT) -> None:
    """Merge hit-file versions into the table: newer ones replace, late older ones change nothing."""
    versions = outputs.current_search_outputs(search_files, root)
    keyed_tables.merge_rows(
        versions, table_dir, merge_id, "path", lambda rows: outputs.current_search_outputs(rows, root)
    )


def start_live_search_outputs(hit_stream: DataFrame, table_dir: str, checkpoint: str, root: str = layout.DEFAULT_ROOT, available_now: bool = True) -> StreamingQuery:
    """Keep the current-version table of hit files at ``table_dir`` up to date."""
    writer = hit_stream.select("path", "modification_time", "length").writeStream.foreachBatch(
        lambda batch, batch_id: merge_search_outputs(batch, batch_id, table_dir, root)
    )
    return _start(hit_stream, writer, checkpoint, available_now)


def read_search_outputs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current version of every hit file merged so far."""
    return keyed_tables.read_rows(spark, table_dir, OUTPUT_SCHEMA)
