"""Finishing an annotation run that was stopped.

What is left to do follows from the store alone: structure files whose last
attempt failed, that have no output, or an output older than themselves.  Their
ids are searched in waves.  After each wave the hit files and reports are put in
place, and only then is the wave entered in the landing table, one row for each
id with its hit file and its attempts.  A row is complete in itself, so the table
is right at whatever moment a run stops.  A restarted run reads the store together with the
landing table and finds just the unfinished ids on its list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.functions import paths, text
from foldstats.operators import hits as hit_ops
from foldstats.operators import outputs, runs, search, summaries
from foldstats.operators.reports import render_reports
from foldstats.plans.jobs import Store
from foldstats.session import new_run_dir
from foldstats.sources import sinks
from foldstats.sources import tables as t

IDS_PER_WAVE = 200_000
LANDED = (
    "dataset string, structure_id string, path string, modification_time timestamp, content string, "
    "attempts array<struct<run_id: bigint, path: string, dataset: string, started_at: timestamp, finished_at: timestamp, exit_code: int>>"
)
ID = ["dataset", "structure_id"]
HIT_FILE_HEADER = "query\tchopping\tconf\tplddt\tlen\trank\ttarget\tcosine\tq_len\tt_len\tali_len\tseq_id\tq_tm\tt_tm\trmsd\tmetadata"


class ResumedStore(Store):
    """A store with what restarted runs have landed below ``run_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_dir: str, root: str = layout.DEFAULT_ROOT):
        super().__init__(spark, tables_dir, root)
        self.landing = f"{run_dir.rstrip('/')}/landed"
        spark.createDataFrame([], LANDED).write.mode("append").parquet(self.landing)  # makes the table

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(self.landing)

    def search_files(self) -> DataFrame:
        return super().search_files().unionByName(self.landed().select(
            "path", "modification_time", F.octet_length("content").cast("bigint").alias("length"), "content"))

    def outputs(self) -> DataFrame:
        return self._memo("outputs", lambda: outputs.current_search_outputs(self.search_files(), self.root))

    def tool_runs(self) -> DataFrame:
        return super().tool_runs().unionByName(self.landed().select(F.inline("attempts")))

    def worklist(self) -> DataFrame:
        """``dataset, structure_id, path, reason`` of the files to search again."""
        return runs.resume_after_stop(self.status(), self.taken(), self.outputs(), self.root)


def search_embeddings(store: Store, ids: DataFrame) -> DataFrame:
    """Hits of the domains of ``ids``: each domain with its nearest library entry, if it can be searched and has a pLDDT."""
    domains = store.read(t.DOMAIN_EMBEDDINGS).where("plddt is not null").join(ids, ID, "left_semi")
    library = store.read(t.LIBRARY_DOMAINS, "target_id", "cath_id", "embedding")
    return search.search_library(domains, library, k=1, carry=(*ID, "domain_no", "chopping", "plddt"))


def hit_file_texts(ids: DataFrame, hits: DataFrame) -> DataFrame:
    """``dataset, structure_id, content``: the hit file of each of ``ids``, with the header alone if it has no hits."""
    fields = {
        "query": F.concat_ws("_d", "structure_id", "domain_no"), "chopping": F.col("chopping"), "plddt": text.float_text(F.col("plddt")),
        "rank": F.col("rank"), "target": F.col("target_id"), "cosine": F.col("score"),
        "metadata": F.to_json(F.struct(F.col("cath_id").alias(hit_ops.LABEL_KEY)), {"ignoreNullFields": "false"}),
    }
    line = F.concat_ws("\t", *[F.coalesce(fields[name].cast("string"), F.lit("")) if name in fields else F.lit("") for name in HIT_FILE_HEADER.split("\t")])
    lines = hits.groupBy(*ID).agg(F.sort_array(F.collect_list(F.struct("domain_no", "query_id", line.alias("line")))).alias("lines"))
    body = F.transform(F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)), lambda row: F.concat(row["line"], F.lit("\n")))
    return ids.join(lines, ID, "left").select(*ID, F.concat(F.lit(HIT_FILE_HEADER + "\n"), F.array_join(body, "")).alias("content"))


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_do(store: ResumedStore) -> DataFrame:
    """One row per id to search: its files on the list, and the latest time that the store knows for it."""
    times = store.taken().join(store.latest_attempts().select("path", "started_at"), "path", "left").groupBy(*ID).agg(
        F.greatest(F.max("modification_time"), F.max("started_at")).alias("known_until"))
    files = store.worklist().groupBy(*ID).agg(F.sort_array(F.collect_list("path")).alias("files"))  # files that share an id are few
    return files.join(times, ID)


def _land(store: ResumedStore, wave: DataFrame, hits: DataFrame, base: str) -> None:
    last_run = store.tool_runs().agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("last_run"))
    # New output is newer than all that is known of its id, even if the clock of this cluster is slow.
    now = F.greatest(F.current_timestamp(), F.col("known_until") + F.expr("interval 1 microsecond"))
    numbered = (
        wave.join(F.broadcast(last_run))  # one row
        .select(*ID, now.alias("now"), "last_run", F.explode("files").alias("file"))
        .withColumn("run_id", F.col("last_run") + 1 + F.monotonically_increasing_id())
        .groupBy(*ID, "now").agg(F.collect_list(F.struct(
            "run_id", F.col("file").alias("path"), "dataset", F.col("now").alias("started_at"), F.col("now").alias("finished_at"),
            F.lit(0).alias("exit_code"))).alias("attempts"))
    )
    rows = _saved(
        hit_file_texts(wave.select(*ID), hits).join(numbered, ID).select(
            *ID, paths.output_path(store.root, F.col("dataset"), F.col("structure_id")).alias("path"),
            F.col("now").alias("modification_time"), "content", "attempts"), "search-wave")
    sinks.write_text_files(rows, "path", "content", base)
    accepted = hit_ops.accepted_hits(hit_ops.parse_hit_files(rows.drop("attempts")))
    sinks.write_reports(render_reports(summaries.structure_mean_plddt(accepted), summaries.structure_class_counts(accepted), store.root), base)
    rows.write.mode("append").parquet(store.landing)


def finish_run(
    spark: SparkSession, tables_dir: str, run_dir: str,
    search_ids: Callable[[Store, DataFrame], DataFrame] = search_embeddings,
    ids_per_wave: int = IDS_PER_WAVE, root: str = layout.DEFAULT_ROOT,
) -> DataFrame:
    """Search what a stopped run has left open, and give the outcome of every taken structure file.

    ``search_ids`` finds the hits of a table of ids.  Hit files and reports are
    written below ``<run_dir>/store`` under the paths they have in the store;
    ``run_dir`` must be storage that all executors reach.  Called again with the
    same ``run_dir``, after a stop at any point, it goes on with what is still
    unfinished; ``searched`` marks the files of all ids landed there.
    """
    store = ResumedStore(spark, tables_dir, run_dir, root)
    todo = _saved(_to_do(store), "search-list")
    waves = -(-todo.count() // ids_per_wave)
    for k in range(waves):
        wave = todo.where(F.pmod(F.xxhash64(*ID), F.lit(waves)) == k)
        _land(store, wave, search_ids(store, wave.select(*ID)), f"{run_dir.rstrip('/')}/store")
    done = ResumedStore(spark, tables_dir, run_dir, root)
    searched = done.landed().select(*ID, F.lit(True).alias("searched")).distinct()
    classes = done.hits().groupBy(*ID).agg(F.array_sort(F.collect_set("cath_id")).alias("classes"))
    return done.status().join(searched, ID, "left").join(classes, ID, "left").select(
        *ID, "path", F.coalesce("searched", F.lit(False)).alias("searched"), "status", "n_hits", "mean_plddt",
        F.when(F.col("status") == "ok", F.col("classes")).alias("classes"))


def finish_interrupted_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the store's run in a new folder below the shared one."""
    return finish_run(spark, tables_dir, new_run_dir(spark, "finished-run"))
