"""How streams keep their state."""

import pytest

from foldstats.sources.tables import SCHEMAS
from foldstats.streaming import jobs as streaming


@pytest.mark.parametrize("start", [streaming.start_stream_class_totals, streaming.start_live_confidence_stats])
def test_a_stream_keeps_no_more_parts_of_state_than_there_are_cores(spark, tmp_path, start):
    landing, parts = f"{tmp_path}/landing", "spark.sql.shuffle.partitions"
    files = "SELECT '/data/proteomes/human/output/a_search.tsv' AS path, TIMESTAMP '2024-01-01' AS modification_time, 1L AS length, 'x' AS content"
    spark.sql(files).write.parquet(landing)
    usual, cores = spark.conf.get(parts), spark.sparkContext.defaultParallelism
    spark.conf.set(parts, str(3 * cores))
    try:
        stream = spark.readStream.schema(SCHEMAS["search_files"]).parquet(landing)
        query = start(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == cores
        assert spark.conf.get(parts) == str(3 * cores)
    finally:
        spark.conf.set(parts, usual)
