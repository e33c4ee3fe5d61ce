"""Readers of the annotation store's tables.

Each table is one Parquet dataset named after it inside a tables folder.
The readers select only the columns a job uses, so the scan reads just those
columns (Parquet column pruning), and give them their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STRUCTURE_FILES = "structure_files"
TOOL_RUNS = "tool_runs"
SEARCH_FILES = "search_files"
REPORT_FILES = "report_files"
CIF_FILES = "cif_files"
DOMAIN_EMBEDDINGS = "domain_embeddings"
LIBRARY_DOMAINS = "library_domains"
STRUCTURE_LENGTHS = "structure_lengths"
CHAIN_SEGMENTS = "chain_segments"

# Declared column types of each table.
SCHEMAS = {
    STRUCTURE_FILES: "path string, dataset string, modification_time timestamp, length bigint",
    TOOL_RUNS: (
        "run_id bigint, path string, dataset string, attempt int, host string, "
        "started_at timestamp, finished_at timestamp, exit_code int, stderr string"
    ),
    SEARCH_FILES: "path string, modification_time timestamp, length bigint, content string",
    REPORT_FILES: "path string, dataset string, modification_time timestamp, content string",
    CIF_FILES: "path string, dataset string, content string",
    DOMAIN_EMBEDDINGS: (
        "query_id bigint, dataset string, structure_id string, domain_no int, "
        "chopping string, plddt double, embedding array<float>"
    ),
    LIBRARY_DOMAINS: (
        "target_id bigint, domain_name string, cath_id string, n_residues int, "
        "embedding array<float>"
    ),
    STRUCTURE_LENGTHS: "structure_id string, dataset string, n_residues int",
    CHAIN_SEGMENTS: (
        "segment_id bigint, dataset string, structure_id string, first_residue int, "
        "last_residue int, embedding array<float>"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
