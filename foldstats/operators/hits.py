"""Hit-file parsing: lines, typed hit rows, rejected files and accepted hits.

A hit file is tab-separated text: a header line that is never read, then one
row per domain hit with at least 16 fields.  Field 3 (0-based) is the pLDDT
score, field 15 a JSON object whose ``cath`` key holds the class label.  One
bad data line makes the whole file contribute nothing, because dropping only
that line would silently change the structure's mean.

Each file is parsed inside its own row: its text is split into an array of
lines and every line is typed with higher-order functions.  The per-file
checks (line count, any bad line, first bad line) are then plain array
expressions, so after :func:`~foldstats.operators.outputs.current_versions`
no further shuffle is needed to judge a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstats.functions import text
from foldstats.functions.rows import explode_where, select_where

SCORE_FIELD = 3
META_FIELD = 15
MIN_FIELDS = 16
LABEL_KEY = "cath"
NULL_LABEL = "None"

CHOPPING_FIELD = 1

# One tab-separated field with CSV quoting: a field opening with '"' runs to
# its closing quote, '""' inside standing for one quote; text after the closing
# quote still belongs to the field.  The repetition is possessive, so that long
# fields need no stack.
_FIELD = '\\t("(?:[^"]|"")*+"[^\\t]*|[^\\t]*)'
_QUOTED = '^"((?:[^"]|"")*+)"([^\\t]*)\\z'
_JSON_SPACE = "[ \\t\\n\\r]"


def split_fields(line: Column) -> Column:
    """Split one line into its tab-separated, CSV-quoted fields."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove CSV quotes from a quoted field and undouble inner quotes."""
    inner, rest = (F.regexp_extract(field, _QUOTED, group) for group in (1, 2))
    return F.when(field.rlike(_QUOTED), F.concat(F.regexp_replace(inner, '""', '"'), rest)).otherwise(field)


def _stage(column: str, build) -> Column:
    """Rebuild every element of an array-of-structs column with ``build``."""
    return F.transform(F.col(column), build)


def _split(line: Column, i: Column) -> Column:
    return F.struct((i + 2).cast("int").alias("line_no"), split_fields(line).alias("fields"))


def _pick(x: Column) -> Column:
    return F.struct(
        x["line_no"].alias("line_no"),
        (F.size(x["fields"]) >= MIN_FIELDS).alias("enough"),
        text.py_strip(unquote(F.get(x["fields"], SCORE_FIELD))).alias("score"),
        unquote(F.get(x["fields"], META_FIELD)).alias("meta"),
        unquote(F.get(x["fields"], CHOPPING_FIELD)).alias("chopping"),
    )


def _decode(x: Column) -> Column:
    return F.struct(
        x["line_no"].alias("line_no"),
        x["enough"].alias("enough"),
        x["score"].alias("score"),
        F.regexp_replace(x["meta"], f"^{_JSON_SPACE}+|{_JSON_SPACE}+\\z", "").alias("body"),
        F.try_parse_json(x["meta"]).alias("json"),
        # The JSON reader stops at the end of the first value.  Text after it
        # cannot close both a list and an object around the value.
        (F.try_parse_json(F.concat(F.lit("["), x["meta"], F.lit("]"))).isNotNull()
         & F.try_parse_json(F.concat(F.lit('{"v":'), x["meta"], F.lit("}"))).isNotNull()).alias("single"),
        x["chopping"].alias("chopping"),
    )


def _judge(x: Column) -> Column:
    label_type = F.schema_of_variant(F.try_variant_get(x["json"], f"$.{LABEL_KEY}", "variant"))
    good = (
        x["enough"]
        & text.is_number(x["score"])
        & x["single"]
        & x["body"].startswith("{")
        & x["body"].endswith("}")
        & F.schema_of_variant(x["json"]).startswith("OBJECT")
        & label_type.isin("STRING", "VOID")
    )
    return F.struct(
        x["line_no"].alias("line_no"),
        x["score"].alias("score"),
        x["json"].alias("json"),
        F.coalesce(good, F.lit(False)).alias("good"),
        x["chopping"].alias("chopping"),
    )


def _type(x: Column) -> Column:
    label = F.coalesce(F.try_variant_get(x["json"], f"$.{LABEL_KEY}", "string"), F.lit(NULL_LABEL))
    return F.struct(
        x["line_no"].alias("line_no"),
        F.when(x["good"], text.to_double(x["score"])).alias("plddt"),
        F.when(x["good"], label).alias("cath_id"),
        (~x["good"]).alias("error"),
        x["chopping"].alias("chopping"),
    )


def parse_hit_files(files: DataFrame) -> DataFrame:
    """Parse every file of ``files`` (needs ``path`` and ``content``) inside its row.

    Adds ``n_lines``, ``has_hits`` (more than the header line), ``hits``
    (``array<struct<line_no, plddt, cath_id, error, chopping>>`` for lines 2 onward),
    ``n_bad``, ``n_good``, ``first_bad_line``, and ``file_hits`` /
    ``file_plddt_sum`` (hit rows and their pLDDT sum, used when the file is
    accepted); drops ``content``.  Each
    step rebuilds the line array once, so every line is split and its JSON
    parsed a single time.
    """
    lines = text.split_lines(F.col("content"))
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size(F.col("_lines")) - 1, F.lit(0)))
    bad = F.filter(F.col("hits"), lambda h: h["error"])
    return (
        files.withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("int"))
        .withColumn("has_hits", F.col("n_lines") > 1)
        .withColumn("_h", F.transform(data, _split))
        .withColumn("_h", _stage("_h", _pick))
        .withColumn("_h", _stage("_h", _decode))
        .withColumn("_h", _stage("_h", _judge))
        .withColumn("hits", _stage("_h", _type))
        .withColumn("n_bad", F.size(bad).cast("bigint"))
        .withColumn("n_good", (F.size("hits") - F.col("n_bad")).cast("bigint"))
        .withColumn("first_bad_line", F.array_min(F.transform(bad, lambda h: h["line_no"])))
        .withColumn("file_hits", F.size("hits").cast("bigint"))
        .withColumn("file_plddt_sum", F.aggregate("hits", F.lit(0.0), lambda acc, h: acc + h["plddt"]))
        .drop("content", "_lines", "_h")
    )


def hit_file_lines(files: DataFrame) -> DataFrame:
    """Numbered physical lines of each file (``path``, ``line_no`` from 1, ``line``)."""
    return files.select(
        "path", F.posexplode(text.split_lines(F.col("content"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def validate_hit_files(parsed: DataFrame) -> DataFrame:
    """Which files hold anything beyond the header line."""
    return parsed.select("dataset", "structure_id", "path", "n_lines", "has_hits")


def parse_hit_rows(parsed: DataFrame) -> DataFrame:
    """Every data line typed into a pLDDT score and class label, bad lines marked."""
    return parsed.select("path", F.inline("hits")).select(
        "path", "line_no", "plddt", "cath_id", "error"
    )


def rejected_hit_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one bad data line; they contribute nothing."""
    return select_where(
        parsed, F.col("n_bad") > 0,
        "dataset", "structure_id", "path", "first_bad_line", "n_bad", "n_good",
    )


def accepted_hits(parsed: DataFrame) -> DataFrame:
    """Hit rows of files with no bad line: the central table of the annotation."""
    return explode_where(parsed, F.col("n_bad") == 0, "hits", "dataset", "structure_id", "path").select(
        "dataset", "structure_id", "path", "line_no", "plddt", "cath_id"
    )


def implausible_plddt_scores(hits: DataFrame) -> DataFrame:
    """Accepted hits whose pLDDT is not a finite number between 0 and 100."""
    p = F.col("plddt")
    bad = F.isnan(p) | (p == float("inf")) | (p == float("-inf")) | (p < 0) | (p > 100)
    return hits.filter(bad).select("dataset", "structure_id", "path", "line_no", "plddt")
