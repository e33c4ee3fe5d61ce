"""mmCIF model files: the atom table and fixed-column PDB coordinate records.

Each model file is one row.  Its ``_atom_site`` loop (``loop_``, the tag
lines in the file's own order, then blank-separated values up to a line
starting with '#', ``loop_`` or '_') is decoded inside the row with
higher-order functions: the value stream is cut into rows of one value per
tag and every field is looked up by tag name.  Whether a file converts
depends only on its own atoms, so conversion needs no shuffle either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstats.functions import text
from foldstats.functions.rows import spread

TAG_PREFIX = "_atom_site."
RECORDS = ("ATOM", "HETATM")
MISSING = ("?", ".")

# Loop value: a quoted string closed by its quote before a blank or the end,
# or a run of non-blank characters.
_TOKEN = "'.*?'(?=\\s|\\z)|\".*?\"(?=\\s|\\z)|\\S+"

# Atom-table column -> (mmCIF tag, Spark type).
ATOM_FIELDS = [
    ("serial", "id", "int"),
    ("atom", "label_atom_id", "string"),
    ("residue", "label_comp_id", "string"),
    ("chain", "auth_asym_id", "string"),
    ("residue_no", "auth_seq_id", "int"),
    ("x", "Cartn_x", "double"),
    ("y", "Cartn_y", "double"),
    ("z", "Cartn_z", "double"),
    ("occupancy", "occupancy", "double"),
    ("b_factor", "B_iso_or_equiv", "double"),
    ("element", "type_symbol", "string"),
]

# Value limits of the fixed PDB columns: (column, lowest, highest).
NUMBER_LIMITS = [
    ("serial", -9999, 99999),
    ("residue_no", -999, 9999),
    ("x", -999.999, 9999.999),
    ("y", -999.999, 9999.999),
    ("z", -999.999, 9999.999),
    ("occupancy", -99.99, 999.99),
    ("b_factor", -99.99, 999.99),
]
# Widest text each fixed PDB column holds.
TEXT_LIMITS = [("atom", 4), ("residue", 3), ("chain", 1), ("element", 2)]


def _unquote(token: Column) -> Column:
    quoted = token.rlike("^'.*'\\z|^\".*\"\\z") & (F.length(token) >= 2)
    value = F.when(quoted, token.substr(F.lit(2), F.length(token) - 2)).otherwise(token)
    return F.when(token.isin(*MISSING) & ~quoted, F.lit(None)).otherwise(value)


def _with_loop_parts(files: DataFrame) -> DataFrame:
    """Add ``_names`` (tag names) and ``_tokens`` (values) of each file's first atom loop.

    Every step is its own column so that later steps refer to it by name.
    """
    lines = F.col("_lines")
    starts = F.transform(
        lines,
        lambda line, i: F.ltrim(line).startswith(TAG_PREFIX)
        & (i > 0)
        & (F.trim(F.get(lines, i - 1)) == "loop_"),
    )
    not_tag = F.transform(F.col("_after"), lambda line: ~F.ltrim(line).startswith(TAG_PREFIX))
    stop_line = F.transform(F.col("_rest"), lambda line: line.rlike("^(#|loop_|_)"))
    empty = F.array().cast("array<string>")
    return (
        files.withColumn("_first_tag", F.array_position(starts, True).cast("int"))
        .withColumn("_after", F.slice(lines, F.greatest(F.col("_first_tag"), F.lit(1)), F.size(lines) + 1))
        .withColumn("_tag_end", F.array_position(not_tag, True).cast("int"))
        .withColumn(
            "_n_tags",
            F.when(F.col("_first_tag") == 0, 0)
            .when(F.col("_tag_end") == 0, F.size("_after"))
            .otherwise(F.col("_tag_end") - 1),
        )
        .withColumn(
            "_names",
            F.transform(
                F.slice("_after", 1, F.col("_n_tags")),
                lambda line: F.regexp_extract(line, "^\\s*_atom_site\\.(\\S+)", 1),
            ),
        )
        .withColumn("_rest", F.slice("_after", F.col("_n_tags") + 1, F.size(lines) + 1))
        .withColumn("_stop", F.array_position(stop_line, True).cast("int"))
        .withColumn(
            "_data",
            F.when(F.col("_n_tags") == 0, empty)
            .when(F.col("_stop") == 0, F.col("_rest"))
            .otherwise(F.slice("_rest", 1, F.greatest(F.col("_stop") - 1, F.lit(0)))),
        )
        .withColumn("_tokens", F.regexp_extract_all(F.array_join("_data", " "), F.lit(_TOKEN), 0))
        .drop("_first_tag", "_after", "_tag_end", "_n_tags", "_rest", "_stop", "_data")
    )


def _position(tag: str) -> str:
    return f"_at_{tag}"


_TAGS = ["group_PDB"] + [tag for _, tag, _ in ATOM_FIELDS]


def _value(r: Column, tag: str) -> Column:
    """Text of ``tag`` in loop row ``r``: the value at ``r * n_tags + position``."""
    pos = F.col(_position(tag))
    return F.when(pos >= 0, F.get(F.col("_tokens"), r * F.col("_n_tags") + pos))


def _typed(r: Column, column: str) -> Column:
    tag, kind = {c: (t, k) for c, t, k in ATOM_FIELDS}[column]
    v = _value(r, tag)
    return v if kind == "string" else v.try_cast(kind)


def _is_atom(r: Column) -> Column:
    return F.coalesce(_value(r, "group_PDB").isin(*RECORDS), F.lit(False))


def _fits(value) -> Column:
    """True when every field given by ``value(column)`` fits its fixed PDB column."""
    ok = F.coalesce(F.length(value("record")) <= 6, F.lit(True))
    for column, low, high in NUMBER_LIMITS:
        v = value(column)
        ok = ok & (v.isNull() | ((v >= low) & (v <= high)))
    for column, width in TEXT_LIMITS:
        v = value(column)
        ok = ok & (v.isNull() | (F.length(v) <= width))
    return ok


def parse_cif_files(cif_files: DataFrame) -> DataFrame:
    """Decode each file's ``_atom_site`` loop into flat per-file columns.

    Adds the unquoted values (``_tokens``), the tag count and row count, the
    position of every needed tag, ``n_atoms`` (ATOM/HETATM rows) and
    ``converts`` (every atom fits the fixed PDB columns).
    """
    files = spread(cif_files)
    parsed = _with_loop_parts(files.withColumn("_lines", text.split_lines(F.col("content"))))
    parsed = (
        parsed.withColumn("_tokens", F.transform("_tokens", _unquote))
        .withColumn("_n_tags", F.size("_names"))
        .withColumn(
            "_n_rows",
            F.when(F.col("_n_tags") > 0, F.floor(F.size("_tokens") / F.col("_n_tags"))).otherwise(0).cast("int"),
        )
    )
    for tag in _TAGS:
        parsed = parsed.withColumn(_position(tag), (F.array_position("_names", tag) - 1).cast("int"))
    rows = F.sequence(F.lit(0), F.greatest(F.col("_n_rows") - 1, F.lit(0)))
    some = F.col("_n_rows") > 0

    def row_fits(r: Column) -> Column:
        return ~_is_atom(r) | _fits(lambda c: _value(r, "group_PDB") if c == "record" else _typed(r, c))

    return (
        parsed.withColumn("n_atoms", F.when(some, F.size(F.filter(rows, _is_atom))).otherwise(0))
        .withColumn("converts", (F.col("n_atoms") > 0) & F.forall(rows, row_fits))
        .drop("content", "_lines", "_names")
    )


def _atom_rows(parsed: DataFrame, only_converting: bool) -> DataFrame:
    """One row per ATOM/HETATM loop row: ``path``, ``record`` and the typed fields.

    The atoms are built as an array inside the file's row and then inlined,
    so an atom row carries only its own fields, not the file's value array.
    """
    def atom(r: Column) -> Column:
        return F.struct(
            _value(r, "group_PDB").alias("record"),
            *[_typed(r, c).alias(c) for c, _, _ in ATOM_FIELDS],
        )

    keep = F.col("_n_rows") > 0
    if only_converting:
        keep = keep & F.col("converts")
    atoms = F.transform(F.sequence(F.lit(0), F.greatest(F.col("_n_rows") - 1, F.lit(0))), atom)
    return (
        parsed.select("path", F.inline(F.when(keep, atoms)))
        .filter(F.col("record").isin(*RECORDS))
    )


def cif_atom_sites(parsed: DataFrame) -> DataFrame:
    """Typed atom table: one row per ATOM/HETATM record of every file."""
    return _atom_rows(parsed, only_converting=False).drop("record")


def _blank_or(value: Column, width: int, rendered: Column) -> Column:
    return F.when(value.isNull(), F.lit(" " * width)).otherwise(rendered)


def pdb_record(value) -> Column:
    """Fixed-column PDB ATOM/HETATM line of one atom, trailing blanks removed.

    ``value(column)`` gives the atom's field (``record``, ``serial``, ...).
    """
    atom = value("atom")
    atom_text = F.when(F.length(atom) < 4, F.concat(F.lit(" "), F.rpad(atom, 3, " "))).otherwise(atom)

    def num(column: str, width: int, fmt: str) -> Column:
        return _blank_or(value(column), width, F.format_string(fmt, value(column)))

    def txt(column: str, width: int) -> Column:
        return _blank_or(value(column), width, F.lpad(value(column), width, " "))

    line = F.concat(
        F.rpad(value("record"), 6, " "),
        num("serial", 5, "%5d"),
        F.lit(" "),
        _blank_or(atom, 4, atom_text),
        F.lit(" "),
        txt("residue", 3),
        F.lit(" "),
        txt("chain", 1),
        num("residue_no", 4, "%4d"),
        F.lit("    "),
        num("x", 8, "%8.3f"),
        num("y", 8, "%8.3f"),
        num("z", 8, "%8.3f"),
        num("occupancy", 6, "%6.2f"),
        num("b_factor", 6, "%6.2f"),
        F.lit(" " * 10),
        txt("element", 2),
    )
    return F.rtrim(line)


def convert_cif_to_pdb(parsed: DataFrame) -> DataFrame:
    """PDB records of every file whose atoms all fit their columns."""
    return _atom_rows(parsed, only_converting=True).select(
        "path", "serial", pdb_record(F.col).alias("record")
    )


def pdb_texts(parsed: DataFrame) -> DataFrame:
    """One PDB text per converted file, records in serial order.

    The records of a file come from that file's row alone, so this groups
    rows that one task produced and needs no wide shuffle of atoms.
    """
    atoms = _atom_rows(parsed, only_converting=True).withColumn("record", pdb_record(F.col))
    return atoms.groupBy("path").agg(
        F.concat(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("serial", "record"))), lambda x: x["record"]), "\n"),
            F.lit("\nEND\n"),
        ).alias("pdb_text")
    )


def cif_conversion_errors(parsed: DataFrame) -> DataFrame:
    """Files that give no PDB records: no atom loop, or a value too wide for its column.

    The error row is produced by a generator rather than a filter: a filter
    here would be planned by substituting the whole decoding into its
    condition.
    """
    reason = F.when(F.col("n_atoms") == 0, F.lit("no_atom_site")).otherwise(F.lit("too_wide"))
    row = F.struct(F.col("path").alias("path"), F.col("dataset").alias("dataset"), reason.alias("reason"))
    empty = F.array().cast("array<struct<path:string,dataset:string,reason:string>>")
    return parsed.select(F.inline(F.when(~F.col("converts"), F.array(row)).otherwise(empty)))
