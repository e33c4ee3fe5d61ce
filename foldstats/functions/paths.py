"""Path rules of the annotation store: which files are taken and their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldstats import layout


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def folder_prefix(root: str, dataset: Column, folder: str) -> Column:
    """``<root>/<dataset>/<folder>/`` as a column."""
    return F.concat(F.lit(root.rstrip("/") + "/"), dataset, F.lit(f"/{folder}/"))


def name_in_folder(path: Column, root: str, dataset: Column, folder: str) -> Column:
    """The file name when ``path`` lies directly in ``<root>/<dataset>/<folder>``.

    NULL when the path is elsewhere or in a sub-folder.
    """
    prefix = folder_prefix(root, dataset, folder)
    rest = F.substring(path, F.length(prefix) + 1, 1 << 30)
    direct = path.startswith(prefix) & ~rest.contains("/")
    return F.when(direct, rest)


def dataset_of(path: Column, root: str = layout.DEFAULT_ROOT) -> Column:
    """The path segment right after the store root."""
    rest = F.when(
        path.startswith(root.rstrip("/") + "/"),
        F.substring(path, len(root.rstrip("/")) + 2, 1 << 30),
    )
    return F.substring_index(rest, "/", 1)


def structure_id_of_structure(name: Column) -> Column:
    """Structure id of a structure file name: the text before its first '.'."""
    return F.substring_index(name, ".", 1)


def strip_suffix(name: Column, suffix: str) -> Column:
    """Remove ``suffix`` once from the end of ``name`` if present."""
    return F.when(
        name.endswith(suffix), name.substr(F.lit(1), F.length(name) - F.lit(len(suffix)))
    ).otherwise(name)


def structure_id_of_hit_file(path: Column) -> Column:
    """Structure id of a hit file: its name without the exact ``_search.tsv`` end."""
    return strip_suffix(file_name(path), layout.HIT_FILE_SUFFIX)


def legacy_structure_id(path: Column) -> Column:
    """The id an older parser derived by stripping trailing characters.

    It removed every trailing character belonging to the set of characters of
    ``_search.tsv``, so ``1abc_search.tsv`` became ``1ab``.
    """
    chars = "".join(sorted(set(layout.HIT_FILE_SUFFIX)))
    return F.regexp_replace(file_name(path), "[" + chars.replace(".", "\\.") + "]+\\z", "")


def output_path(root: str, dataset: Column, structure_id: Column) -> Column:
    """Where the search tool writes the hit file of a structure."""
    return F.concat(
        folder_prefix(root, dataset, layout.OUTPUT), structure_id, F.lit(layout.HIT_FILE_SUFFIX)
    )


def report_path(root: str, dataset: Column, structure_id: Column) -> Column:
    """Where the report of a structure is written."""
    return F.concat(
        folder_prefix(root, dataset, layout.REPORTS), structure_id, F.lit(layout.REPORT_SUFFIX)
    )
