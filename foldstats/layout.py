"""Folder layout of a proteome annotation store.

Every dataset (organism) has one folder under a common root, holding four
sub-folders: the structure files to search, the search tool's hit files, the
per-structure reports and mmCIF models.  Paths in the input tables follow
``<root>/<dataset>/<folder>/<file>``.
"""

DEFAULT_ROOT = "/data/proteomes"

STRUCTURES = "structures"
OUTPUT = "output"
REPORTS = "reports"
CIF = "cif"

STRUCTURE_SUFFIX = ".pdb"
HIT_FILE_SUFFIX = "_search.tsv"
REPORT_SUFFIX = ".parsed"
