"""foldstats: protein-structure annotation analytics on Spark.

The library turns the files of a structure-search annotation run (structure
listings, search-tool logs, hit files, per-structure reports, mmCIF models and
domain embeddings) into Spark DataFrames and computes per-structure
confidence, per-class counts and per-dataset statistics from them.

Subpackages:

* ``functions`` - column expressions (path rules, line splitting, number and
  JSON parsing, fixed-column PDB formatting).
* ``sources``   - readers of the input tables and writers of the exported
  files (CSV summaries, ``.parsed`` reports, quarantine tables).
* ``operators`` - DataFrame -> DataFrame steps of the annotation.
* ``plans``     - whole jobs that read the input tables from a folder and
  return a result DataFrame.
* ``streaming`` - incremental versions of the intake and annotation jobs.
"""

__version__ = "0.1.0"
