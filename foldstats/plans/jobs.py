"""Whole jobs over a folder of input tables.

Every job takes a Spark session and the folder holding the annotation
store's tables (one Parquet dataset per table) and returns its result as a
DataFrame.  Jobs only compose readers and operators; the work itself lives in
:mod:`foldstats.operators`.  Exports (CSV files, reports, quarantine tables)
are written by :mod:`foldstats.sources.sinks` from these results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldstats import layout
from foldstats.operators import hits as hit_ops
from foldstats.operators import architecture, chains, cif, exact_stats, listing, outputs, reports, runs, search, summaries
from foldstats.session import configure, shared_dir
from foldstats.sources import tables as t


class Store:
    """The input tables of one annotation store, read lazily and shared by a job."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str = layout.DEFAULT_ROOT):
        configure(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def read(self, name: str, *columns: str) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, name, *columns)

    # structure listing
    def structure_files(self) -> DataFrame:
        return self.read(t.STRUCTURE_FILES, "path", "dataset", "modification_time", "length")

    def taken(self) -> DataFrame:
        return self._memo("taken", lambda: listing.list_structures(self.structure_files(), self.root))

    # hit files
    def search_files(self) -> DataFrame:
        return self.read(t.SEARCH_FILES, "path", "modification_time", "length", "content")

    def current_files(self) -> DataFrame:
        return self._memo("current", lambda: outputs.current_versions(self.search_files(), self.root))

    def outputs(self) -> DataFrame:
        return self._memo(
            "outputs",
            lambda: outputs.current_search_outputs(
                self.read(t.SEARCH_FILES, "path", "modification_time", "length"), self.root
            ),
        )

    def parsed(self) -> DataFrame:
        return self._memo("parsed", lambda: hit_ops.parse_hit_files(self.current_files()))

    def materialize_parsed(self) -> DataFrame:
        """Parse the current hit files once into the shared checkpoint folder.

        Jobs that derive several outputs call this first, so the scan,
        version choice and parse run once and lineage is cut (a lost
        executor re-reads the checkpoint instead of re-parsing).
        """
        folder = shared_dir(self.spark)
        if not self.spark.sparkContext.getCheckpointDir():
            self.spark.sparkContext.setCheckpointDir(folder)
        if "parsed_checkpoint" not in self._cache:
            self._cache["parsed"] = self.parsed().checkpoint(eager=True)
            self._cache["parsed_checkpoint"] = self._cache["parsed"]
            for derived in ("hits", "means", "counts", "totals", "stats", "status"):
                self._cache.pop(derived, None)
        return self._cache["parsed"]

    def hits(self) -> DataFrame:
        return self._memo("hits", lambda: hit_ops.accepted_hits(self.parsed()))

    def means(self) -> DataFrame:
        return self._memo("means", lambda: summaries.structure_means_from_files(self.parsed()))

    def counts(self) -> DataFrame:
        return self._memo("counts", lambda: summaries.structure_class_counts(self.hits()))

    def listed_datasets(self) -> DataFrame:
        return self.structure_files().select("dataset").distinct()

    def class_totals(self) -> DataFrame:
        return self._memo(
            "totals", lambda: summaries.dataset_class_totals(self.hits(), self.listed_datasets())
        )

    def plddt_stats(self) -> DataFrame:
        return self._memo(
            "stats",
            lambda: summaries.dataset_plddt_stats(self.means(), self.listed_datasets()),
        )

    # run log and outcomes
    def tool_runs(self) -> DataFrame:
        return self.read(
            t.TOOL_RUNS, "run_id", "path", "dataset", "started_at", "finished_at", "exit_code"
        )

    def latest_attempts(self) -> DataFrame:
        return self._memo("latest", lambda: runs.latest_tool_attempts(self.tool_runs()))

    def status(self) -> DataFrame:
        return self._memo(
            "status",
            lambda: runs.annotate_landed_outputs(
                self.taken(), self.latest_attempts(), self.parsed(), self.root
            ),
        )

    # reports
    def report_files(self) -> DataFrame:
        return self.read(t.REPORT_FILES, "path", "dataset", "content")

    def reports(self) -> DataFrame:
        return self._memo("reports", lambda: reports.report_texts(self.report_files(), self.root))

    def report_means(self) -> DataFrame:
        return self._memo("report_means", lambda: reports.report_means(self.reports()))

    def report_counts(self) -> DataFrame:
        return self._memo("report_counts", lambda: reports.report_counts(self.reports()))


# Structure listing


def list_structures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure files the annotation takes, with the structure id of each."""
    return Store(spark, tables_dir).taken()


def listing_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files the annotation skips, with the reason."""
    s = Store(spark, tables_dir)
    return listing.listing_exclusions(s.structure_files(), s.root)


def duplicate_structure_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure ids that several taken files yield."""
    return listing.duplicate_structure_ids(Store(spark, tables_dir).taken())


# Hit files


def current_search_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every hit file."""
    return Store(spark, tables_dir).outputs()


def hit_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and legacy structure ids of every hit file."""
    return outputs.hit_file_ids(Store(spark, tables_dir).read(t.SEARCH_FILES, "path"))


def hit_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every current hit file."""
    return hit_ops.hit_file_lines(Store(spark, tables_dir).current_files())


def validate_hit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which current hit files hold more than a header."""
    return hit_ops.validate_hit_files(Store(spark, tables_dir).parsed())


def parse_hit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed data lines of the current hit files, bad lines marked."""
    return hit_ops.parse_hit_rows(Store(spark, tables_dir).parsed())


def rejected_hit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hit files holding a bad line."""
    return hit_ops.rejected_hit_files(Store(spark, tables_dir).parsed())


def accepted_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rows of cleanly parsed current hit files."""
    return Store(spark, tables_dir).hits()


def implausible_plddt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted hits with a pLDDT outside 0-100 or not finite."""
    return hit_ops.implausible_plddt_scores(Store(spark, tables_dir).hits())


def match_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taken files with a flag telling whether their output exists."""
    s = Store(spark, tables_dir)
    return outputs.match_outputs(s.taken(), s.outputs(), s.root)


def orphan_search_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hit files no taken structure file yields."""
    s = Store(spark, tables_dir)
    return outputs.orphan_search_outputs(s.outputs(), s.taken())


def stale_search_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taken files whose output predates the structure file."""
    s = Store(spark, tables_dir)
    return outputs.stale_search_outputs(s.taken(), s.outputs(), s.root)


# Hit summaries


def structure_mean_plddt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pLDDT and hit count per structure."""
    return Store(spark, tables_dir).means()


def structure_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per structure and class."""
    return Store(spark, tables_dir).counts()


def collate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure, mean, class and count rows straight from hits."""
    return summaries.collate_files(Store(spark, tables_dir).parsed())


def dataset_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per dataset and class, UNASSIGNED always present."""
    return Store(spark, tables_dir).class_totals()


def dataset_plddt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of the per-structure means of each dataset."""
    return Store(spark, tables_dir).plddt_stats()


def exact_dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of each dataset's structure means, without rounding errors on the way."""
    return exact_stats.exact_dataset_stats(Store(spark, tables_dir).parsed())


def top_classes_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent labels of each dataset with their share of hits."""
    return summaries.top_classes_per_dataset(Store(spark, tables_dir).class_totals())


def class_plddt_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence profile of every class per dataset."""
    return summaries.class_plddt_profile(Store(spark, tables_dir).hits())


def structures_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures carrying each class, with its hit total."""
    return summaries.structures_per_class(Store(spark, tables_dir).counts())


def compare_two_datasets_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class totals of human and ecoli side by side."""
    return summaries.compare_two_datasets_classes(Store(spark, tables_dir).class_totals())


def approx_plddt_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-structure means per dataset."""
    return summaries.approx_plddt_quantiles(Store(spark, tables_dir).means())


def approx_distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct labels and structures per dataset."""
    return summaries.approx_distinct_classes(Store(spark, tables_dir).hits())


def plddt_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures per dataset and confidence band."""
    s = Store(spark, tables_dir)
    return summaries.plddt_band_counts(s.means(), s.listed_datasets())


def domain_architectures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures per dataset and order of classes along the chain."""
    return architecture.domain_architectures(Store(spark, tables_dir).parsed())


def proteome_residue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residues of each proteome in classified domains, in unassigned ones and in none."""
    s = Store(spark, tables_dir)
    lengths = s.read(t.STRUCTURE_LENGTHS, "structure_id", "dataset", "n_residues")
    return architecture.residue_coverage(s.parsed(), lengths)


# Run log and outcomes


def latest_tool_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of the latest search attempt per structure file."""
    return Store(spark, tables_dir).latest_attempts()


def tool_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, stops and tool time per dataset."""
    return runs.tool_run_stats(Store(spark, tables_dir).tool_runs())


def annotate_landed_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One annotation outcome per taken structure file."""
    return Store(spark, tables_dir).status()


def status_counts_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per dataset."""
    return runs.status_counts_by_dataset(Store(spark, tables_dir).status())


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taken files a restarted run must search again."""
    s = Store(spark, tables_dir)
    return runs.resume_after_stop(s.status(), s.taken(), s.outputs(), s.root)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per dataset for a proteome report."""
    s = Store(spark, tables_dir)
    return runs.dataset_overview(s.status(), s.parsed(), s.listed_datasets())


# Reports


def report_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every readable report."""
    return reports.report_file_lines(Store(spark, tables_dir).reports())


def report_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure id and mean pLDDT of every report with a numeric mean."""
    return Store(spark, tables_dir).report_means()


def report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of every report body up to its first bad line."""
    return Store(spark, tables_dir).report_counts()


def rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports the readers skip wholly or partly, with the reason."""
    return reports.rejected_reports(Store(spark, tables_dir).reports())


def collate_reports(spark: SparkSession, tables_dir: str, dataset: str = "human") -> DataFrame:
    """Collated id, mean, class and count rows of one dataset's reports."""
    return reports.collate_reports(Store(spark, tables_dir).reports(), dataset)


def summary_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report class totals of human and ecoli, UNASSIGNED always present."""
    return reports.summary_class_totals(Store(spark, tables_dir).report_counts())


def summarize_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of the report means of human and ecoli."""
    return reports.summarize_datasets(Store(spark, tables_dir).report_means())


def summarize_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-based confidence statistics of every dataset."""
    s = Store(spark, tables_dir)
    return reports.summarize_all_datasets(s.report_means(), s.report_files())


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of every structure with accepted hits."""
    s = Store(spark, tables_dir)
    return reports.render_collated(summaries.collate_files(s.parsed()), s.root)


def report_render_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class lines that would change if stored reports were rendered anew from the current hits."""
    s = Store(spark, tables_dir)
    return reports.report_render_diff(s.report_files(), s.report_counts(), s.counts(), s.root)


def report_vs_hits_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report means against means from current hits."""
    s = Store(spark, tables_dir)
    return reports.report_vs_hits_drift(s.report_means(), s.means())


# Embedding search


def _domains(s: Store) -> DataFrame:
    return s.read(
        t.DOMAIN_EMBEDDINGS, "query_id", "dataset", "structure_id", "domain_no", "plddt", "embedding"
    )


def _library(s: Store) -> DataFrame:
    return s.read(t.LIBRARY_DOMAINS, "target_id", "cath_id", "embedding")


def invalid_query_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query domains whose embedding cannot be searched."""
    return search.invalid_query_embeddings(_domains(Store(spark, tables_dir)))


def search_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact three nearest library domains of every valid query domain."""
    s = Store(spark, tables_dir)
    return search.search_library(_domains(s), _library(s), k=3)


def approx_nearest_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate three nearest library domains through an inverted-file index."""
    s = Store(spark, tables_dir)
    return search.approx_nearest_library(_domains(s), _library(s), k=3)


def novel_fold_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains that resemble no library entry, in families: candidates for new fold classes."""
    s = Store(spark, tables_dir)
    return search.novel_fold_families(_domains(s), _library(s))


def iterative_domain_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains of the listed structures' chains, searched again until the residues left over match nothing."""
    s = Store(spark, tables_dir)
    listed = s.taken().select("dataset", "structure_id")
    segments = s.read(t.CHAIN_SEGMENTS).join(listed, ["dataset", "structure_id"], "left_semi")
    return chains.iterative_domain_search(segments, s.read(t.LIBRARY_DOMAINS, "target_id", "cath_id", "n_residues", "embedding"))


def embedding_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures annotated by the nearest library class of each domain."""
    s = Store(spark, tables_dir)
    return search.embedding_annotation(_domains(s), _library(s))


def embedding_vs_tool_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of embedding classes with the search tool's classes per dataset."""
    s = Store(spark, tables_dir)
    return search.embedding_vs_tool_agreement(search.embedding_annotation(_domains(s), _library(s)), s.hits())


def structure_domain_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains per structure and the residues their choppings cover."""
    s = Store(spark, tables_dir)
    return search.structure_domain_coverage(
        s.read(t.DOMAIN_EMBEDDINGS, "query_id", "dataset", "structure_id", "chopping")
    )


def library_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library entries with exactly equal vectors."""
    return search.library_duplicate_vectors(_library(Store(spark, tables_dir)))


# mmCIF models


def _parsed_cif(s: Store) -> DataFrame:
    return cif.parse_cif_files(s.read(t.CIF_FILES, "path", "dataset", "content"))


def cif_atom_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed atom records of every mmCIF file."""
    return cif.cif_atom_sites(_parsed_cif(Store(spark, tables_dir)))


def convert_cif_to_pdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-column PDB records of every convertible mmCIF file."""
    return cif.convert_cif_to_pdb(_parsed_cif(Store(spark, tables_dir)))


def cif_conversion_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mmCIF files that give no PDB records, with the reason."""
    return cif.cif_conversion_errors(_parsed_cif(Store(spark, tables_dir)))
