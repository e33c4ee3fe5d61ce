"""Command line: ``python -m foldstats <command> ...``.

Commands (every path is an argument):

* ``collate --tables DIR --out FILE [--dataset human]`` - the collated CSV of
  one dataset's ``.parsed`` reports (no file when there are none).
* ``summarize --tables DIR --out DIR [--datasets human,ecoli]`` - class
  summaries and ``plDDT_means.csv`` from the reports of the named organisms.
* ``export-hits --tables DIR --out DIR [--reports-base DIR]`` - collated
  table, class summaries, statistics, outcome, quarantine and restart tables
  from the current hit files; optionally the ``.parsed`` reports.
* ``export-search --tables DIR --out DIR`` - invalid-query quarantine, the
  three nearest library entries of every query domain and the embedding
  annotation.
* ``export-pdb --tables DIR --out DIR`` - one PDB file per convertible mmCIF
  file, under ``DIR`` with the store's paths.
* ``annotate --tables DIR --run-dir DIR --timeout S -- CMD ARG ...`` - run the
  search tool (``{input}``, ``{prefix}``, ``{tmp}`` placeholders) on every
  taken structure file and write statuses, quarantine and reports.
* ``finish --tables DIR --run-dir DIR`` - search what a stopped run has left
  open; started again with the same run folder, it goes on where it stopped.
* ``parse-folder --folder NAME=DIR ...`` - write a ``.parsed`` report beside
  every hit file of plain folders.
* ``collate-folder --folder DIR --out FILE`` and ``summarize-folders --folder
  NAME=DIR ... --out DIR`` - the same tables as above from plain folders of reports.
* ``query NAME --tables DIR [--out DIR]`` - run one job of
  :mod:`foldstats.plans.jobs` and show it, or write it as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from foldstats.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m foldstats", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    collate = sub.add_parser("collate", help="collated CSV of one dataset's reports")
    collate.add_argument("--tables", required=True)
    collate.add_argument("--out", required=True)
    collate.add_argument("--dataset", default="human")
    summarize = sub.add_parser("summarize", help="class summaries and confidence statistics from reports")
    summarize.add_argument("--tables", required=True)
    summarize.add_argument("--out", required=True)
    summarize.add_argument("--datasets", default="human,ecoli")
    hits = sub.add_parser("export-hits", help="exchange files and tables from current hit files")
    hits.add_argument("--tables", required=True)
    hits.add_argument("--out", required=True)
    hits.add_argument("--reports-base", default=None)
    for name, text in (("export-search", "embedding search tables"), ("export-pdb", "PDB files from mmCIF files")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--tables", required=True)
        cmd.add_argument("--out", required=True)
    annotate = sub.add_parser("annotate", help="run the search tool on every taken structure file")
    annotate.add_argument("--tables", required=True)
    annotate.add_argument("--run-dir", required=True)
    annotate.add_argument("--timeout", type=float, default=3600.0)
    annotate.add_argument("argv", nargs=argparse.REMAINDER)
    finish = sub.add_parser("finish", help="finish a stopped annotation run")
    finish.add_argument("--tables", required=True)
    finish.add_argument("--run-dir", required=True)
    for name, text in (("parse-folder", "reports beside the hit files of plain folders"), ("summarize-folders", "summaries of folders of reports")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--folder", required=True, nargs="+", metavar="NAME=DIR")
        if name == "summarize-folders":
            cmd.add_argument("--out", required=True)
    cmd = sub.add_parser("collate-folder", help="collated CSV of a folder of reports")
    cmd.add_argument("--folder", required=True)
    cmd.add_argument("--out", required=True)
    query = sub.add_parser("query", help="run one job and show or write its result")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"foldstats-{args.command}")
    from foldstats.plans import exports, finish, folders, jobs

    if args.command == "collate":
        wrote = exports.export_collated_reports(spark, args.tables, args.out, args.dataset)
        print(f"collated reports written to {args.out}" if wrote else "no .parsed reports found")
    elif args.command == "summarize":
        written = exports.export_report_summaries(spark, args.tables, args.out, tuple(args.datasets.split(",")))
        for name, path in written.items():
            print(f"{name}: {path}")
    elif args.command == "export-hits":
        exports.export_hit_summaries(spark, args.tables, args.out, args.reports_base)
        print(f"exports written under {args.out}")
    elif args.command == "export-search":
        exports.export_embedding_search(spark, args.tables, args.out)
        print(f"search tables written under {args.out}")
    elif args.command == "export-pdb":
        exports.export_pdb_files(spark, args.tables, args.out)
        print(f"PDB files written under {args.out}")
    elif args.command == "annotate":
        from foldstats.operators import tools

        command = args.argv[1:] if args.argv[:1] == ["--"] else args.argv
        if not command:
            print("give the search command after --", file=sys.stderr)
            return 2
        status = tools.annotate_structures(jobs.Store(spark, args.tables).taken(), command, args.run_dir,
                                           timeout_s=args.timeout)
        status.groupBy("status").count().show()
    elif args.command == "finish":
        finish.finish_run(spark, args.tables, args.run_dir).groupBy("searched", "status").count().show()
    elif args.command == "parse-folder":
        folders.parse_folders(spark, dict(f.split("=", 1) for f in args.folder)).groupBy("dataset").count().show()
    elif args.command == "collate-folder":
        folders.collate_folder(spark, args.folder, args.out)
    elif args.command == "summarize-folders":
        folders.summarize_folders(spark, dict(f.split("=", 1) for f in args.folder), args.out)
    elif args.command == "query":
        job = getattr(jobs, args.name.replace("-", "_"), None)
        if job is None or not callable(job) or args.name.startswith("_"):
            print(f"unknown job {args.name}", file=sys.stderr)
            return 2
        result = job(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
