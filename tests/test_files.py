"""Folder readers on a small made-up store."""

import os
import tempfile

from foldstats.operators import hits, listing, outputs
from foldstats.sources import files


def test_folder_store_reads_like_tables(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    os.makedirs(f"{root}/human/structures/old")
    os.makedirs(f"{root}/human/output")
    for name in ["a.pdb", "b c.pdb", "old/z.pdb", "d.PDB"]:
        with open(f"{root}/human/structures/{name}", "w") as handle:
            handle.write("ATOM\n")
    header = "\t".join(f"h{i}" for i in range(16))
    row = "\t".join(["q", "1-9", "0.9", "75.5"] + ["x"] * 11 + ['{"cath": "1.10.8.10"}'])
    with open(f"{root}/human/output/a_search.tsv", "w") as handle:
        handle.write(f"{header}\n{row}\n")
    listed = files.list_files(spark, f"{root}/human/structures", dataset="human")
    taken = {r.structure_id for r in listing.list_structures(listed, root).collect()}
    assert taken == {"a", "b c"}
    landed = files.read_text_files(spark, f"{root}/human/output", "*_search.tsv").drop("dataset")
    parsed = hits.parse_hit_files(outputs.current_versions(landed, root))
    got = [(r.dataset, r.structure_id, r.plddt, r.cath_id) for r in hits.accepted_hits(parsed).collect()]
    assert got == [("human", "a", 75.5, "1.10.8.10")]
