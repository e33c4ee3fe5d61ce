"""License notices, source distances and collocations against plain Python on small tables with odd rows."""

import collections
import itertools
import random
import re

import pytest

from foldstats.llm import collocations, license_scan, source_audit

COLUMNS = "doc_id long, text string, lang string, source string, stripe string, n long, prefix string, licenses string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = license_scan.NOTICES["mit"][0]


def made_up_texts():
    """Texts of few different words, so that many phrases are frequent; made up for the test."""
    chance = random.Random(5)
    words = ["The", "of", "Éte", "haus", "x", "new", "york", "on", "é", "3", "it's", "naïve"]
    for k in range(400):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "\t", " ", ", ", "\n"]) for _ in range(chance.randrange(40)))
        yield text + " rare collocation" * (k % 3) + " a a a" * (k % 2)


TEXTS = [
    None, "", " .,\n", "under the MIT license", "Under\nthe (mit)-LICENSE. Apache License, Version 2.0", "cc by nc cc by nc by nc", "CC-BY-NC 4.0",
    "underthe mit license", "under the éMIT license", "under the MİT license", f"Header. {NOTICE}.", NOTICE.replace("restriction", "any limits"),
    NOTICE.replace("merge, publish,", "merge, and of course also publish,"), " ".join(NOTICE.split()[:25]), "all rights reserved " * 50,
    "x" * 30000, "word " * 20000 + "cc by nc", *made_up_texts(),
]
ROWS = [(k if k % 50 != 3 else None, t, [None, "en", "en", "und", ""][k % 5], [None, "b", "b", "", "é", "b"][k % 6], "s", k, "p", "l")
        for k, t in enumerate(TEXTS)]
ROWS += [ROWS[3], ROWS[4], ROWS[4], (1, "a few words of a lone language", "fr", "b", "", 0, "", "")]


@pytest.fixture(scope="module", params=["rows", "no rows"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS if request.param == "rows" else [], COLUMNS).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(folder, spark):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_licenses(spark, folder):
    found = license_scan.document_licenses(spark, folder).collect()
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = collections.Counter()
    for row in rows_of(folder, spark):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate(LOWER))
        at = [(k, label) for phrase, label in phrases.items() for n in [len(phrase.split())]
              for k in range(len(words) - n + 1) if words[k : k + n] == phrase.split()]
        places = [k for k, _ in at]
        want[(row["doc_id"], len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in at})))] += 1
    assert collections.Counter(tuple(r)[:6] for r in found) == want
    for r in found:
        assert 0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""}


def test_edited_notices_are_found(spark):
    docs = spark.createDataFrame(ROWS[:17], COLUMNS)
    found = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(docs).where("doc_id between 10 and 14").collect()}
    assert [(s["label"], s["first_word"], s["score"]) for s in found[10]] == [("mit", 1, 1.0)]
    for edited in (11, 12):
        assert [s["label"] for s in found[edited]] == ["mit"] and 0.8 <= found[edited][0]["score"] < 1
    assert found[13] == []  # less than half of the notice
    assert len(found[14]) == 50 and {s["label"] for s in found[14]} == {"all-rights-reserved"}


def test_license_scan_keeps_columns(spark):
    docs = spark.createDataFrame(ROWS[:9], COLUMNS)
    found = license_scan.with_licenses(docs)
    assert found.columns == docs.drop("licenses").columns + ["licenses"]
    assert found.drop("licenses").exceptAll(docs.drop("licenses")).isEmpty()


def brute_divergences(rows, min_documents, top):
    texts = [((r["lang"] or ""), (r["source"] or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r["text"] or "").translate(LOWER))) for r in rows]
    for lang in {t[0] for t in texts}:
        documents = collections.Counter(w for a, _, words in texts if a == lang for w in set(words))
        kept = sorted(w for w, n in documents.items() if n >= min_documents)
        said = {s: collections.Counter() for a, s, _ in texts if a == lang}
        for a, s, words in texts:
            if a == lang:
                said[s].update(w for w in words if documents[w] >= min_documents)
        both = sum(said.values(), collections.Counter())

        def share(counts):
            return {w: 1 + 1000000000 * (counts[w] + 2) // (counts.total() + 2 * len(kept)) for w in kept}

        def distance(p, q):
            return (p - q) * (p - q) // (p + q)

        p, q = {s: share(c) for s, c in said.items()}, share(both)
        for s in said:
            parts = {"pair": [(o, sum(distance(p[s][w], p[o][w]) for w in kept)) for o in said if o != s],
                     "term": [(w, distance(p[s][w], q[w])) for w in kept if said[s][w] and p[s][w] > q[w]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                for rank, (item, value) in enumerate(items[: top if part == "term" else None], 1):
                    yield lang, s, part, item, value, rank


def test_source_divergences(spark, folder, monkeypatch):
    monkeypatch.setattr(source_audit, "ENTRIES", 40)  # several runs of stripes a task
    found = sorted(tuple(r) for r in source_audit.source_divergences(spark, folder).collect())
    assert found == sorted(brute_divergences(rows_of(folder, spark), 10, 10))


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts, total = [0, 1, 799_999_999_999_999], 899_999_999_999_999
    found = source_audit.shares(np.array([counts]).T, np.array([total]), 12345)
    assert found.ravel().tolist() == [1 + 10**9 * (c + 2) // (total + 2 * 12345) for c in counts]


def brute_collocations(rows, longest, min_count, top):
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[r["lang"] or ("und" if r["lang"] is None else "")].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        frequent = [p for p, n in f.items() if n >= min_count and len(p) > 1]
        inside = {(p[i:j], f[p]) for p in frequent for i, j in itertools.combinations(range(len(p) + 1), 2) if j - i < len(p)}
        scored = []
        for p in frequent:
            if (p, f[p]) not in inside:
                score, k = min((1000 * f[p] * total // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total, -score


def test_collocations(spark, folder):
    found = sorted(tuple(r) for r in collocations.document_collocations(spark, folder).collect())
    assert found == sorted(brute_collocations(rows_of(folder, spark), 5, 100, 2000))


def test_collocations_with_small_tables(spark, monkeypatch):
    for name, value in (("BURST", 3), ("ENTRIES", 500), ("FILTER_BITS", 8)):
        monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame(ROWS, COLUMNS).repartition(3)
    found = sorted(tuple(r) for r in collocations.find_collocations(docs, longest=4, min_count=20, top=30).collect())
    assert found == sorted(brute_collocations([r.asDict() for r in docs.collect()], 4, 20, 30))


def test_phrases_of_small_tables_are_dealt_into_few_parts(spark, monkeypatch):
    texts = spark.createDataFrame([("en", "one two three")] * 10, "lang string, text string")
    assert collocations.parts_for(texts) == 1
    monkeypatch.setattr(collocations, "PART_BYTES", 1)
    assert collocations.parts_for(texts) == min(130, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
