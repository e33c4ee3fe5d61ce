"""The corpus operators against plain Python on small tables with odd rows."""

import collections
import os
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldstats.llm import (
    decontamination, mixing, near_duplicates, privacy, quality_model, quality_rules, sharding, token_counts,
    token_files, tokens, toxicity)
from foldstats.llm.words import Splitter

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made up for the tests: neither the addresses nor the numbers belong to anyone.
PERSONAL = "Write to jo.doe+x@mail.example.org, 10.0.0.255 or 300.1.1.1; +1 (555) 010-9999, 4111 1111 1111 1111 or 4111111111111112."


def words_of(n, start=0):
    return " ".join(f"w{(start + k) * 7919 % 100003}" for k in range(n))


TEXTS = [None, "", " \t\n", "one", "one", PERSONAL, "é <|endoftext|> 'tis\n\n  it's　 done \x1c.", words_of(60), words_of(60),
         words_of(60) + " end", words_of(200, 500), "a b c d " * 30, "# $ % & " * 40, "line one here\nline one here\n\nline two",
         words_of(30000, 40000), "x" * 50000, "1 " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 3 else None, t, [None, "en"][k % 2], [None, "b", "a", "é"][k % 4], len(t or ""), "x", "y") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[7]], COLUMNS)  # a repeated row


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_mix_meets_targets(spark):
    rows = [(k, words_of(5 + k % 7, k), "en", "abcd"[min(k % 10, 3)], 0, "", "") for k in range(4000)]
    docs = spark.createDataFrame(rows, COLUMNS)
    plan = {r["source"]: r for r in mixing.plan_mix(mixing.measure(docs)).collect()}
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1]))
    # Weights 1, 2, 3, 1: targets are cut at 3 times the size and the excess goes to the others by weight.
    weights, target, open_ = dict(zip("abcd", (1, 2, 3, 1))), {}, set("abcd")
    while True:
        share = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * share > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    target |= {s: weights[s] * share for s in open_}
    taken = collections.Counter()
    for r in mixing.mix_sources(docs).collect():
        taken[r["source"]] += len(WORD.findall(r["text"]))
    for s in "abcd":
        assert plan[s]["source_size"] == sizes[s]
        assert plan[s]["target"] == pytest.approx(target[s])
        assert abs(taken[s] - target[s]) <= 11


def test_larger_budget_takes_the_same_documents_and_more(spark):
    docs = spark.createDataFrame([(k, words_of(9, k), "", "ab"[k % 2], 0, "", "") for k in range(1000)], COLUMNS)
    few, many = ({r["doc_id"] for r in mixing.mix_sources(docs, weights=w).where("source = 'a'").collect()} for w in ((1, 9), (3, 7)))
    assert 0 < len(few) < len(many) and few < many


def test_shards_are_a_permutation(spark, docs):
    placed = sharding.shard_documents(docs, 4).collect()
    assert sorted((r["slot"] * 4 + r["shard"]) for r in placed) == list(range(len(TEXTS) + 1))
    for n in (1, 2, 3, 5, 17, 1000):
        at = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n)).alias("p")).collect()
        assert sorted(r["p"] for r in at) == list(range(n))
    again = sharding.shard_documents(docs.repartition(7), 4).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))


def test_personal_data(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    more = ["a@b.c_d@e.f", "a@b@c.d", "x@y.", "1.2.3.4.5.6.7.8 001.02.3.4", "+12 345 678 901 2(3) ", "5500-0000-0000-0004", "é" * 9 + "a@b.cd"]
    table = docs.sparkSession.createDataFrame([(k, t, "", "", 0, "", "") for k, t in enumerate([*TEXTS, *more])], COLUMNS)

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p or 0) < 256 for p in value.split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15}[kind]

    for row in privacy.with_entities(table).collect():
        want = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items())
                for m in re.finditer(p, row["text"] or "") if valid(kind, m.group())]
        assert [(s["start"], s["kind"], s["end"]) for s in row["entities"]] == sorted(want), row["text"]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(table).collect()}
    assert clean[5] == "Write to [email], [ip] or 300.1.1.1; [phone], [card] or 4111111111111112."
    assert clean[0] is None and clean[10] == TEXTS[10]


def test_term_that_only_stands_by_an_address_is_found(spark):
    rows = [(k, f"{words_of(20, 50 * k)} Zanzibert jo@example.org {words_of(20, 50 * k + 25)}", "", "", 0, "", "") for k in range(30)]
    rows += [(k, words_of(40, 50 * k), "", "", 0, "", "") for k in range(30, 300)] + [(300, "so zanzibert said", "", "", 0, "", "")]
    found = {r["doc_id"]: r for r in privacy.find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [s["value"] for s in found[300]["spans"]] == ["zanzibert"]
    assert [s["value"] for s in found[3]["spans"]] == ["Zanzibert", "jo@example.org"]
    assert not found[100]["spans"]


def test_name_far_from_the_address_is_found(spark):
    """The name heads the text and the address closes it; copies and shared passages prove nothing."""
    def letters(n, start):
        return " ".join("".join(chr(97 + int(d)) for d in str(10**5 + (start + k) * 7919 % 99991)) for k in range(n))

    rows = [(k, f"Zanzibert {letters(300, 400 * k)} jo@example.org") for k in range(8)]
    rows += [(10 + k, f"Quirinalia {letters(80, 9000)} ann@example.org") for k in range(8)]  # copies of one text
    rows += [(20 + k, f"{letters(30, 20000 + 99 * k)} {letters(60, 30000)} bo@example.org {letters(30, 40000 + 99 * k)}") for k in range(8)]
    rows += [(k, letters(5, 5 * k + 50000)) for k in range(1000, 6000)] + [(300, "so zanzibert and quirinalia said"), (None, "zanzibert jo@example.org")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in privacy.find_personal_data(table).collect()}
    assert found[300] == ["zanzibert"] and found[2] == ["Zanzibert", "jo@example.org"] and found[None] == ["jo@example.org"]
    assert found[12] == ["ann@example.org"] and found[2000] == []
    assert len(found[22]) <= 1 + 2 * privacy.NEIGHBOURS  # words at the passage's ends have changing neighbours


def test_text_with_very_many_addresses(spark):
    n = 40_000
    text = " ".join(f"é a{k}@example.org" for k in range(n))
    table = spark.createDataFrame([(1, text, "mine", "yours")], "doc_id long, text string, spans string, entities string")
    row = privacy.with_entities(table.drop("entities")).select(F.size("entities").alias("n"), F.element_at("entities", -1).alias("last")).first()
    assert row["n"] == n and text[row["last"]["start"] : row["last"]["end"]] == f"a{n - 1}@example.org"
    clean = privacy.sanitise(table).first()
    assert clean["text"] == " ".join(["é [email]"] * n) and (clean["spans"], clean["entities"]) == ("mine", "yours")


def test_leaks_survive_edits(spark, docs):
    item = words_of(40, 2000).split()
    edited = item[:12] + ["new"] + item[13:25] + item[26:]
    rows = [(1, words_of(300) + " " + " ".join(item).upper() + ", " + words_of(20, 900)), (2, words_of(50, 700) + " " + " ".join(edited)),
            (3, words_of(400, 5000)), (4, " ".join(item[:10])), (5, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "no id at all here")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [decontamination.with_leaks(table, block) for block in decontamination.item_blocks(items)][0]
    leaks = {r["doc_id"]: r["leaks"] for r in found.collect()}
    assert [(x["item_id"], x["score"], x["first_word"], x["last_word"]) for x in leaks[1]] == [(7, 1.0, 300, 339)]
    assert leaks[2][0]["item_id"] == 7 and 0.8 < leaks[2][0]["score"] < 1
    assert not leaks[3] and not leaks[4] and not leaks[5]
    assert {r["doc_id"] for r in decontamination.drop_leaked(table, items).collect()} == {3, 4, 5}
    assert decontamination.drop_leaked(docs, items).count() == docs.count()


def test_copies_with_every_few_words_replaced_are_leaks(spark):
    """Also beside a full copy, in which the pairs of words that the edits parted do occur."""
    item = words_of(42, 2000).split()
    edited = [(n, " ".join(f"new{k}" if k % n == n - 1 else w for k, w in enumerate(item))) for n in (4, 5, 6, 7)]
    spread = " ".join(w + " new" * (k % 3 == 2) for k, w in enumerate(item))
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    for others in ([], [(1, " ".join(item)), (2, "so " + " ".join(item))]):
        rows = [*others, *edited, (8, spread), (9, " ".join(item[:20]))]
        table = spark.createDataFrame([(k, f"{words_of(30, 700)} {t} {words_of(30, 900)}") for k, t in rows], "doc_id long, text string")
        assert [r["doc_id"] for r in decontamination.drop_leaked(table, items).collect()] == [9]


def test_near_duplicates_match_brute_force(spark, docs):
    base = words_of(100, 3000).split()
    rows = [(100 + k, " ".join(base[: 98 - 3 * k] + ["z"] * k)) for k in range(8)] + [(90, " ".join(base)), (91, words_of(100, 9000)), (92, None)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = near_duplicates.near_duplicate_classes(table).collect()
    pairs = [(r["doc_id"], r["text"]) for r in table.collect()]
    runs = []
    for _, t in pairs:
        w = WORD.findall(t or "")
        runs.append(collections.Counter(zip(*[w[k:] for k in range(5)])) or collections.Counter([tuple(w)]))
    group = list(range(len(pairs)))
    for i in range(len(pairs)):
        for j in range(i):
            if sum((runs[i] & runs[j]).values()) >= 0.8 * sum((runs[i] | runs[j]).values()):
                group = [group[j] if g == group[i] else g for g in group]
    want = {i: min(d for (d, _), g in zip(pairs, group) if g == group[k] and d is not None) for k, (i, _) in enumerate(pairs)}
    assert len(got) == len(pairs) and {r["doc_id"]: r["class_id"] for r in got} == want


def test_pairs_within_a_large_template_family_are_found(spark):
    """Texts on one template are alike at 0.77, and two of them each time at 0.81."""
    rows = [(k, f"{words_of(352)} {words_of(11, 1000 + 11 * (k // 2))} {words_of(41, 10000 + 41 * k)}") for k in range(600)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {k: k - k % 2 for k in range(600)}


def test_quality_rule_counts(docs):
    for r in quality_rules.measure(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_small_source_is_judged_by_its_own_form(spark):
    """Tables beside much prose are kept in a small source as in a larger one; in a source of prose they are not."""
    def table(k):
        return words_of(80, 90 * k).replace(" ", " | ")

    rows = [(k, words_of(80, 90 * k), "en", "news", 0, "", "") for k in range(3000)] + [(3000, table(3000), "en", "news", 0, "", "")]
    rows += [(4000 + k, table(k), "en", "small" if k < 60 else "larger", 0, "", "") for k in range(660)]
    dropped = quality_rules.filter_quality(spark.createDataFrame(rows, COLUMNS)).where("not kept").collect()
    assert [r["doc_id"] for r in dropped] == [3000]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_pieces_that_are_met_again_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 6)
    merged = []
    pieces = tokens.remembered_pieces(tokens.shared_tokenizer(TOKENIZER), lambda ids: merged.append(tuple(ids)) or tuple(ids))
    often = tuple(pieces.tokenizer.encode("often").ids)
    for k in range(10):
        values, said, first = pieces.of(pa.array(["often", f" {'x' * (k + 1)} {'y' * (k + 1)}"]))
        assert values[said[first[0]]] == often
    assert merged.count(often) == 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_tokens_match_the_tokenizer(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, TOKENIZER).collect()} == {k: len(v) for k, v in ids.items()}
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, TOKENIZER, end_id=2)
    files = token_files.read_token_files(spark, path)
    assert {r["doc_id"]: r["ids"] for r in files.collect()} == {k: [*v, 2] for k, v in ids.items()}
    start = 0
    for r in token_files.with_starts(token_files.with_checksums(files), files).orderBy("doc_id", "start").collect():
        whole = [*ids[r["doc_id"]], 2]
        assert (r["start"], r["n_tokens"]) == (start, len(whole))
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in whole))
        start += len(whole)


def test_classifiers_on_held_out_documents(spark):
    """Labels of a third of the documents are kept from the toxicity chain; quality is learnt without labels."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").repartition(4)
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("junk", 1 - F.col("quality"))
    scored = toxicity.score_toxicity(docs, labels.where("doc_id % 3 <> 0"), ("junk", "toxic"))
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", (F.col("p_toxic") >= 0.5).cast("int").alias("said")).collect()
    toxic = [r["said"] for r in held_out if r["toxic"]]
    assert sum(toxic) >= 0.75 * len(toxic)  # about 300 toxic texts in four languages to learn from
    assert sum(r["said"] for r in held_out if not r["toxic"]) <= 0.01 * len(held_out)
    kept = {r["doc_id"] for r in quality_model.keep_good(docs).select("doc_id").collect()}
    good, bad = ([r["doc_id"] in kept for r in labels.where(f"quality = {q}").collect()] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_filters_keep_columns_of_the_names_they_use(spark):
    table = spark.createDataFrame([(1, words_of(60), "mine", "yours", "a")], "doc_id long, text string, quality string, leaks string, terms string")
    items = spark.createDataFrame([(1, words_of(30, 9000))], "item_id long, text string")
    want = [tuple(r) for r in table.collect()]
    for result in (quality_model.keep_good(table, 0), decontamination.drop_leaked(table, items), privacy.sanitise(table)):
        assert result.columns == table.columns and [tuple(r) for r in result.collect()] == want


def test_different_words_do_not_depend_on_length():
    texts = [words_of(400), " ".join([words_of(400)] * 2), "a b c d e " * 4000, words_of(9000), "", None]
    counts = quality_model.different_words(Splitter()(pa.array(texts, pa.string())))
    def plain(text):
        words = WORD.findall(text or "")
        return sum(len(set(words[k : k + quality_model.STRETCH])) for k in range(0, len(words), quality_model.STRETCH))
    assert counts.tolist() == [plain(t) for t in texts]


def test_empty_tables_and_clashing_columns(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, junk int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for table in (empty, docs):
        n = table.count()
        assert mixing.mix_sources(table).columns == table.columns
        assert sharding.shard_documents(table, 3).count() == n
        assert privacy.find_personal_data(table).count() == n
        assert decontamination.drop_leaked(table, items).count() == n
        assert near_duplicates.near_duplicate_classes(table).count() == n
        assert quality_rules.filter_quality(table).count() == n
        assert quality_model.score_quality(table).count() == n
        assert toxicity.score_toxicity(table, labels, ("junk", "toxic")).count() == n
        assert near_duplicates.keep_one_of_each(table).columns == table.columns
