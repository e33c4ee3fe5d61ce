"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  Other words can reveal them just
as well: if a name stands in hardly any text without a certain e-mail address,
whoever reads the name knows the address.  How much a term ``t`` tells about an
entity ``e`` is their pointwise mutual information, and it can at most be the
entity's whole information content,

    PMI(e; t) = log(N * n(e, t) / (n(e) * n(t)))   <=   IC(e) = log(N / n(e)),

with ``n`` counting the documents of the corpus, wherever in them the two stand.
The difference is what remains unknown, ``-log(n(e, t) / n(t))``.  A term that
leaves less than one bit, and less than a tenth of ``IC(e)``, discloses the
entity and is treated like it, if it also stands in half of the entity's documents.
Otherwise every word that only one source uses would disclose that source's address.

Few documents prove little, and copies prove no more than one document does.  So
the share ``n(e, t) / n(t)`` is replaced by the lower end of its confidence
interval, for as many observations as the term has different neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm.common import let, put_back, read_table, save, set_aside

# The patterns only ever start where a run of their first characters does and
# never give back what they have matched, so their time is linear in the text.
PATTERNS = {
    "email": "(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to be worth trying.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "(?:[0-9][\\x20-]?){13}[0-9]", "phone": "\\+[0-9]"}
KINDS = [*PATTERNS, "term"]

KNOWN = 0.5  # share of a term's documents with the entity that leaves one bit unknown
DISCLOSES = 0.9  # of the entity's information content
Z = 1.645  # one-sided confidence of 95%
LEAST = math.ceil(Z * Z * KNOWN / (1 - KNOWN))  # with fewer documents no confidence interval lies above KNOWN
NEIGHBOURS = 3  # words on either side that tell one use of a term from another
NO_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, "\\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _only_valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _blocks(items: Column) -> Column:
    """``items`` cut into about as many blocks as each has items.

    What grows with every step of a fold is copied each time; folding blocks
    first copies little, however many items a text has.
    """
    def cut(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        numbers = F.sequence(F.lit(0), F.ceil(F.size(items) / width).cast("int") - 1)
        return F.when(F.size(items) > 0, F.transform(numbers, lambda k: F.slice(items, k * width + 1, width))).otherwise(F.array())

    return let(items, cut)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Start, kind, end and value of all matches; places are counted from the pieces between them."""
    def place(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
        number = F.lit(KINDS.index(kind))

        def state(at: Column, spans: Column) -> Column:
            return F.struct(at.alias("at"), spans.alias("spans"))

        def add(done: Column, step: Column) -> Column:
            begin = done["at"] + step["gap"]
            end = begin + F.length(step["value"])
            span = F.struct(begin.alias("start"), number.alias("kind"), end.alias("end"), step["value"].alias("value"))
            return state(end, F.concat(done["spans"], F.array(span)))

        def add_block(done: Column, block: Column) -> Column:
            more = F.aggregate(block, state(done["at"], F.array().cast(NO_SPANS)), add)
            return let(more, lambda more: state(more["at"], F.concat(done["spans"], more["spans"])))

        return F.aggregate(_blocks(steps), state(F.lit(0), F.array().cast(NO_SPANS)), add_block, lambda done: done["spans"])

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: the addresses and numbers of each text, in order; none for a null text."""
    found = [
        F.when(F.col("text").rlike(HINTS[kind]), _only_valid(_matches(F.col("text"), F.lit(pattern), kind), kind))
        .otherwise(F.array().cast(NO_SPANS))
        for kind, pattern in PATTERNS.items()
    ]
    return docs.withColumn("entities", F.sort_array(F.concat(*found)))


def _words(text: Column) -> Column:
    """The words of three letters or more, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit("\\p{L}{3,}+"), F.lit(0))


def _uses(text: Column) -> Column:
    """Each word of ``_words`` with a hash of the words and numbers around it."""
    def around(words: Column) -> Column:
        near = [d for d in range(-NEIGHBOURS, NEIGHBOURS + 1) if d]
        uses = F.transform(words, lambda word, i: F.struct(
            word.alias("term"), F.xxhash64(*[F.when(i + d >= 0, F.get(words, i + d)) for d in near]).alias("place")))
        return F.filter(uses, lambda use: use["term"].rlike("^\\p{L}{3}"))

    return let(F.regexp_extract_all(F.lower(text), F.lit("\\p{L}++|\\p{N}++"), F.lit(0)), around)


def _surely(share: Column, n: Column) -> Column:
    """Lower end of the confidence interval (Wilson's) of a ``share`` seen in ``n`` observations."""
    middle = share + Z * Z / (2 * n)
    return (middle - Z * F.sqrt(share * (1 - share) / n + Z * Z / (4 * n * n))) / (1 + Z * Z / n)


def repeated_entities(entities: DataFrame) -> DataFrame:
    """``entity, doc_id, n_entity`` of the entities in enough documents to say something about terms.

    Entities that stand in the same documents, such as those of one address
    list, have the same terms; only one of them is kept.
    """
    once = entities.where("doc_id is not null").distinct()
    sets = once.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("doc_id")).alias("docs"))
    kept = sets.where(F.col("n_entity") >= LEAST).groupBy("n_entity", "docs").agg(F.min("entity").alias("entity"))
    return once.join(kept.select("entity", "n_entity"), "entity")


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``doc_id, terms``: the terms in each document that disclose an entity of the corpus.

    ``entities`` has ``doc_id`` and ``entity``.  Rows without an id have no part in this.
    """
    docs = docs.where("doc_id is not null")
    known = save(repeated_entities(entities), "privacy-repeated")
    uses = (
        docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.inline(_uses(F.col("text"))))
        .groupBy("doc_id", "term").agg(F.min("place").alias("place")))
    # Of n uses with equal and different neighbours, those that differ count: n * n / (sum of squares).
    n = F.col("n")
    pairs = save(
        uses.join(known, "doc_id").groupBy("entity", "n_entity", "term", "place").agg(F.count("*").alias("n"))
        .groupBy("entity", "n_entity", "term").agg(F.sum("n").alias("both"), (F.sum("n") * F.sum("n") / F.sum(n * n)).alias("different"))
        .where((F.col("different") >= Z * Z * KNOWN / (1 - KNOWN)) & (F.col("both") >= KNOWN * F.col("n_entity"))), "privacy-pairs")
    # Most terms that an entity meets are common words.  They are counted in each task
    # first, and only the few that disclose something are looked for by document.
    said = docs.select("doc_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    n_term = said.groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("total"))
    told = F.least(F.lit(1.0), F.col("both") / F.col("n_term"))  # repeated rows of one id may count twice
    needed = F.greatest(F.lit(KNOWN), F.pow(F.col("n_entity") / F.col("total"), F.lit(1 - DISCLOSES)))
    disclosing = save(
        n_term.join(pairs, "term").join(F.broadcast(total))  # one row
        .where(_surely(told, F.col("different")) >= needed).select("term").distinct(), "privacy-terms")
    return said.join(disclosing, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities`` and ``spans``: the entities and the terms that disclose one.

    A span has its ``start`` and ``end`` in characters, its ``kind`` (an index
    into ``KINDS``) and its ``value``.  Terms inside an entity are not listed
    again.  Null texts have no spans; rows without an id get no terms.
    """
    docs = with_entities(docs.drop("entities", "spans"))
    entities = save(docs.select("doc_id", F.explode("entities").alias("e")).select("doc_id", F.lower("e.value").alias("entity")), "privacy-entities")
    terms = save(disclosing_terms(docs.select("doc_id", "text"), entities), "privacy-found").select(F.col("doc_id").alias("_of"), F.col("terms").alias("_terms"))
    pattern = F.concat(F.lit("(?iu)(?<!\\p{L})(?:"), F.array_join("_terms", "|"), F.lit(")(?!\\p{L})"))
    outside = F.filter(
        _matches(F.col("text"), pattern, "term"),
        lambda t: ~F.exists("entities", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    spans = F.when(F.col("_terms").isNull(), F.col("entities")).otherwise(F.sort_array(F.concat("entities", outside)))
    return docs.join(terms, docs.doc_id == terms["_of"], "left").withColumn("spans", spans).drop("_of", "_terms")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, such as ``[email]``; terms are taken out."""
    names = F.array(*[F.lit("" if k == "term" else f"[{k}]") for k in KINDS])

    def state(at: Column, text: Column) -> Column:
        return F.struct(at.alias("at"), text.alias("text"))

    def replace_block(done: Column, block: Column) -> Column:
        # Places are looked up in the block's own part of the text, not in all of it.
        begin = done["at"]
        part = F.substring(text, begin + 1, F.greatest(F.array_max(F.transform(block, lambda s: s["end"])) - begin, F.lit(0)))

        def replace(part: Column) -> Column:
            def one(done: Column, s: Column) -> Column:
                kept = F.substring(part, done["at"] - begin + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
                name = F.when(s["start"] >= done["at"], F.get(names, s["kind"])).otherwise("")
                return state(F.greatest(done["at"], s["end"]), F.concat(done["text"], kept, name))

            return F.aggregate(block, state(begin, F.lit("")), one)

        return let(let(part, replace), lambda more: state(more["at"], F.concat(done["text"], more["text"])))

    return F.aggregate(_blocks(spans), state(F.lit(0), F.lit("")), replace_block,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in its texts; all other columns stay as they are."""
    found = find_personal_data(set_aside(docs, "entities", "spans"))
    return put_back(found.withColumn("text", redacted(F.col("text"), F.col("spans"))), docs)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("entities", lambda s: F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"]))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("entities")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
