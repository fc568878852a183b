"""Find and remove personal data, and the terms around it that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, card and telephone numbers. The corpus then
tells how much each term discloses them. The measure is the pointwise mutual information of term and entity over whole
documents, as a share of the entity's own information. Most entities are too rare to tell anything alone, so evidence is
also pooled over the entities of a family and of a kind. A term that reaches the threshold gives the entity away almost
as well as the entity itself, and is generalised wherever it occurs. All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.llm.near_duplicates import probably_in
from tramclock.llm.scratch import stored

#: Patterns by kind, in the order that spans of equal start take. Look-behinds and possessive repeats keep the matches
#: of the plain patterns and make long runs of digits or letters take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match at all; most texts are passed over after this quick look.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
MARKS = [f"[{kind.upper()}]" for kind in KINDS]
TERM = r"[\p{L}\p{N}]+"
#: Code points on either side of an entity by which copies of a text are known.
CONTEXT = 60
#: Documents, copies counted once, in which a term must meet a pool of entities before their link counts as evidence.
LEAST_CONTEXTS = 3
#: A stretch of a text with up to 64 whole terms, and what stands around them.
STRETCH = r"[^\p{L}\p{N}]*+(?:[\p{L}\p{N}]++[^\p{L}\p{N}]*+){1,64}+"
#: Share of an entity's information at which a term discloses it.
DISCLOSURE = 0.8
SPAN = "struct<start: int, rank: int, end: int, value: string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def part(i: Column) -> Column:
        digit = F.ascii(F.substr(number, F.length(number) - i, F.lit(1))) - 48
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(12, 19), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return value.isNotNull()


def matches(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Valid matches with their places in code points: the pieces between matches tell where each one starts."""
    valid = valid or (lambda value: is_valid(kind, value))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def add(held: Column, pair: Column) -> Column:
        start = held["at"] + F.length(pair["piece"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), pair["value"].alias("value"))
        spans = F.when(valid(pair["value"]), F.concat(held["spans"], F.array(span))).otherwise(held["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), found.alias("value"))
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(pairs, first, add, lambda held: held["spans"])
    return F.when(text.rlike(SIGNS.get(kind, "")) & F.exists(found, valid), spans).otherwise(none)


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def pools_of(span: Column) -> Column:
    """What an entity's evidence is pooled by: its value, the family it shares with its neighbours, and its kind.

    A family is a mail domain, a network, a card issuer or a block of telephone numbers.
    """
    value, number = F.lower(span["value"]), digits(span["value"])
    by_kind = {
        "email": (value, F.substring_index(value, "@", -1)), "ip": (value, F.substring_index(value, ".", 3)),
        "card": (number, F.substr(number, F.lit(1), F.lit(6))), "phone": (number, F.substr(number, F.lit(1), F.length(number) - 4)),
    }

    def pick(level: int) -> Column:
        return F.get(F.array(*(by_kind[kind][level] for kind in PATTERNS)), span["rank"])

    rank = span["rank"].cast("string")
    return F.array(F.concat_ws(" value ", rank, pick(0)), F.concat_ws(" family ", rank, pick(1)), rank)


def found_spans(documents: DataFrame) -> DataFrame:
    """For each row its ``doc_id``, a ``row_key`` of id and text, and its ``spans``.

    Rows with spans also have their ``pools``, the ``terms`` of the whole text outside the spans, and ``around``, a hash of
    what stands next to the first span, which copies of a text share.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), row_key())
    rows = rows.withColumn("spans", F.array_sort(F.concat(*(matches(F.col("text"), p, k) for k, p in PATTERNS.items()))))
    some, first = F.size("spans") > 0, F.get("spans", F.lit(0))
    start = F.greatest(first["start"] - CONTEXT, F.lit(0))
    around = F.xxhash64(F.lower(F.substr("text", start + 1, first["end"] - start + CONTEXT)))
    outside = without_spans(F.col("text"), F.col("spans"), [" "] * len(KINDS))
    return rows.select(
        "doc_id", "row_key", "spans", F.when(some, F.array_distinct(F.flatten(F.transform("spans", pools_of)))).alias("pools"),
        F.when(some, terms_of(outside)).alias("terms"), F.when(some, around).alias("around"),
    )


def row_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key")


def telling_pools(holders: DataFrame) -> DataFrame:
    """Each ``pool`` met in LEAST_CONTEXTS texts or more, with its ``entities``; in others no term can count as evidence."""
    seen = holders.select("around", F.explode("pools").alias("pool")).groupBy("pool", "around").agg(F.count("*").alias("n"))
    seen = seen.groupBy("pool").agg(F.sum("n").alias("entities"), F.count("*").alias("contexts"))
    return seen.where(F.col("contexts") >= LEAST_CONTEXTS).select("pool", "entities")


def met_terms(holders: DataFrame, seen: DataFrame) -> DataFrame:
    """Each ``pool`` of ``seen`` and ``term`` with ``both``, the rows of ``holders`` that have both, and their ``contexts``.

    A few other pools can be among them.

    Most rows share their surroundings with no other. Each of those is a context of its own, so they are only counted.
    """
    copied = holders.groupBy("around").count().where("count > 1").select("around", F.lit(True).alias("copied"))
    pools = holders.join(copied, "around", "left").select("around", "copied", "terms", F.explode("pools").alias("id"))
    pools = probably_in(pools, seen.select(F.col("pool").alias("id")))
    pairs = pools.select("around", "copied", F.col("id").alias("pool"), F.explode("terms").alias("term"))
    alone = pairs.where("copied IS NULL").select("pool", "term", F.lit(1).cast("long").alias("n"))
    copies = pairs.where("copied").groupBy("pool", "term", "around").agg(F.count("*").alias("n")).select("pool", "term", "n")
    return alone.unionByName(copies).groupBy("pool", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Each ``term`` whose mutual information with a pool of entities, over whole documents, reaches the threshold."""
    holders = found.where("pools IS NOT NULL")
    # Most entities are rare. Only the pools that can tell anything are paired with terms, and only terms met there are counted.
    seen = stored(telling_pools(holders), "entity-pools")
    met = met_terms(holders, seen)
    met = stored(met.where(F.col("contexts") >= LEAST_CONTEXTS), "entity-terms")
    corpus = probably_in(documents.select(F.explode(terms_of(F.col("text"))).alias("id")), met.select(F.col("term").alias("id")))
    corpus = corpus.groupBy(F.col("id").alias("term")).agg(F.count("*").alias("terms"))
    size = documents.count()
    information = F.log(F.lit(size) / F.col("entities"))
    mutual = F.log(F.lit(size) * F.col("both") / F.col("entities") / F.col("terms"))
    pairs = met.join(seen, "pool").join(corpus, "term")
    return pairs.where((information > 0) & (mutual >= DISCLOSURE * information)).select("term").distinct()


def stretches(text: Column) -> Column:
    """The text cut into stretches, each with its place; without a term there is none."""

    def add(held: Column, piece: Column) -> Column:
        found = F.concat(held["found"], F.array(F.struct(held["at"].alias("at"), piece.alias("piece"))))
        return F.struct((held["at"] + F.length(piece)).alias("at"), found.alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at: int, piece: string>>").alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(STRETCH), F.lit(0)), first, add, lambda held: held["found"])


def term_spans(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of ``terms`` in ``documents``: ``row_key`` and ``telling``, an array of spans.

    Whole texts stay where they are read; only the stretches that hold a term are joined.
    """
    terms = terms.withColumnRenamed("term", "id")
    held = probably_in(documents.select(row_key(), F.explode(terms_of(F.col("text"))).alias("id")), terms).join(terms, "id")
    held = stored(held.select(F.col("row_key").alias("id")).distinct(), "telling-rows")
    texts = probably_in(documents.select(row_key().alias("id"), "text"), held)
    pieces = texts.select(F.col("id").alias("row_key"), F.inline(stretches(F.col("text"))))
    pieces = probably_in(pieces.select("*", F.explode(terms_of(F.col("piece"))).alias("id")), terms).join(terms, "id")
    places = pieces.select("row_key", "at", F.inline(matches(F.col("piece"), TERM, "term", lambda value: F.lower(value) == F.col("id"))))
    span = F.struct((F.col("start") + F.col("at")).alias("start"), "rank", (F.col("end") + F.col("at")).alias("end"), "value")
    return places.groupBy("row_key").agg(F.collect_set(span).alias("telling"))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and ``spans`` of every row of ``documents`` (doc_id, text).

    A span has start, rank (its kind's place in KINDS), end and value; places are code points, the end exclusive. Null and
    empty texts have no spans. Repeated rows repeat in the result.
    """
    found = stored(found_spans(documents), "personal-data")
    terms = stored(disclosing_terms(documents, found), "disclosing-terms")
    rows = found.select("doc_id", "row_key", "spans").join(term_spans(documents, terms), "row_key", "left")
    apart = F.filter("telling", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("telling").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart)))
    return rows.select("doc_id", "row_key", spans.alias("spans"))


def without_spans(text: Column, spans: Column, marks: list[str] = MARKS) -> Column:
    """The text with every span replaced by the mark of its kind; what overlaps an earlier span goes with it."""
    names = F.array(*map(F.lit, marks))

    def cut(held: Column, span: Column) -> Column:
        between = F.substr(text, held["at"] + 1, span["start"] - held["at"])
        added = F.when(span["start"] >= held["at"], F.concat(held["text"], between, F.get(names, span["rank"]))).otherwise(held["text"])
        return F.struct(added.alias("text"), F.greatest(held["at"], span["end"]).alias("at"))

    first = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cleaned = F.aggregate(spans, first, cut, lambda held: F.concat(held["text"], F.substr(text, held["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing terms generalised in ``text``; other columns and null texts stay."""
    spans = personal_data(documents).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    keyed = documents.select(F.struct("*").alias("row"), row_key(), F.col("text"))
    cleaned = keyed.join(spans, "row_key", "left").withColumn("cleaned", F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans"))))
    return cleaned.select(*(F.col("cleaned" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns))
