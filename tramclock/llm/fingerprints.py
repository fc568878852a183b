"""Merkle fingerprints of documents.

A paragraph's node is the hash of its text, a section's node the hash of its paragraphs' nodes, and the root the
hash of the sections' nodes. Sections end at blank lines, paragraphs at line ends. The root tells whether two
texts are equal. Behind it the fingerprint lists, paragraph by paragraph, short tags of runs of a few words, so
fingerprints alone show which branches differ and how much two texts share. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run ends after four words or at the end of a sentence, so an edit changes no run beyond its sentence.
RUN = r"(?:\S*[^\s.!?]\s+){0,3}\S+"
#: Hexadecimal digits of a run's tag.
TAG = 6
#: Documents for each range of ids, and the most ranges.
RANGE_ROWS, MOST_RANGES = 1000, 2000


def fingerprint(text: Column) -> Column:
    """``root:tags,tags;tags``: paragraphs divided by commas, sections by semicolons; null counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), r"\n(?=[ \t\r]*\n)")

    def node(section: Column) -> Column:
        return F.sha2(F.array_join(F.transform(F.split(section, "\n"), lambda p: F.sha2(p, 256)), ""), 256)

    def tags(paragraph: Column) -> Column:
        runs = F.regexp_extract_all(paragraph, F.lit(RUN), F.lit(0))
        return F.array_join(F.transform(runs, lambda r: F.right(F.lpad(F.hex(F.xxhash64(r)), 16, "0"), F.lit(TAG))), "")

    root = F.sha2(F.array_join(F.transform(sections, node), ""), 256)
    listed = F.transform(sections, lambda s: F.array_join(F.transform(F.split(s, "\n"), tags), ","))
    return F.concat(root, F.lit(":"), F.array_join(listed, ";"))


def run_tags(fingerprint: Column) -> Column:
    """The tags of all runs of a fingerprint."""
    tags = F.regexp_replace(F.substring_index(fingerprint, ":", -1), "[,;]", "")
    return F.regexp_extract_all(tags, F.lit(f".{{{TAG}}}"), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Twice the shared distinct runs over those of both fingerprints; 1 for equal roots."""
    a, b = F.array_distinct(run_tags(one)), F.array_distinct(run_tags(other))
    both = F.size(a) + F.size(b)
    shared = F.when(both > 0, 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(both, F.lit(1))).otherwise(0.0)
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(shared)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``one`` whose branch differs in ``other`` or is missing there."""
    a, b = (F.split(F.substring_index(f, ":", -1), "[,;]") for f in (one, other))
    return F.filter(F.sequence(F.lit(0), F.size(a) - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))


def with_next(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with ``next_text``, the text of the next ``doc_id``; the first follows the last.

    Rows are dealt by ranges of ids, and the first document of each range also visits the range before it, so no
    task needs more than its range. Null ids come first; rows that repeat an id follow each other by text.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ranges = min(MOST_RANGES, max(1, rows.count() // RANGE_ROWS))
    cuts = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>")
    number = F.size(F.filter(cuts, lambda cut: cut < F.col("place")))
    firsts = [r.first for r in rows.groupBy(number.alias("range")).agg(F.min("place").alias("first")).orderBy("range").collect()]
    starts = F.array(*map(F.lit, firsts)).cast("array<long>")
    home = F.size(F.filter(starts, lambda start: start <= F.col("place")))
    visited = F.when(F.array_position(starts, F.col("place")) > 0, F.when(home > 1, home - 1).otherwise(len(firsts)))
    dealt = rows.select("*", F.posexplode(F.array_compact(F.array(home, visited))).alias("guest", "range"))
    return dealt.selectExpr(
        "doc_id", "text", "guest", "lead(text) OVER (PARTITION BY range ORDER BY guest, place, text) AS next_text"
    ).where("guest = 0").drop("guest")
