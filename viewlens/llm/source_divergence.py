"""Audit how far each source of a corpus differs in wording from the others of its language.

Each text is lower-cased and cut into terms by one translation of its bytes: a
table turns A-Z into a-z and everything that separates terms into spaces.  A
counter per document gives its terms and their frequencies.  Tasks add these up
per language and source, and only terms that occur travel further: what a source
has in common with another by lacking the same terms is worked out from their
number alone.

Shares are whole numbers, ``p = 1 + 10**9 * (count + 1) div (N + V)`` for a term
with ``count`` occurrences among N, given V terms in the language.  The
difference between shares p and q is ``(p - q)**2 div q``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import saved
from viewlens.llm.words import text_chunks

MIN_DOCS = 3  # of a language that hold a term, for the term to count
TOP_TERMS = 200
TERMS_HELD = 500_000  # that a task adds up before it passes them on
# Lower-cases A-Z and blanks all bytes that are neither letters nor part of longer characters.
FOLD = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each source, and how many documents hold it: (lang, source, term, count, docs).

    A null text, lang or source counts as empty.  Each source also has a row
    with a null term, so that one without terms is not forgotten.
    """

    def rows(groups: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (counts, holders) in groups.items():
            for column, values in zip(columns, ([lang] * (len(counts) + 1), [source] * (len(counts) + 1), [None, *counts], [0, *counts.values()], [0, *map(holders.get, counts)]), strict=True):
                column += values
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, [*GROUP, "term", "count", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        for batch in text_chunks(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                terms = Counter(text.translate(FOLD).split())
                counts, holders = groups[lang, source]
                counts.update(terms)
                holders.update(terms.keys())
            if sum(len(counts) for counts, _ in groups.values()) > TERMS_HELD:
                yield rows(groups)
                groups.clear()
        yield rows(groups)

    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in (*GROUP, "text")))
    counted = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    # Dealt out by term, so that no later step on the terms of a language moves them again.
    return counted.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """A term's share of all occurrences, in billionths, as a whole number of at least 1."""
    return F.expr(f"1 + (1000000000 * CAST({count} + 1 AS DECIMAL(28, 0))) div ({total} + {terms})")


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language (documents: lang, source, text).

    Returns (lang, source, part, item, value, rank).  Part ``pair`` gives the
    difference from each other source of the language, summed over all terms
    that at least ``min_docs`` of its documents hold.  Part ``term`` gives the
    ``top`` terms that the source uses more than its language as a whole.  Both
    rank from the largest difference down, equal ones by item.  Repeated
    documents count each time.  A language with one source has no pairs.
    """
    in_language = Window.partitionBy("lang", "term")
    counted = count_terms(docs).withColumns({"lang_docs": F.sum("docs").over(in_language), "lang_count": F.sum("count").over(in_language)})
    counted = saved(counted.where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).drop("docs", "lang_docs"), "terms")
    kept = counted.where("term is not null")

    languages = kept.groupBy("lang", "term").agg(F.sum("count").alias("count")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    sources = counted.groupBy(*GROUP).agg(F.sum("count").alias("total")).join(languages, "lang", "left").fillna(0, ["terms", "lang_total"])
    # The share of a term that a source lacks; without terms in the language it is never used.
    sources = saved(sources.withColumn("absent", F.when(F.col("terms") > 0, share("0", "total", "terms"))), "sources")

    shares = kept.join(sources, GROUP).withColumns({"p": share("count", "total", "terms"), "q": share("lang_count", "lang_total", "terms")})
    typical = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))

    others = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    neither = sources.join(others, "lang").where("source != item").select(*GROUP, "item", F.when(F.col("terms") > 0, F.col("terms") * difference("absent", "other_absent")).otherwise(0).alias("value"))
    # Corrections for terms that one of two sources has, taken from how many terms it has how often.
    levels = shares.groupBy(*GROUP, "absent", "p").agg(F.count("*").alias("n")).join(others, "lang").where("source != item")
    mine = levels.select(*GROUP, "item", (F.col("n") * (difference("p", "other_absent") - difference("absent", "other_absent"))).alias("value"))
    theirs = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * (difference("other_absent", "p") - difference("other_absent", "absent"))).alias("value"))
    # And for those that both have.
    left = shares.select("lang", "term", "source", "p", "absent")
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other"), F.col("absent").alias("other_absent"))
    correction = difference("p", "other") - difference("p", "other_absent") - difference("absent", "other") + difference("absent", "other_absent")
    both = left.join(right.hint("merge"), ["lang", "term"]).where("source != item").select(*GROUP, "item", correction.alias("value"))
    summed = neither.unionAll(mine).unionAll(theirs).unionAll(both).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = summed.select(*GROUP, F.lit("pair").alias("part"), "item", "value")

    largest = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    columns = [*GROUP, "part", "item", "value", "rank"]
    return pairs.withColumn("rank", largest).select(columns).unionAll(typical.withColumn("rank", largest).where(F.col("rank") <= top).select(columns))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return divergences(spark.read.parquet(f"{folder}/documents.parquet"))
