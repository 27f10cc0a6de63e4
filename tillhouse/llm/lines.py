"""Dropping lines that several documents share, all but their first copy.

Lines are compared by key: the line without ASCII white space at its ends, A-Z in lower case.
Keys of at least `min_chars` code points found in two documents or more keep their lines only in
the smallest doc_id. Only 128-bit hashes of keys are shuffled, never text. They are partitioned
by ranges of the hash, sorted by document and position, and one pass over each run sees the first
occurrence before all others. Hashes are uniform, so equal ranges hold about as many lines. The
outcome is one keep bitmap per document, of which only the 64-line words that drop something are
stored.

A key that very many documents share is divided by document over `SPREAD` tasks, each with its
own first occurrence; the smallest of these then decides. A sample of documents names the keys
to divide. It only affects how evenly the work is spread, not the result.

Null text counts as one empty line. A null doc_id comes after all others. Rows that repeat a
doc_id are told apart by their text and count as one document. Other columns stay as they are,
whatever their names; n_lines and n_dropped are replaced.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHARS = 10
SPREAD = 64
MOST_DIVIDED = 1024
RANGE_BITS = 16  # the hash is cut into 2 ** 16 ranges, however many tasks there are
SAMPLED = 64  # one document in so many is looked at for frequent keys
_SPACE = " \t\n\x0b\x0c\r"
_LAST = 2**63 - 1  # orders a null doc_id after all others


def line_key(line: Column) -> Column:
    """The form in which two lines are compared. lower() is exact, and faster, for ASCII text."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.char_length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _identified(docs: DataFrame) -> DataFrame:
    """_doc orders documents; _version tells rows with one doc_id but different texts apart.

    _others holds all columns but the text.
    """
    return docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"),
        F.coalesce("text", F.lit("")).alias("_text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_doc"),
        F.xxhash64("text").alias("_version"),
    )


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.select("_doc", "_version", F.posexplode(F.split("_text", "\n")).alias("at", "line"))
        .select("_doc", "_version", "at", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("_doc", "_version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(_doc, _version, keep, n_dropped) for each document that loses lines.

    keep maps the number of a 64-line word to its bits: bit i is set if line 64 * word + i stays.
    Words that are absent keep all their lines.
    """
    docs = _identified(docs)
    lines = _keyed_lines(docs, min_chars)
    sampled = docs.where(F.pmod(F.xxhash64("_doc"), F.lit(SAMPLED)) == 0)
    frequent = (
        _keyed_lines(sampled, min_chars).groupBy("h1").count().where("count > 1")
        .orderBy(F.desc("count"), "h1").limit(MOST_DIVIDED).select("h1", F.lit(True).alias("divided"))
    )
    lines = lines.join(F.broadcast(frequent), "h1", "left").withColumn(
        "part", F.when(F.col("divided"), F.pmod(F.xxhash64("_doc"), F.lit(SPREAD))).otherwise(F.lit(0))
    )
    lines = lines.withColumn("range", F.shiftrightunsigned("h1", 64 - RANGE_BITS)).repartition("range", "part")
    run = Window.partitionBy("range", "part", "h1", "h2").orderBy("_doc", "at")
    seen = (
        lines.withColumn("first_doc", F.first("_doc").over(run))
        .where(F.col("divided") | (F.col("_doc") > F.col("first_doc")))
        .select("_doc", "_version", "at", "h1", "h2", "divided", "first_doc")
        .checkpoint()
    )
    firsts = seen.where("divided").groupBy("h1", "h2").agg(F.min("first_doc").alias("first_of_all"))
    dropped = seen.join(F.broadcast(firsts), ["h1", "h2"], "left").where(
        F.col("_doc") > F.coalesce("first_of_all", "first_doc")
    )
    return (
        dropped.groupBy("_doc", "_version", F.expr("at div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("bits"))
        .groupBy("_doc", "_version")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with `text` cut to the lines that stay, and with n_lines and n_dropped."""
    kept_lines = F.expr(
        "filter(split(_text, '\\n'), (line, i) -> "
        "(shiftright(coalesce(_keep[i div 64], -1L), i % 64) & 1L) = 1L)"
    )
    text = F.when(F.col("_keep").isNull(), F.col("_text")).otherwise(F.array_join(kept_lines, "\n"))
    bitmaps = keep_bitmaps(docs, min_chars).withColumnsRenamed({"keep": "_keep", "n_dropped": "_dropped"})
    columns = [
        text.alias(c) if c == "text" else F.col("_others")[c].alias(c)
        for c in docs.columns if c not in ("n_lines", "n_dropped")
    ]
    return _identified(docs).join(bitmaps, ["_doc", "_version"], "left").select(
        *columns,
        F.size(F.split("_text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
