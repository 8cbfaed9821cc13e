"""Remove passages of several lines that repeat across a corpus.

Every pair of neighbouring lines is looked up in the whole corpus. Where repeated pairs follow each other,
a rolling hash over the lines and the edges of more frequent passages cut them into chunks. Both depend on the
lines alone, so a passage falls into the same chunks wherever it stands. Of equal chunks all but the first go.
At the edges of a passage, and where it is too short for a chunk of its own, single pairs extend this line by
line. The first copy of a chunk and of a pair is never cut by the removal of another one, so everything that is
removed can still be read in one place.

Lines are compared by their SHA-256 digests, which no two different texts are known to share, so no text has to
move for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpworks.llm.rows import free_prefix, with_results
from dumpworks.plans.workspace import stored

CHUNK_PAIRS = 8
"""One pair of neighbouring lines in so many ends a chunk."""


def text_lines(text: Column) -> Column:
    """The text as an array of lines; joined by line feeds they give the text back."""
    return F.split(text, "\n", -1)


def line_pairs(docs: DataFrame) -> DataFrame:
    """``doc, place, start, end, digest`` of all neighbouring lines; blank lines between them don't count."""
    doc = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    numbered = F.transform(text_lines(F.col("text")), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    full = docs.select(doc.alias("doc"), F.filter(
        numbered, lambda item: item["line"].rlike(r"[^\x20\x09-\x0D]")).alias("lines")).filter(F.size("lines") > 1)
    n = F.size("lines") - 1
    pairs = full.select("doc", F.posexplode(F.arrays_zip(
        F.slice("lines", F.lit(1), n).alias("a"), F.slice("lines", F.lit(2), n).alias("b"))).alias("place", "pair"))
    a, b = F.col("pair.a"), F.col("pair.b")
    return pairs.select("doc", "place", a["at"].alias("start"), b["at"].alias("end"),
                        F.unhex(F.sha2(F.concat_ws("\n", a["line"], b["line"]), 256)).alias("digest"))


def mark_edges(pairs: DataFrame) -> DataFrame:
    """Add ``edge``: the pair joins a passage to less frequent text."""
    near = Window.partitionBy("doc").orderBy("place")
    beside = [F.when(F.col("place") + step == move("place").over(near), move("n").over(near))
              for step, move in ((-1, F.lag), (1, F.lead))]
    return pairs.withColumn("edge", F.col("n") < F.greatest("n", *beside))


def repeated_chunks(pairs: DataFrame) -> DataFrame:
    """``doc, start, end``: the first copy of every chunk that occurs more than once."""
    inside = pairs.where(~F.col("edge") & (F.pmod(F.xxhash64("digest"), F.lit(CHUNK_PAIRS)) != 0))
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc").orderBy("place"))
    lines = F.array_sort(F.collect_list(F.struct("place", "digest")))
    chunks = inside.withColumn("run", run).groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), lines.alias("lines"))
    content = F.sha2(F.array_join(F.transform("lines", lambda line: F.hex(line["digest"])), "").cast("binary"), 256)
    return chunks.groupBy(content.alias("content")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "end")).alias("first")).where(
        "copies > 1").select("first.*")


def remove_repeated_passages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace ``text`` by the text without repeated passages and add ``n_lines`` and ``n_removed`` (lines).

    The first copy, by ``doc_id`` and position, stays. A line that repeats without a neighbour, and
    blank lines outside a passage, are never removed. A NULL text stays NULL, an empty text stays
    empty, and rows that repeat both id and text count as one document. The columns ``keep`` (all by
    default) stay.
    """
    keep = docs.columns if keep is None else keep
    p = free_prefix(docs)
    pairs = line_pairs(docs)
    repeated = pairs.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = stored(mark_edges(pairs.join(repeated, "digest")), "repeated-lines")
    origins = copies.groupBy("digest").agg(F.min(F.struct("doc", "start", "end")).alias("origin"))
    # A pair that shares a line with its own first copy, as in three equal lines, is part of that copy.
    later = copies.join(origins, "digest").select("doc", "start", "end", "origin")
    own = (F.col("doc") == F.col("origin.doc")) & (F.col("start") <= F.col("origin.end"))
    kept = later.where(own & (F.col("start") == F.col("origin.start"))).select("doc", "start", "end")
    kept = kept.unionByName(repeated_chunks(copies)).withColumn("kept", F.lit(True))
    spans = later.where(~own).select("doc", "start", "end").withColumn("kept", F.lit(False)).unionByName(kept)
    at = F.explode(F.sequence("start", "end"))
    removed = spans.select("doc", "kept", at.alias("at")).groupBy("doc").agg(F.array_except(
        F.collect_set(F.when(~F.col("kept"), F.col("at"))), F.collect_set(F.when(F.col("kept"), F.col("at")))).alias("removed"))
    removed = removed.where(F.size("removed") > 0)

    removed = removed.select(F.col("doc.id").alias(p + "id"), F.col("doc.hash").alias(p + "hash"),
                             F.col("removed").alias(p + "removed"))
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col(p + "id"))
                       & (F.xxhash64("text") == F.col(p + "hash")), "left")
    joined = joined.withColumn(p + "lines", text_lines(F.col("text")))
    lines, gone = F.col(p + "lines"), F.col(p + "removed")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.when(gone.isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*with_results([name for name in keep if name != "text"], {
        "text": text, "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size(gone), F.lit(0)).cast("long")}))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, repeated passages removed."""
    p = free_prefix(docs, "_in")
    inner = docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias(p))
    rows = remove_repeated_passages(inner)
    return rows.select(*[F.col("text") if c == "text" else F.col(p)[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the folder's ``documents`` table without repeated passages of lines."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
