"""Cross-site boilerplate: lines that many sites repeat.

A HyperLogLog sketch per line counts the distinct sites it appears on; sketches merge
as they are aggregated, so a line on every page costs no more than a rare one. Lines
whose estimate is near the threshold are counted exactly. Short lines can be alike by
chance, so many sites must have them; a passage of ``LONG_WORDS`` words or more is a copy
wherever it appears, so few sites are enough. A line found to be
boilerplate stays in its first document (smallest doc_id) and goes from all others,
so no text is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.columns import unused_name
from lakeops.session import stored

MIN_SITES = 10
LONG_MIN_SITES = 3
LONG_WORDS = 50
MIN_WORDS = 3
NEAR = 0.15
SKETCH_LOG_SIZE = 10


def _line_hash(line: Column) -> Column:
    """Hash of a line without surrounding white space; null if it has under ``MIN_WORDS`` words."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(F.size(F.split(trimmed, r"\s+", MIN_WORDS)) >= MIN_WORDS, F.xxhash64(trimmed))


def _is_long(line: Column) -> Column:
    return line.rlike(rf"^\s*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S")


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """The hashed lines of all documents, stored, since several steps need them: (doc_id,
    site, line, long)."""
    marked = F.transform(F.split("text", "\n"), lambda line: F.struct(_line_hash(line).alias("line"), _is_long(line).alias("long")))
    lines = docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.inline(marked))
    return stored(lines.where("line is not null"), "lines")


def _on_many_sites(lines: DataFrame, min_sites: int) -> DataFrame:
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites"),
        F.min("doc_id").alias("keeper"),
        F.when(F.max("long"), min(LONG_MIN_SITES, min_sites)).otherwise(min_sites).alias("needed"),
    )
    spread = stored(spread.where(F.col("sites") >= F.col("needed") * (1 - NEAR)), "spread-lines")
    clear = F.col("sites") > F.col("needed") * (1 + NEAR)
    unsure = spread.where(~clear).select("line", "keeper", "needed")
    exact = (
        lines.select("line", "site")
        .join(unsure, "line")
        .groupBy("line", "keeper", "needed", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line", "keeper", "needed")
        .agg(F.count("one").alias("sites"))
    )
    return spread.where(clear).select("line", "keeper").unionByName(exact.where("sites >= needed").select("line", "keeper"))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """One row (line, keeper) per line hash found on at least ``min_sites`` sites, or
    ``LONG_MIN_SITES`` if that is less and the line is long; keeper is the smallest
    doc_id with the line."""
    return _on_many_sites(_lines(docs, site), min_sites)


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source", count_as: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines cut from ``text``; their number goes to a new
    column ``count_as`` if one is named.

    Needs ``doc_id``, ``text`` and the ``site`` column; all other columns stay as they
    are (but ``n_chars``, if present, follows the new text). Lines end at newlines and
    are compared without surrounding white space; lines of under ``MIN_WORDS`` words
    always stay. A null site counts as one site. Null texts stay null, and a document
    keeps its row even if all its lines go. Rows that share a doc_id, repeated ones
    included, are treated alike.
    """
    lines = _lines(docs, site)
    known = stored(_on_many_sites(lines, min_sites), "boilerplate")
    cut, kept, owner = (unused_name(docs, name) for name in ("cut", "kept", "owner"))
    cuts = (
        lines.join(known, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias(owner))
        .agg(F.collect_set("line").alias(cut))
    )
    parts = F.split("text", "\n")
    rest = F.filter(parts, lambda line: ~F.coalesce(F.array_contains(cut, _line_hash(line)), F.lit(False)))
    out = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts[owner]), "left")
    touched = F.col(cut).isNotNull() & F.col("text").isNotNull()
    out = out.withColumn(kept, F.when(touched, rest))
    if count_as:
        out = out.withColumn(count_as, F.when(touched, F.size(parts) - F.size(kept)).otherwise(0).cast("long"))
    out = out.withColumn("text", F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(touched, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(owner, cut, kept)
