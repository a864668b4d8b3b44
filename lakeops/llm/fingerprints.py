"""Document fingerprints by one-permutation MinHash, in DataFrame functions alone.

Each five-word shingle of a text is hashed once. The hash's top bits choose one of
``BINS`` bins and each bin keeps its smallest hash. An empty bin borrows from a full bin
that a hash of the two bin numbers picks, uniformly and alike for every text (optimal
densification). Only the low ``BITS`` bits of each bin are stored, packed into
integers; the estimate of similarity corrects for the matches this makes by chance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 4
PER_WORD = 64 // BITS
ROWS_PER_RANGE = 5_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWEST_ID = -(1 << 63)


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text`` as an array of longs.

    Texts of under five words have one shingle of all their words. Null and empty texts
    and texts without words share one fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), "")
    df = df.withColumn("_words", words)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, F.lit(SHINGLE_WORDS))))
    df = df.withColumn("_sorted", F.sort_array(hashes)).drop("_words")
    # Sorted hashes lie bin by bin, the smallest of each bin first.
    leads = F.filter("_sorted", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_sorted", i - 1))))
    df = df.withColumn("_full", leads).drop("_sorted")
    df = df.withColumn("_empty", F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), F.transform("_full", _bin)))

    def low(b: Column, h: Column) -> Column:
        return F.shiftleft(b, BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << BITS) - 1)))

    # A pick's high bits are the hash of both bin numbers, its low bits what is borrowed.
    def borrow(b: Column) -> Column:
        picks = F.transform("_full", lambda h: low(F.shiftright(F.xxhash64(b, _bin(h)), BITS), h))
        return low(b, F.array_min(picks))

    bins = F.sort_array(F.concat(F.transform("_full", lambda h: low(_bin(h), h)), F.transform("_empty", borrow)))
    df = df.withColumn("_bins", bins).drop("_full", "_empty")

    def pack(k: int) -> Column:
        part = F.slice("_bins", k * PER_WORD + 1, PER_WORD)
        return F.aggregate(part, F.lit(0).cast("long"), lambda acc, x: F.shiftleft(acc, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1))))

    # One expression for each integer: inside a loop over them, the bins would be computed anew each time.
    return df.withColumn(name, F.array(*map(pack, range(BINS // PER_WORD)))).drop("_bins")


def likeness(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of shingles that the texts of two fingerprints have in common."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    unlike = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda acc, n: acc + n)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def with_next(df: DataFrame, columns: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``next_<column>``: the values of the next row by descending doc_id; the last
    row is followed by the first.

    Rows without doc_id come last, and rows with equal ids in the order of their texts'
    hashes. The ids are cut into ranges of about ``rows_per_range`` rows; each range is
    put in order by itself, with a copy of the row that follows it at its end.
    """
    df = df.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)))
    ids = df.agg(F.count(F.lit(1)).alias("n"), F.max("_id").alias("last")).first()
    ranges = max(1, math.ceil(ids["n"] / rows_per_range))
    cuts = df.agg(F.percentile_approx("_id", [k / ranges for k in range(1, ranges + 1)], 20 * ranges).alias("cuts")).first()["cuts"]
    cuts = sorted({*(cuts or []), ids["last"] or 0})
    known = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    # Binary search: the number of cuts below the id, one bit of it at a time.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])

    def step(below: Column, jump: Column) -> Column:
        return F.when(F.get(known, below + jump - 1) < F.col("_id"), below + jump).otherwise(below)

    df = df.withColumn("_range", F.aggregate(steps, F.lit(0), step))
    own = F.struct(F.col("_range").alias("_part"), F.lit(False).alias("_copy"))
    ahead = F.struct(((F.col("_range") + 1) % len(cuts)).alias("_part"), F.lit(True).alias("_copy"))
    closes = F.get(known, F.col("_range")) == F.col("_id")
    df = df.select("*", F.inline(F.when(closes, F.array(own, ahead)).otherwise(F.array(own))))
    order = Window.partitionBy("_part").orderBy("_copy", F.desc("_id"), F.xxhash64("text"))
    df = df.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return df.where(~F.col("_copy")).drop("_id", "_range", "_part", "_copy")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a version whose second half comes from the next
    document, to show how the likeness of fingerprints follows the texts.

    Null texts count as empty; repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    df = with_fingerprint(docs.select("doc_id", text.alias("text")), "text", "print")
    df = with_next(df, ["text", "print"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    df = df.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "print", edited.alias("edited"), likeness("print", "next_print").alias("near_next")
    )
    return with_fingerprint(df, "edited", "edited_print").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        "near_next",
    )
