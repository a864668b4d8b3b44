"""The corpus operators applied to the stored tables.

Each function takes the session and the folder that holds the tables, and covers every
row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import quality, toxicity
from lakeops.llm.boilerplate import drop_boilerplate
from lakeops.llm.bpe import encode_documents, read_definition
from lakeops.llm.decontamination import benchmark_matches
from lakeops.llm.fingerprints import edited_fingerprints
from lakeops.llm.licenses import license_summary
from lakeops.llm.near_dedup import near_duplicate_classes
from lakeops.llm.repeats import cut_repeats
from lakeops.llm.secrets import secret_summary
from lakeops.llm.url_rules import default_rules, judge_urls
from lakeops.session import ensure_checkpoint_dir
from lakeops.sources.parquet import read_table

VOCABULARY_FILE = "word_bpe_49k.json"


def run_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; the labels of one fold in five are held out."""
    return toxicity.held_out_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"), 5, 0)


def run_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; the labels of one fold in three are held out."""
    return quality.held_out_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"), 3, 1)


def run_benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item and place."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("row_id")


def run_boilerplate_removal(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that many sources repeat."""
    ensure_checkpoint_dir(spark)
    return drop_boilerplate(read_table(spark, base, "documents"), count_as="removed_lines")


def run_license_summary(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document."""
    return license_summary(read_table(spark, base, "documents"))


def run_edited_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return edited_fingerprints(read_table(spark, base, "documents"))


def run_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the URL rules on every page; ``rule`` names the site rule that decided,
    ``pattern`` the pattern rule where no site rule fits."""
    judged = judge_urls(read_table(spark, base, "pages"), default_rules(spark))
    site = F.col("priority") > 0
    return judged.select(
        "page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("pattern")
    )


def run_near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents")).select("doc_id", "class_id")


def run_secret_summary(spark: SparkSession, base: str) -> DataFrame:
    """Places of secrets in every document."""
    return secret_summary(read_table(spark, base, "documents"))


def run_repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """Words that every document has and loses to earlier documents, and a digest of the rest."""
    kept = cut_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and decoded text."""
    return encode_documents(docs, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every document with the vocabulary in ``tokenizer_dir`` (by default the
    folder that the environment variable TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base, "documents"), read_definition(spark, f"{folder}/{VOCABULARY_FILE}"))
