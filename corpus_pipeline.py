"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. ``run``
writes what a stage returns as Parquet and hands the reread rows to the next, so a
restart or a lost executor never reaches back past one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeops.llm.boilerplate import drop_boilerplate
from lakeops.llm.bpe import encode_documents, read_definition
from lakeops.llm.decontamination import drop_contaminated
from lakeops.llm.near_dedup import drop_near_duplicates
from lakeops.llm.quality import keep_good, train_quality
from lakeops.llm.queries import VOCABULARY_FILE
from lakeops.session import ensure_checkpoint_dir, fresh_location
from lakeops.sources.parquet import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return keep_good(docs, model)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that many sources repeat; every document stays."""
    ensure_checkpoint_dir(spark)
    return drop_boilerplate(docs).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and decoded text of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_documents(docs, read_definition(spark, path))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("boilerplate", cut_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    place = fresh_location(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{place}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
