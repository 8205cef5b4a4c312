"""Prepares a training corpus from raw documents, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of the ``documents`` table; the last adds each document's shard. Between stages
the documents are written as Parquet and read again, so a lost executor costs the work
of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embudo.llm.decontamination import remove_contamination
from embudo.llm.jobs import MIXTURE_WEIGHTS, mixture_levels, read
from embudo.llm.language import learn_languages, with_known_language
from embudo.llm.mixture import mix
from embudo.llm.sharding import shard_documents
from embudo.llm.simhash import without_near_duplicates
from embudo.llm.stored import stored

# Part of the tokens that the mixture keeps.
MIXTURE_SHARE = 0.75
SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no known language is found. The languages are learned from the labelled documents."""
    return with_known_language(docs, learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark text."""
    return remove_contamination(docs, read(spark, sf_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps a mixture of domains, languages and sources, each document once."""
    return mix(docs, mixture_levels(), MIXTURE_WEIGHTS, MIXTURE_SHARE).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into shards of equal counts, those that share passages together."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("mixture", weighted_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table taken through all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
