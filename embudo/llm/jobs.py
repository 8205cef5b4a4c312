"""Corpus jobs: each takes a session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.decontamination import find_contamination
from embudo.llm.hosts import judge_urls
from embudo.llm.language import identify_languages, learn_languages
from embudo.llm.mixture import mix
from embudo.llm.passages import remove_repeated_passages
from embudo.llm.sharding import balanced_shards
from embudo.llm.simhash import near_duplicates
from embudo.llm.tokens import Encoder, decode_texts, encode_texts, read_ranks
from embudo.llm.toxicity import fit_chain, score_toxicity
from embudo.llm.vectors import top_products
from embudo.llm.whitening import fit_whitening, whiten


def read(spark: SparkSession, src: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{src.rstrip('/')}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, src: str) -> DataFrame:
    """Per document: its words, those inside a passage of ten benchmark words, and the items they come from."""
    found = find_contamination(read(spark, src, "documents").select("doc_id", "text"), read(spark, src, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def fingerprint_groups(spark: SparkSession, src: str) -> DataFrame:
    """Per document: its SimHash fingerprint over four-word shingles and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read(spark, src, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, src: str) -> DataFrame:
    """Per document: the language of its whole text, learned from the four fifths that are not held out."""
    docs = read(spark, src, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


# Tree and weights of the training mixture. Numbered crawls up to src9 form the web domain.
def mixture_levels() -> dict[str, Column]:
    web = F.when(F.col("source").rlike("^src[0-9]$"), "web").otherwise("curated")
    return {"domain": web, "language": F.col("lang"), "source": F.col("source")}


MIXTURE_WEIGHTS = {"domain": {"web": 1.0, "curated": 2.0}, "language": {"en": 3.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def training_mixture(spark: SparkSession, src: str, share: float = 0.75, max_epochs: int = 2) -> DataFrame:
    """The documents of a mixture of three quarters of all tokens, a third of them from web crawls, with the epoch that takes each."""
    mixed = mix(read(spark, src, "documents").drop("n_chars"), mixture_levels(), MIXTURE_WEIGHTS, share, max_epochs)
    return mixed.select("doc.doc_id", "leaf.domain", "leaf.language", "leaf.source", "tokens", "epoch")


def document_shards(spark: SparkSession, src: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it; counts differ by one at most, and equal texts stay together where that allows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = read(spark, src, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same_text"),
    )
    placed = balanced_shards(slim, "same_text", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, src: str) -> DataFrame:
    """Per document: its text without passages that an earlier document holds, and how many bytes that took out."""
    cut = remove_repeated_passages(read(spark, src, "documents").select("doc_id", "text"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc.doc_id", "text", size.alias("repeated_bytes"), (F.size("spans") > 0).alias("repeated"))


def nearest_vectors(spark: SparkSession, src: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in steps of 1/256 for each component."""
    vectors = whole_vectors(spark, src).withColumnRenamed("vec_id", "id")
    return top_products(vectors, vectors.where("id % 50 = 0"))


def whole_vectors(spark: SparkSession, src: str) -> DataFrame:
    """The embeddings as whole numbers, in steps of 1/256; those with missing or infinite components are left out."""
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    usable = read(spark, src, "embeddings").where(f"embedding is not null and {finite}")
    return usable.select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))


def whitened_vectors(spark: SparkSession, src: str, components: int = 4) -> DataFrame:
    """Per embedding and principal component: its whitened coordinate, and how much of all variance the component explains."""
    vectors = whole_vectors(spark, src)
    fitted = fit_whitening(vectors)
    error, explained = fitted.identity_error, (fitted.variances / (fitted.variances.sum() or 1.0)).tolist()
    rows = whiten(vectors, fitted).select("doc.vec_id", "deviation", F.posexplode(F.slice("whitened", 1, components)).alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, explained[:components] or [0.0])), "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def token_digests(spark: SparkSession, src: str, ranks: str | None = None) -> DataFrame:
    """Per document: how many tokens its text has, and checksums of their ids and of the text decoded from them.

    ``ranks`` is the path of a rank file on the driver; by default the one of English texts in ``TOKENIZER_DIR``.
    """
    encoder = Encoder(read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = encode_texts(read(spark, src, "documents").select("doc_id", "text"), encoder)
    return decode_texts(encoded, encoder).select(
        "doc.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, src: str) -> DataFrame:
    """Per page: host, path, the longest rule that fits, and whether the page is allowed; without a rule the host's reputation decides."""
    judged = judge_urls(read(spark, src, "pages"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def toxic_documents(spark: SparkSession, src: str) -> DataFrame:
    """Per document: the probabilities that it is of low quality and toxic, learned in this order from the labels, and the verdict."""
    docs = read(spark, src, "documents").select("doc_id", "text")
    labels = read(spark, src, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score_toxicity(docs, fit_chain(docs, labels, ["low_quality", "toxic"]))
    of = lambda category: F.col("probabilities")[category]
    return scored.select(
        "doc.doc_id", of("low_quality").alias("low_quality"), of("toxic").alias("toxicity"), (of("toxic") >= 0.5).alias("toxic")
    )
