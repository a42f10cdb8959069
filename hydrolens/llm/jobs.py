"""Jobs of this package over a folder of stored tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm import chat, exact, language, lexical, mixing, nearest, packing, passages, quality, simhash, urls
from hydrolens.llm.batches import ready, saved
from hydrolens.sources.tables import read_table

#: Collections that the known sources belong to; any other source is in "other".
DOMAINS = {
    "web": [f"src{i}" for i in range(0, 8)],
    "books": [f"src{i}" for i in range(8, 14)],
    "news": [f"src{i}" for i in range(14, 20)],
}
WEIGHTS = {"domain": {"web": 2.0, "books": 1.0, "news": 1.0, "other": 0.5}, "lang": {"en": 3.0}}
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]
#: One in so many vectors is searched for.
QUERY_STEP = 20


def remainder(n: int) -> Column:
    """Fixed fold of a document: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def domain_of(source: Column) -> Column:
    known = F.create_map(*[F.lit(x) for name, sources in DOMAINS.items() for s in sources for x in (s, name)])
    return F.coalesce(F.try_element_at(known, source), F.lit("other"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    vectors = read_table(ready(spark), root, "embeddings")
    return nearest.nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learned from the labels of four in five documents."""
    docs = read_table(ready(spark), root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = saved(quality.with_statistics(docs), "statistics").withColumn("held_out", remainder(5) == 0)
    trees = quality.fit(rows.where("NOT held_out").join(labels, "doc_id"))
    return quality.score(rows, trees).select(
        "doc_id", "held_out", "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents that each domain, language and source gives to the training mix."""
    docs = read_table(ready(spark), root, "documents")
    return mixing.mix(docs.withColumn("domain", domain_of(F.col("source"))), WEIGHTS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(ready(spark), root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    docs = read_table(ready(spark), root, "documents")
    return packing.pack(docs, packing.read_tokenizer(spark, tokenizer_file()))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return chat.perspectives(read_table(ready(spark), root, "conversations"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    docs = read_table(ready(spark), root, "documents", ["doc_id", "text"])
    return passages.without_repeats(docs).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two in three documents."""
    docs = read_table(ready(spark), root, "documents", ["doc_id", "text", "lang"])
    model = language.learn(docs.where(remainder(3) != 1))
    return language.identify(docs, model).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and the deciding rule of every page's URL."""
    return urls.judge(read_table(ready(spark), root, "pages", ["page_id", "url"]), URL_RULES)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stands for each one, itself or the copy of it that stays."""
    docs = read_table(ready(spark), root, "documents", ["doc_id", "text"])
    return exact.exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    index = saved(lexical.build_index(read_table(ready(spark), root, "documents", ["doc_id", "text"])), "term-index", **lexical.WRITTEN)
    return lexical.search(index, read_table(spark, root, "benchmark"))
