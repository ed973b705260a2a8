"""The corpus operations as jobs over a folder of stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.llm import bpe, codebooks, exact_dedup, licences, mixing, neighbours, secrets, similar, toxicity, url_filter, warc
from brushwork.session import read_table


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when equal texts keep only their newest copy."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and index every capture."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), captured_at="2026-01-01T00:00:00Z")
    return warc.capture_index(warc.read_archives(spark, archives))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Condense encoded documents: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


#: The links of the toxicity chain, in their order: what is known of a text's quality helps to judge its tone.
TOXICITY = ["low_quality", "toxic"]


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """Labels for the chain from those of the stored table."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities of every document, and which ones to reject."""
    docs = read_table(spark, folder, "documents")
    labels = toxicity_labels(read_table(spark, folder, "labels"))
    return toxicity.classify(docs, toxicity.train(docs, labels, TOXICITY))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and how many documents are similar to it."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets, by fixed patterns and by a network trained on example findings."""
    return secrets.scan(read_table(spark, folder, "documents"), secrets.train(secrets.example_findings()))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code in 16 parts, its error, and a digest of the codebooks that decode it."""
    coded, books = codebooks.compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codebooks.label_errors(coded).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


#: Which parts of the web to take and which to leave out: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take every page, by rules and by what they teach about the other URLs of each host."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)
