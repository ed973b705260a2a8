"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept. A document without
an id passes the first stage only, as later ones decide by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brushwork.llm import bpe, exact_dedup, jobs, mixing, similar, toxicity
from brushwork.session import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the chain, trained on the labelled ones, finds toxic."""
    labels = jobs.toxicity_labels(read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels, jobs.TOXICITY))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of documents with equal texts."""
    return docs.join(exact_dedup.deduplicate(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return docs.join(similar.similar_documents(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mixing.mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeats = copies.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(repeats.select("doc_id"), "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    model = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = docs.select("doc_id", "source", bpe.encode(F.col("text"), model).alias("token_ids"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
