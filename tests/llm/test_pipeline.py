"""Every document operation and pipeline stage on odd tables. Toxic texts here are made up for the tests."""

import random

import pytest

import corpus_pipeline
from brushwork.llm import bpe, exact_dedup, licences, mixing, secrets, similar, toxicity

#: Names that the operations use for columns of their own.
CLASHING = ["digest", "part", "node", "component", "size", "copies", "token_ids", "decoded", "kept", "scores", "class_id", "line", "words", "place", "before", "target"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _documents():
    draw = random.Random(3)
    rows = []
    for k in range(120):
        text = " ".join(draw.choice(["garden", "door", "wall", "paint", "green", "brush", "old", "house", "spring"]) for _ in range(40))
        rows.append((k, text + (" you idiot scum" * 8 if k % 6 == 0 else ""), "en", "ab"[k % 2], len(text)))
    near = rows[1][1] + " end"
    rows += [(200, rows[1][1].upper(), "en", "a", 1), (201, near, "en", "a", 1), (202, "word " * 60_000, "en", None, 1)]
    return rows + [(203, None, None, None, None), (204, "", "en", "a", 0), (204, "", "en", "a", 0), (None, "no id", "en", "a", 5)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders of tables: documents with odd rows, and empty ones."""
    out = {}
    for name, rows in (("full", _documents()), ("empty", [])):
        folder = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        labels = [(r[0], 1, int("idiot" in r[1])) for r in rows[:120]]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        out[name] = folder
    return out


@pytest.fixture(scope="module")
def operations(spark):
    import os

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    network = secrets.train(secrets.example_findings(400), epochs=1)
    untrained = spark.createDataFrame([], "doc_id long, toxic int")
    return {
        "secrets": lambda docs: secrets.scan(docs, network),
        "exact_dedup": exact_dedup.deduplicate,
        "similar": similar.similar_documents,
        "bpe": lambda docs: bpe.encode_documents(docs, vocabulary),
        "toxicity": lambda docs: toxicity.classify(docs, toxicity.train(docs, untrained, ["toxic"])),
        "mixing": mixing.mix,
    }


@pytest.mark.parametrize("name", ["secrets", "exact_dedup", "similar", "bpe", "toxicity", "mixing"])
def test_one_row_per_document_whatever_its_columns(spark, tables, operations, name):
    for folder in tables.values():
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        clashing = docs.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
        plain = sorted(map(repr, operations[name](docs).select("doc_id").collect()))
        assert sorted(map(repr, operations[name](clashing).select("doc_id").collect())) == plain
        if name != "similar":  # takes ids as unique
            assert len(plain) == docs.count()


def test_licences_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.\nold house"), (None, None)], "doc_id long, text string")
    clashing = docs.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
    assert [(r.doc_id, r.line, r.family) for r in licences.find_licences(clashing).collect()] == [(1, 1, "mit")]


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables['full']}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables["full"])
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not kept["toxicity"] & set(range(0, 120, 6)) and len(kept["toxicity"]) == 100 + 6
    assert 1 not in kept["exact_dedup"] and 200 in kept["exact_dedup"]  # equal but for case: the largest id stays
    assert len(kept["near_dedup"] & {200, 201}) == 1 and kept["exact_dedup"] - kept["near_dedup"] <= {200, 201}
    assert kept["encoding"] == kept["mixing"] <= kept["near_dedup"]


def test_stages_on_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables["empty"]).collect() == []
