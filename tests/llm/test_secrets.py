"""All credentials here are made up for the tests."""

import hashlib
import random
import string
import time

import pytest

from brushwork.llm import secrets

ACCESS_KEY = "AKIA" + "ABCDEFGH1234"


@pytest.fixture(scope="module")
def network():
    return secrets.train(secrets.example_findings())


def test_network_finds_unseen_secrets_and_spares_look_alikes(network):
    unseen = secrets.example_findings(n=1500, seed=99)
    found = network.score(unseen) >= network.threshold
    real = [f.secret for f in unseen]
    hits = sum(a and b for a, b in zip(found, real))
    assert hits >= 0.95 * sum(real)
    assert hits >= 0.95 * sum(found)


def test_fixed_spans(spark, network):
    texts = {
        1: f"é password = 'hunter2hunter2' and {ACCESS_KEY}",
        2: "API_KEY: short, token=abcdefgh. " + "0123456789abcdef" * 2,
        3: "",
        4: None,
        5: "secret=" + "x" * 100_000 + " AKIA12 " + "0a" * 15,
    }
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, spans int")
    out = {r.doc_id: r for r in secrets.scan(docs, network).collect()}
    start = texts[1].index(ACCESS_KEY)
    first = f"assign:2:28,access:{start}:{start + 16}"
    assert texts[1][2:28] == "password = 'hunter2hunter2"
    second = f"assign:16:31,hex:{len(texts[2]) - 32}:{len(texts[2])}"
    expected = {1: (1, 1, 0, first), 2: (1, 0, 1, second), 3: (0, 0, 0, ""), 4: (0, 0, 0, ""), 5: (1, 0, 0, "assign:0:100007")}
    for k, (assign, access, code, spans) in expected.items():
        assert (out[k].n_assign, out[k].n_access, out[k].n_hex) == (assign, access, code)
        assert out[k].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(out[k].spans.split(","))


def test_network_adds_spans_in_texts(spark, network):
    value = "ghp_" + "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dF3hJ5"
    docs = spark.createDataFrame([(1, f"export it: {value} then go"), (2, "see 2024-01-05-notes-on-the-garden")], "doc_id long, text string")
    out = {r.doc_id: r for r in secrets.scan(docs, network).collect()}
    assert out[1].spans == f"learned:11:{11 + len(value)}"
    assert out[2].spans == "" and out[2].n_learned == 0


def test_network_judges_every_span_and_fixed_ones_stay(spark, network):
    texts = ["password = 'Xk29fLq0Zt81vBn3Rw77' then", "see token=the-garden-notes-2024 here", "nothing"]
    rows = secrets.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), network).orderBy("doc_id").collect()
    assert [r.n_assign for r in rows] == [1, 1, 0]
    assert [len(r.probabilities) for r in rows] == [1, 1, 0]
    assert rows[0].probabilities[0] > 0.5 > rows[1].probabilities[0]


def test_scores_do_not_depend_on_block_borders(network, monkeypatch):
    findings = secrets.example_findings(n=60, seed=3) + [secrets.Finding("key=", "aB3/" * 500, " end")]
    whole = network.score(findings)
    monkeypatch.setattr(secrets, "BLOCK", 7)
    monkeypatch.setattr(secrets, "TOGETHER", 4)
    assert network.score(findings) == pytest.approx(whole)
    assert len(network.score([])) == 0


def test_spans_equal_a_plain_reading(spark, network):
    """Made-up texts of pieces that form, touch or nearly form findings, against the rules read one character at a time."""
    draw = random.Random(8)
    pieces = ["password", "Token", "api_key", "apikey", "'", '"', " ", "=", ":", "AKIA", "ABCD1234", "0123456789abcdef", "deadbeef", "é", "\n", "x", "/+"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(1500)]

    def run(text, at, chars):
        while at < len(text) and text[at] in chars:
            at += 1
        return at

    word = string.ascii_letters + string.digits

    def assignment(text, at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].lower() == name:
                k = at + len(name)
                k = run(text, k + (text[k : k + 1] in ("'", '"')), " ")
                if text[k : k + 1] in (":", "="):
                    k = run(text, k + 1, " ")
                    k += text[k : k + 1] in ("'", '"')
                    end = run(text, k, word + "+/_.=-")
                    # A second "=" belongs to the value.
                    return end, end - k
        return at, 0

    def access(text, at):
        end = run(text, at + 4, string.ascii_uppercase + string.digits) if text.startswith("AKIA", at) else at
        return (end, end - at) if end > at + 4 else (at, 0)

    def code(text, at):
        end = run(text, at, "0123456789abcdef")
        return end, end - at

    def plain(text):
        spans = []
        for kind, (rule, least) in enumerate(((assignment, 8), (access, 16), (code, 32))):
            at = 0
            while at < len(text):
                end, size = rule(text, at)
                if size >= least:
                    spans.append((at, kind, end))
                at = end if size else at + 1
        return ",".join(f"{secrets.KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))

    found = secrets.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), network)
    digests = {r.doc_id: r.base_sha256 for r in found.collect()}
    assert digests == {k: hashlib.sha256(plain(text).encode()).hexdigest() for k, text in enumerate(texts)}
    assert sum(bool(plain(text)) for text in texts) > 100


def test_long_lists_of_checksums(spark, network):
    lines = [hashlib.sha256(str(k).encode()).hexdigest() + f"  file{k}.bin" for k in range(120_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    begin = time.perf_counter()
    assert secrets.scan(docs, network).select("n_hex").collect() == [(120_000,)]
    assert time.perf_counter() - begin < 30


def test_no_documents(spark, network):
    assert secrets.scan(spark.createDataFrame([], "doc_id long, text string"), network).collect() == []
