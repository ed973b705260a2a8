import random

from brushwork.llm.licences import TEXTS, find_licences


def test_finds_notices_and_leaves_prose_alone(spark):
    draw = random.Random(6)
    words = "garden river license stone lamp paint under table version window public software cloud terms of the a is".split()

    def prose():
        return " ".join(draw.choice(words) for _ in range(draw.randint(3, 40)))

    rows = [(k, "\n".join(prose() for _ in range(4))) for k in range(300)]
    notices = {
        1000: ("mit", "Released under the MIT License."),
        1001: ("apache", "This project is released under the Apache License 2.0, see below."),
        1002: ("gpl", "This work is licensed under the GNU General Public License, version 3."),
        1003: ("cc", "Licensed under CC BY-NC 4.0."),
    }
    rows += [(k, f"{prose()}\r\n\n{text}\n{prose()}") for k, (_, text) in notices.items()]
    rows += [(2000, None), (2001, ""), (2002, "word " * 100_000), (None, "\n\n")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, family string, line int")
    found = {(r.doc_id, r.line, r.family) for r in find_licences(docs).collect()}
    assert found == {(k, 3, family) for k, (family, _) in notices.items()}


def test_finds_reserved_rights_and_every_paragraph_of_full_texts(spark):
    draw = random.Random(7)
    words = "garden river stone lamp paint under table version window public software cloud terms of the a is rights".split()
    rows = [(k, "\n".join(" ".join(draw.choice(words) for _ in range(draw.randint(3, 40))) for _ in range(4))) for k in range(300)]
    stated = [
        ("reserved", "All rights reserved."),
        ("gpl", "This work is licensed under the GNU General Public License, version 3."),
        ("cc", "Licensed under CC BY-NC 4.0."),
        ("mit", "Released under the MIT License."),
        ("apache", "Licensed under the Apache License, Version 2.0."),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    stated += [("mit", " ".join(part.split())) for part in (TEXTS / "mit-1.txt").read_text().split("\n\n") if "<year>" not in part]
    # Reserved rights in many documents must not become examples of plain text.
    rows += [(1000 + k, text) for k, (_, text) in enumerate(stated)] + [(2000 + k, "All rights reserved.") for k in range(50)]
    found = {r.doc_id: r.family for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1000 + k: family for k, (family, _) in enumerate(stated)} | {2000 + k: "reserved" for k in range(50)}


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
