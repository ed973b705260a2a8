import os
import random
import time

import pytest
from tokenizers import Tokenizer

from brushwork.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    draw = random.Random(9)
    odd = ["a", "A", "é", "é", "İ", "ΟΔΟΣ", "ß", "中文", "🙂", "👩‍👩‍👧", "12", "3½", "'s", "'LL", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "aaaaaaa", "​", "ǅ", "_"]
    gaps = ["", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x0b", "\x85", " ", " ", "　", "\0"]
    texts = ["".join(draw.choice(odd) + draw.choice(gaps) for _ in range(draw.randrange(30))) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 0x3000), draw.randrange(32, 127)])) for _ in range(60)) for _ in range(1500)]
    long_words = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoinsh", "aé中") for n in (995, 1001, 30_000)]
    return [*texts, *long_words, "a" * 5001, "", None, "ab" * 20_000, "The quick brown fox. " * 5000]


def test_encodes_and_decodes_like_the_public_library(spark, vocabulary):
    texts, library = _texts(), Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for row in bpe.encode_documents(docs, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, repr(texts[row.doc_id])[:200]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_a_very_long_word_takes_no_longer_than_many_short_ones(vocabulary):
    draw = random.Random(1)
    model = bpe.read_vocabulary(vocabulary)
    assert model.rules
    word = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(80_000)).encode()
    begin = time.perf_counter()
    model.merge([word])
    assert time.perf_counter() - begin < 2


def test_no_documents(spark, vocabulary):
    assert bpe.encode_documents(spark.createDataFrame([], "text string"), vocabulary).collect() == []
