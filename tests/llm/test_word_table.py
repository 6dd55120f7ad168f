"""Encoding by distinct words, against the tokenizers library on whole texts."""

import os

import pyarrow as pa
import pytest

from pulsewatch.llm.word_table import IDS, _look_up, decode, encode, tokenizer_text

TEXTS = [
    None, "", " \n\t\x0b\x0c ", "It's  DON'T we'll 'S", "<|endoftext|> x a<|startoftext|>b <|ENDOFTEXT|>",
    "é ́x ≠ ≠ a b c\x85d \x1c y\x1fz\xa0q", "ΑΣ ΣΑΣ. İI ŉ ﬁ 한국어 한", "😀👍🏽 ½ ² Ⅷ 12345", "a" * 100_000, "!" * 100_000,
    "x, " * 30_000, " " * 1_000_000, "one word", "one word",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(rows, library):
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, (row.text or "")[:40]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("table_bytes", [1 << 26, 60, 0])
def test_odd_texts_equal_the_library(spark, library, table_bytes):
    docs = spark.createDataFrame([(None if i % 5 == 0 else i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = decode(encode(docs, table_bytes=table_bytes)).collect()
    assert len(rows) == len(TEXTS)
    check(rows, library)


def test_documents_equal_the_library_with_a_small_table(spark, library, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").repartition(3)
    rows = decode(encode(docs, table_bytes=20_000)).collect()
    assert len(rows) == docs.count()
    check(rows, library)


def test_no_documents_and_unknown_ids(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    ids = spark.createDataFrame([([320, -1, 99_999_999, 320],), (None,), ([],)], "ids array<int>")
    texts = [r.decoded for r in decode(ids).collect()]
    assert texts[0] == " ".join([texts[0].split()[0]] * 2) and texts[1:] == ["", ""]


def test_tokenizers_that_keep_white_space_are_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        encode(spark.createDataFrame([(1, "a")], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_looking_up_few_words_does_not_copy_the_table():
    table = pa.table({"word": [f"word{i}" for i in range(200_000)], "ids": pa.array([[i] * 5 for i in range(200_000)], IDS)})
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        found = _look_up(pa.array([["word7", "word199999", "word7"], []]), table, tokenizer_text()).to_pylist()
    finally:
        pa.set_memory_pool(usual)
    assert found == [[7] * 5 + [199_999] * 5 + [7] * 5, []]
    assert pool.max_memory() < table.nbytes / 4
