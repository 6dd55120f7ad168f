"""Very long runs of white space, and the places of many matches."""

import os
import re

import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.common import text_spans
from pulsewatch.llm.token_counts import LONG_SPACE, _encoder, count_tokens, encode_text


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return _encoder(file.read())[0]


@pytest.mark.parametrize("space", [" ", "\n", "\t", "　", " \n", "\x85", "\r\n \xa0"])
def test_cut_runs_give_the_same_tokens(encoder, space):
    run = space * 12_000
    for text in (run, run + "word", "word" + run, f"a{run}b{run}!{run}", f"1{run}'s", f" {run}\x1c{run}é"):
        assert LONG_SPACE.search(text)
        assert encode_text(text, encoder) == encoder.encode_ordinary(text)


def test_millions_of_spaces_are_counted(spark):
    docs = spark.createDataFrame([(1, " " * 3_000_000 + "end"), (2, "a\n" + " " * 2_000_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert rows[1].n_tokens == 3_000_000 and rows[2].section_tokens == [2, 2_000_000]


def spans(spark, text, pattern):
    df = spark.createDataFrame([(text,)], "text string")
    return [tuple(s) for s in df.select(text_spans(F.col("text"), pattern)).first()[0]]


@pytest.mark.parametrize("matches", [0, 1, 128, 5000])
def test_spans_equal_plain_matches(spark, matches):
    text = "é" + "".join(f"x{'y' * (i % 3)} {i}" for i in range(matches)) + "😀"
    assert spans(spark, text, "[0-9]+") == [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", text)]
