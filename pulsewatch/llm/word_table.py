"""Encode texts through a table of their distinct words, and decode ids through a table of pieces.

Meant for tokenizers that drop white space, so that a text's ids are the ids
of its words in order.  Spark splits the texts and counts the words.  The most
used ones, as many as fit in ``table_bytes``, are encoded once; every worker
holds their table and joins the ids back at each position.  The long tail of
rare words stays out of the table: a task encodes each of them once per batch
of documents, which is cheaper than moving the documents to meet them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize

TABLE_BYTES = 64 << 20  # of the words and the most their ids can take
IDS = pa.list_(pa.int32())


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(words: pa.Array, content: str) -> pa.Array:
    found = _tokenizer(content).encode_batch_fast(words.to_pylist(), add_special_tokens=False)
    return pa.array([word.ids for word in found], IDS)


def words_of(text: Column) -> Column:
    """A text's words in order: what stands between spaces, tabs and line breaks.  Null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")


def _most_used(docs: DataFrame, text: str, content, table_bytes: int) -> pa.Table:
    """``word, ids`` of the most used words that fit in ``table_bytes``."""
    words = docs.select(F.explode(words_of(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    words = materialize(docs.sparkSession, words.where("uses > 1"), "words")
    size = 5 * F.octet_length("word") + 12  # a word has at most one id of four bytes per byte
    sums = words.groupBy(F.floor(F.log2("uses")).alias("power")).agg(F.sum(size).alias("bytes")).orderBy(F.desc("power")).collect()
    least = 1 << 62
    for row, total in zip(sums, np.cumsum([row.bytes for row in sums]), strict=True):  # one row per power of two
        if total <= table_bytes:
            least = 1 << row.power

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], _encode_words(batch["word"], content.value)], ["word", "ids"])

    chosen = words.where(F.col("uses") >= least).select("word")
    return chosen.mapInArrow(encode, "word string, ids array<int>").toArrow().combine_chunks()


def _look_up(words: pa.ListArray, table: pa.Table, content: str) -> pa.ListArray:
    """The ids of every list of words: from ``table`` (``word, ids``), or encoded here for words it lacks."""
    # Each distinct word of the batch is looked up once, then its ids go to all its positions.  The batch's words
    # are the smaller side, so they are hashed, and only the ids they need are copied from the table.
    coded = words.flatten().dictionary_encode()
    at = np.full(len(coded.dictionary), -1)
    ids, known = [pa.array([], IDS)], 0
    for chunk in table.to_batches():
        place = pc.index_in(chunk["word"].cast(coded.dictionary.type), value_set=coded.dictionary)
        met = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        at[place.drop_null().to_numpy()] = known + np.arange(len(met))
        ids.append(chunk["ids"].take(pa.array(met)).cast(IDS))
        known += len(met)
    rare = at < 0
    at[rare] = known + np.arange(rare.sum())
    by_word = pa.concat_arrays([*ids, _encode_words(coded.dictionary.filter(pa.array(rare)), content)]).take(pa.array(at))
    found = by_word.take(coded.indices)  # for every position of the batch
    starts = pc.subtract(words.offsets, words.offsets[0])
    return pa.ListArray.from_arrays(found.offsets.take(starts), found.flatten())


def encode(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with ``ids array<int>``, the text's tokens as the tokenizers library gives them without special ones added.

    Null and empty texts have no ids.  Rows stay as they are, repeated ones and
    those without an id included; an existing column ``ids`` is replaced.
    ``tokenizer_file`` must drop white space.  ``table_bytes`` bounds the table of
    words in every worker; the result is the same for any bound.
    """
    content = tokenizer_text(tokenizer_file)
    pieces = [_tokenizer(content).encode(sample, add_special_tokens=False).ids for sample in (" a \n", "a", "\t b", "b", "a b")]
    if pieces[0] != pieces[1] or pieces[2] != pieces[3] or pieces[4] != pieces[1] + pieces[3]:
        raise ValueError("the tokenizer keeps white space, so words can't be encoded on their own")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(content)
    table = spark.sparkContext.broadcast(_most_used(docs, text, shared, table_bytes))

    @F.arrow_udf("array<int>")
    def look_up(words: pa.Array) -> pa.Array:
        return _look_up(words, table.value, shared.value)

    rows = docs.drop("ids")
    return rows.select(*[F.col(f"`{name}`") for name in rows.columns], look_up(words_of(F.col(text))).alias("ids"))


def decode(rows: DataFrame, tokenizer_file: str | None = None, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``: the piece of every id, special ones included, with spaces between.

    This is the library's decoding for tokenizers without a decoder.  Null or
    empty ids give an empty text, ids without a piece are left out.  An
    existing column ``decoded`` is replaced.
    """
    tokenizer = _tokenizer(tokenizer_text(tokenizer_file))
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, place in vocabulary.items():
        pieces[place] = piece
    table = F.split(F.lit(" ".join(pieces)), " ")  # pieces hold no spaces; Spark evaluates this once, while planning
    found = F.filter(F.transform(ids, lambda place: F.get(table, place)), lambda piece: piece != "")
    columns = [F.col(f"`{name}`") for name in rows.columns if name != "decoded"]
    return rows.select(*columns, F.coalesce(F.array_join(found, " "), F.lit("")).alias("decoded"))
