"""Count tokens of whole documents and attribute them to sections.

Encoding sections on their own would change the tokens at their borders.  So
each document is encoded once, the tokens' character spans are joined to the
sections' intervals, and a token that crosses a border goes to one section by
a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "largest")
#: White space as the split pattern counts it, in runs too long for its look-ahead.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    """A tokenizer and the byte length of each of its tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), lengths


def encode_text(text: str, encoder) -> list[int]:
    """The token ids of ``text``, however long its runs of white space are.

    The split pattern keeps a run as one piece, but for its last character if
    text follows.  Long runs are cut there beforehand, which changes no token.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoder.encode_ordinary(text[at : run.start()])
        ids += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def line_ends(text: str) -> np.ndarray:
    """Exclusive ends of a text's lines, each with its line break."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.flatnonzero(points == 10) + 1
    return ends if len(ends) and ends[-1] == len(points) else np.append(ends, len(points))


def section_counts(text: str, ends: np.ndarray, encoder, lengths: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; consecutive sections end at ``ends`` (characters), the last takes the rest."""
    counts = np.zeros(len(ends), dtype=np.int64)
    if not text or not len(ends):
        return counts
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    stop = np.cumsum(lengths[encode_text(text, encoder)])
    start = np.concatenate([[0], stop[:-1]])
    if len(raw) != len(text):  # bytes to characters: a character begins at every byte that continues none
        char = np.cumsum((raw & 0xC0) != 0x80)
        start, stop = char[start] - 1, char[stop - 1]
    last = len(ends) - 1
    first = np.minimum(np.searchsorted(ends, start, side="right"), last)
    if rule == "largest":
        final = np.minimum(np.searchsorted(ends, stop - 1, side="right"), last)
        for i in np.flatnonzero(final > first):
            cuts = np.concatenate([[start[i]], ends[first[i] : final[i]], [stop[i]]])
            first[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(ends))


def count_tokens(docs: DataFrame, ranks_file: str | None = None, ends: str | None = None, rule: str = "first") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``section_tokens``, one count per section.

    ``ends`` names an array column with the sections' exclusive ends in
    characters, rising; without it every line is a section.  A token across a
    border goes to the section of its first character (``rule="first"``) or to
    the one that holds most of it (``"largest"``, ties to the earlier).
    Null or empty text has no tokens.  Without sections, ``section_tokens`` is
    empty.  Existing columns of the two names are replaced.

    ``ranks_file`` is a tiktoken rank file; by default ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names.  The driver reads it once.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(text: str | None, stops) -> tuple[int, list[int]]:
        encoder, lengths = _encoder(ranks.value)
        text = text or ""
        given = line_ends(text) if ends is None else np.asarray([] if stops is None else stops, dtype=np.int64)
        counts = section_counts(text, given, encoder, lengths, rule)
        total = int(counts.sum()) if len(given) else len(encode_text(text, encoder))
        return total, counts if text or ends else []

    @F.pandas_udf("n_tokens long, section_tokens array<long>")
    def attribute(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, stops in batches:
            yield pd.DataFrame([count(t, s) for t, s in zip(texts, stops, strict=True)], columns=["n_tokens", "section_tokens"])

    counted = docs.drop("n_tokens", "section_tokens")
    given = F.col(ends) if ends else F.lit(0)
    return counted.select("*", attribute(F.col("text"), given).alias("_counts")).select(
        *[F.col(f"`{c}`") for c in counted.columns], "_counts.n_tokens", "_counts.section_tokens"
    )
