"""Token counts of a document's sections, from one encoding of the whole text.

Encoding sections by themselves gives other tokens than the model will see. So
each document is encoded once, every token keeps its place in the text, and
tokens are matched to sections by place. A token that crosses a boundary goes to
one section by a stated rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's tokens were cut: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# White space as PATTERN has it, in runs of a length that its matching may not survive.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
RULES = ("first", "last", "largest")

SECTIONS_TYPE = ("struct<n_tokens:bigint,sections:array<struct<"
                 "section:int,start:bigint,end:bigint,n_tokens:bigint,n_shared:bigint>>>")
_ARROW_TYPE = pa.struct([("n_tokens", pa.int64()), ("sections", pa.list_(pa.struct([
    ("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
    ("n_tokens", pa.int64()), ("n_shared", pa.int64())])))])


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Tokenizer and the bytes in each token, from the content of a rank file."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        length[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), length


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another one.

    ``ends`` are the tokens' end offsets, ``bounds`` the sections' offsets: the
    first start, then each end. A crossing token goes to the section that has its
    first byte, its last byte, or most of its bytes (the earlier one on a tie).
    """
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    crossing = np.flatnonzero(first != last)
    owner = last.copy() if rule == "last" else first.copy()
    if rule == "largest":
        for t in crossing.tolist():
            inside = np.arange(first[t], last[t] + 1)
            share = np.minimum(bounds[inside + 1], ends[t]) - np.maximum(bounds[inside], starts[t])
            owner[t] = inside[share.argmax()]
    n = len(bounds) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text of any kind.

    The tokenizer's pattern fails on very long white space. PATTERN takes such a run, but for
    its last character if a word follows, as one piece. So it is cut out and encoded
    as that piece, and the tokens are the same.
    """
    tokens, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += tokenizer.encode_ordinary(text[start:run.start()])
        tokens += tokenizer._encode_single_piece(text[run.start():end])
        start = end
    return tokens + tokenizer.encode_ordinary(text[start:])


def _count(vocabulary: Broadcast, rule: str) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def count(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        tokenizer, length = _encoding(vocabulary.value)
        out = []
        for text, own in zip(texts, lengths, strict=True):
            text = text.as_py() or ""
            data = text.encode()
            size = length[encode(tokenizer, text)] if text else np.zeros(0, np.int64)
            # Sections end at code points; tokens at bytes.
            places = np.cumsum(np.array(own.as_py() or [], np.int64))
            places = np.unique(np.append(places[(places > 0) & (places < len(text))], len(text)))
            if len(data) == len(text):
                bounds = places
            else:
                begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                bounds = np.append(begins, len(data))[places]
            bounds = np.concatenate(([0], bounds))
            if not text:
                out.append({"n_tokens": 0, "sections": []})
                continue
            tokens, shared = attribute(np.cumsum(size), bounds, rule)
            edges = [0, *places.tolist()]
            out.append({"n_tokens": len(size), "sections": [
                {"section": i, "start": edges[i], "end": edges[i + 1], "n_tokens": n, "n_shared": s}
                for i, (n, s) in enumerate(zip(tokens.tolist(), shared.tolist(), strict=True))]})
        return pa.array(out, _ARROW_TYPE)
    return count


def with_section_tokens(documents: DataFrame, lengths: Column, vocabulary: bytes, name: str,
                        rule: str = "largest") -> DataFrame:
    """``documents`` with a struct column ``name``: n_tokens and one entry per section.

    ``lengths`` is an array of the sections' lengths in code points. Sections
    follow each other from the start of the text; text left over is one more, and
    empty sections are left out. Null and empty texts have no tokens and no
    sections; null lengths mean one section. ``n_shared`` counts a section's
    tokens that reach into another.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    ready = documents.sparkSession.sparkContext.broadcast(vocabulary)
    count = F.arrow_udf(_count(ready, rule), SECTIONS_TYPE).asNondeterministic()
    return documents.withColumn(name, count("text", lengths))


def line_lengths(text: str) -> Column:
    """Length of each line of a text in code points, line breaks included."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.char_length(line) + 1)


def tokens_of_documents(spark: SparkSession, src_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        vocabulary = file.read()
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
    return with_section_tokens(documents, line_lengths("text"), vocabulary, "found").select("doc_id", "found.*")
