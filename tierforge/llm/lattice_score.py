"""Log-probability of texts under a subword unigram model.

A word may be spelled by the pieces of an existing tokenizer vocabulary in many
ways; the model sums over all of them with a forward recursion in log space, so
its score is the marginal probability of the text, not that of one
segmentation. Words seen in training are one more piece: the whole word, with
its own frequency.

Pieces and words have their own frequencies in each language. Which language a
text is in is not asked but summed over as well: its probability is the average
of those under each language's model, weighted by how common the language is.

Pieces never cross white space, so under one language a text's probability is
the product of its words'. Each different word is scored once, in a table with
its counts. Texts look up frequent words in a table of bounded size that every
task holds; the rest, rare by construction, are joined.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.text import SPACES, blocks
from tierforge.session import scratch_path

# Words that every task holds, the most frequent ones; fewer if their scores in all languages are too many.
HEAD_WORDS, HEAD_SCORES = 500_000, 4_000_000
# A language with at least one in so many training texts has a model of its own; the others share one.
OWN_MODEL_ONE_IN = 200
SMOOTHING = 0.1
# Weight of the vocabulary's own scores against the counts of pieces.
PRIOR_PIECES = 1000.0
# Words, about, and steps of the first, local part of the training.
WARM_UP_WORDS, WARM_UP_STEPS = 20_000, 5
# Characters of words spelled at once; one longer word is spelled by itself.
SPELLED_CHARACTERS = 1 << 17
VOCABULARY_FILE = "piece_bpe_32k.model"
_BOUNDARY = "▁"
_LN10 = math.log(10)
_MULTIPLIER = 0x9E3779B97F4A7C15


def _count_words(languages: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, word, uses in training per language) of each block of texts; A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column("language").to_numpy(zero_copy_only=False)
            row = 0
            for block in blocks(batch.column("text")):
                block = block.lowered()
                words = block.runs(~SPACES)
                spoken = language[row:row + len(block)][words.doc]
                row += len(block)
                key, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
                learn = spoken >= 0
                uses = np.bincount(back[learn] * languages + spoken[learn],
                                   minlength=len(key) * languages).reshape(-1, languages)
                data = block.data.tobytes()
                text = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(text, pa.binary()), *map(pa.array, uses.T.copy())],
                    names=["key", "word", *_names("uses", languages)])
    return count


def _names(what: str, languages: int) -> list[str]:
    return [f"{what}_{i}" for i in range(languages)]


def _matrix(batch: pa.RecordBatch | pa.Table, what: str, languages: int) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in _names(what, languages)])


@dataclass
class _Arcs:
    """Pieces at their places in some words, ordered by the offset of their end, then by word.

    ``start`` and ``end`` number the places between characters; ``piece`` is -1
    for a character spelled in bytes. ``first`` has the first arc into each
    place, ``into`` the number of each arc's place in that list, and ``layers``
    the bounds, in ``first``, of places at the same offset.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    first: np.ndarray
    into: np.ndarray
    layers: np.ndarray
    last: np.ndarray

    def steps(self) -> list[tuple[int, int, int, int]]:
        """Per layer: bounds of its places, then of its arcs."""
        arcs = np.append(self.first, len(self.start))[self.layers].tolist()
        places = self.layers.tolist()
        return list(zip(places, places[1:], arcs, arcs[1:]))


class Lattice:
    """All ways to spell words in pieces, weighted by the pieces' log-probabilities.

    ``scores`` has a row per piece and ``byte_scores`` one per byte value; each
    column is a model of its own. Words are spelled many at a time, one
    character further in all of them at each step.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray, byte_scores: np.ndarray) -> None:
        self.scores, self.byte_scores = scores, byte_scores
        self.longest = max(map(len, pieces), default=0)
        keys = np.array([reduce(lambda key, c: (key * _MULTIPLIER + ord(c) + 1) % (1 << 64), piece, 0)
                         for piece in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Most stretches of text are no piece; this table tells so without a search.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[keys >> np.uint64(44)] = True

    def _arcs(self, words: list[str]) -> _Arcs:
        text = "".join([_BOUNDARY + word for word in words])
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        length = np.array([len(word) + 1 for word in words])
        stop = np.cumsum(length)
        word = np.repeat(np.arange(len(words)), length)
        kinds, kind = np.unique(chars, return_inverse=True)
        in_bytes = np.array([self.byte_scores[list(chr(c).encode())].sum(axis=0) for c in kinds.tolist()])

        at, key = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        starts, sizes, pieces = [at], [np.ones(len(at), np.int64)], [np.full(len(at), -1)]
        for size in range(1, self.longest + 1):
            inside = at + size <= stop[word[at]]
            at = at[inside]
            key = key[inside] * np.uint64(_MULTIPLIER) + chars[at + size - 1] + np.uint64(1)
            likely = np.flatnonzero(self.likely[key >> np.uint64(44)])
            found = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
            same = self.keys[found] == key[likely]
            starts.append(at[likely[same]])
            sizes.append(np.full(len(starts[-1]), size))
            pieces.append(self.order[found[same]])
        start, size, piece = map(np.concatenate, (starts, sizes, pieces))
        score = np.concatenate([in_bytes[kind], self.scores[piece[len(chars):]]])

        inside = word[start]
        rank = (start + size - (stop - length)[inside]) * len(words) + inside
        order = np.argsort(rank, kind="stable")
        start, size, inside, rank = start[order], size[order], inside[order], rank[order]
        new = np.concatenate(([True], rank[1:] != rank[:-1]))
        first = np.flatnonzero(new)
        # A word has one place more than characters.
        return _Arcs(start + inside, start + size + inside, piece[order], score[order], first, np.cumsum(new) - 1,
                     np.searchsorted(rank[first], np.arange(1, length.max() + 2) * len(words)),
                     stop + np.arange(len(words)))

    def _forward(self, arcs: _Arcs) -> np.ndarray:
        forward = np.zeros((arcs.last[-1] + 1, self.scores.shape[1]))
        for low, high, a, b in arcs.steps():
            ways = forward[arcs.start[a:b]] + arcs.score[a:b]
            first = arcs.first[low:high] - a
            best = np.maximum.reduceat(ways, first)
            total = np.add.reduceat(np.exp(ways - best[arcs.into[a:b] - low]), first)
            forward[arcs.end[arcs.first[low:high]]] = best + np.log(total)
        return forward

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability, summed over all its spellings, per model."""
        parts = []
        for part in _portions(words):
            arcs = self._arcs(words[part])
            parts.append(self._forward(arcs)[arcs.last])
        return np.concatenate(parts) if parts else np.zeros((0, self.scores.shape[1]))

    def expected_uses(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all spellings by their probability.

        ``weights`` tells how much each word counts in each model.
        """
        total = np.zeros(self.scores.shape)
        for part in _portions(words):
            arcs = self._arcs(words[part])
            forward = self._forward(arcs)
            used = np.exp(forward[arcs.start] + arcs.score - forward[arcs.end])
            # Weight of all spellings that pass a place; whole at the end of the word.
            share = np.zeros(forward.shape)
            share[arcs.last] = weights[part]
            for _, _, a, b in reversed(arcs.steps()):
                used[a:b] *= share[arcs.end[a:b]]
                # Of each kind, no two arcs of a layer start at the same place.
                for kind in (arcs.piece[a:b] < 0, arcs.piece[a:b] >= 0):
                    share[arcs.start[a:b][kind]] += used[a:b][kind]
            known = arcs.piece >= 0
            for model in range(total.shape[1]):
                total[:, model] += np.bincount(arcs.piece[known], used[known, model], len(total))
        return total


def _portions(words: list[str]) -> Iterator[slice]:
    """Slices of the words with a bounded number of characters, or one longer word."""
    begin = size = 0
    for i, word in enumerate(words):
        if i > begin and size + len(word) >= SPELLED_CHARACTERS:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(word) + 1
    if begin < len(words):
        yield slice(begin, len(words))


class Vocabulary:
    """Pieces of an existing tokenizer model with a prior weight from its own scores.

    The scores only rank the pieces, so the prior falls with the rank; it keeps
    pieces possible that training never used.
    """

    def __init__(self, model: bytes) -> None:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(tokenizer.get_piece_size())
               if not (tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i))]
        prior = {tokenizer.id_to_piece(i): 1 / (2.7 - min(0.0, tokenizer.get_score(i))) for i in ids}
        scale = PRIOR_PIECES / sum(prior.values())
        in_bytes = {tokenizer.id_to_piece(i) for i in ids if tokenizer.is_byte(i)}
        self.pieces = [piece for piece in prior if piece not in in_bytes]
        self.prior = np.array([[prior[piece] * scale] for piece in self.pieces])
        least = min(prior.values())
        self.byte_prior = np.array([[prior.get(f"<0x{b:02X}>", least) * scale] for b in range(256)])

    def lattice(self, used: np.ndarray) -> Lattice:
        """Probabilities from expected uses, a column per model, plus the prior."""
        total = used.sum(axis=0) + PRIOR_PIECES
        return Lattice(self.pieces, np.log((used + self.prior) / total), np.log(self.byte_prior / total))


def _texts(words: pa.Array | pa.ChunkedArray) -> list[str]:
    return [word.decode("utf-8", "replace") for word in words.to_pylist()]


def _expected_pieces(lattice: Broadcast, languages: int) -> Callable[[Iterator[pa.RecordBatch]],
                                                                     Iterator[pa.RecordBatch]]:
    """Expected uses of each piece and language in the different words of a task."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(lattice.value.scores.shape)
        for batch in batches:
            total += lattice.value.expected_uses(
                _texts(batch.column("word")), _matrix(batch, "uses", languages) > 0)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(language), pa.array(total[piece, language])],
            names=["piece", "language", "used"])
    return expect


def train_lattice(words: DataFrame, kinds: int, languages: int, vocabulary: Vocabulary) -> Lattice:
    """Fit the pieces' probabilities in each language to the ``kinds`` different words of ``words``.

    New words resemble rare ones, so each different word counts once per language.
    Expectation maximisation starts on a bounded sample of words; the last step,
    from which the probabilities are taken, covers all words.
    """
    context = words.sparkSession.sparkContext
    used = np.zeros((len(vocabulary.pieces), languages))
    lattice = vocabulary.lattice(used)
    # Keys are hashes, so a range of them is a random sample, the same on every run.
    highest = -(1 << 63) + int(((1 << 64) - 1) * min(1.0, WARM_UP_WORDS / max(1, kinds)))
    sample = words.where(F.col("key") <= min(highest, (1 << 63) - 1)).toArrow()
    for _ in range(WARM_UP_STEPS):
        lattice = vocabulary.lattice(lattice.expected_uses(
            _texts(sample.column("word")), _matrix(sample, "uses", languages) > 0))
    # At most one row per piece of the vocabulary and language.
    expected = words.mapInArrow(
        _expected_pieces(context.broadcast(lattice), languages), "piece long, language long, used double")
    for piece, language, n in expected.groupBy("piece", "language").agg(F.sum("used")).collect():
        used[piece, language] = n
    return vocabulary.lattice(used)


@dataclass
class WordModel:
    """Per language: training tokens, different ones, and those that no other language has.

    A word has its own frequency in a language. The share left for words new to
    the language is that of first occurrences among its tokens: how often a new
    word has turned up so far. Of those, some are known from other languages;
    the rest is spelled in pieces.
    """

    tokens: np.ndarray
    kinds: np.ndarray
    own_kinds: np.ndarray

    def log_probabilities(self, uses: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Natural logarithms, from uses per language and the logarithms for spelling."""
        size = self.tokens + self.kinds + 1
        unknown = (self.own_kinds + 1) / (self.kinds + 2)
        elsewhere = uses.sum(axis=1, keepdims=True) / max(1, self.tokens.sum())
        with np.errstate(divide="ignore"):
            seen = np.log((uses + (self.kinds + 1) * (1 - unknown) * elsewhere) / size)
        return np.logaddexp(seen, np.log((self.kinds + 1) / size * unknown) + spelled)


def _score_words(lattice: Broadcast, model: WordModel) -> Callable[[Iterator[pa.RecordBatch]],
                                                                   Iterator[pa.RecordBatch]]:
    """(key, uses, log10 probability in each language) of each word."""
    languages = len(model.tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = _matrix(batch, "uses", languages)
            found = model.log_probabilities(uses, lattice.value.log_probabilities(_texts(batch.column("word"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(uses.sum(axis=1)), *map(pa.array, (found / _LN10).T.copy())],
                names=["key", "uses", *_names("score", languages)])
    return score


def _score_texts(head: Broadcast, languages: int) -> Callable[[pa.Array], pa.Array]:
    """Per text: words, sums over those in the head table, and the keys of all others."""
    names = ["n_words", "n_known", "base", *_names("score", languages), "rest"]

    def score(texts: pa.Array) -> pa.Array:
        keys, values = head.value
        parts = []
        for block in blocks(texts):
            words = block.lowered().runs(~SPACES)
            n = len(block)
            distinct, back = np.unique(words.hash, return_inverse=True)
            at = np.searchsorted(keys[:-1], distinct)
            found = (keys[at] == distinct)[back]
            doc, at = words.doc[found], at[back][found]
            sums = [np.bincount(doc, column[at], n) for column in values]
            rest = words.hash[~found].view(np.int64)
            cut = np.concatenate(([0], np.cumsum(np.bincount(words.doc[~found], minlength=n))))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                 pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(rest))], names=names))
        kinds = [pa.int64(), pa.int64(), *[pa.float64()] * (languages + 1), pa.list_(pa.int64())]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(zip(names, kinds, strict=True))))
    return score


def _stored(df: DataFrame, label: str) -> DataFrame:
    at = scratch_path(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.parquet(at)


def _least_frequent(words: DataFrame, most: int) -> int:
    """Fewest uses such that at most ``most`` words have as many or more.

    Uses are counted in 16 steps per doubling, so this is a small table.
    """
    step = F.floor(F.log2("uses") * 16)
    counts = (words.where("uses > 0").groupBy(step.alias("step"))
              .agg(F.count("*").alias("n"), F.min("uses").alias("least")).orderBy(F.desc("step")).collect())
    held, least = 0, 1 << 62
    for row in counts:
        held += row.n
        if held > most:
            break
        least = row.least
    return least


def _with_language(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``texts`` with the number of its language's model, -1 if held out; and texts learned from per model."""
    learned = texts.where(~F.col("held_out"))
    total = learned.count()
    common = (learned.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"))
              .where(F.col("n") * OWN_MODEL_ONE_IN >= total).orderBy(F.desc("n"), "lang").collect())
    other = total - sum(row.n for row in common)
    number = F.lit(len(common))
    for i, row in enumerate(common):
        number = F.when(F.col("lang") == row.lang, i).otherwise(number)
    counts = [row.n for row in common] + [other] * (other > 0 or not common)
    return texts.withColumn("language", F.when(F.col("held_out"), -1).otherwise(number)), np.array(counts)


def _log10_sum(terms: list[Column]) -> Column:
    """Logarithm of the sum of powers of ten."""
    most = F.array_max(F.array(*terms))
    return most + F.log10(reduce(Column.__add__, [F.pow(F.lit(10.0), term - most) for term in terms]))


def score_texts(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per document with its log10 probability, learned from the others.

    ``documents`` has doc_id, text and held_out; rows held out are scored but not
    learned from. With a column lang, words are counted per language; scores
    never look at a text's own lang. ``base_score`` is that of a plain word
    unigram model with additive smoothing. A null text is an empty one: only its
    end is scored. Repeated rows count as often as they occur. ``vocabulary`` is
    a sentencepiece model file's content; only its pieces and scores are used.
    """
    spark = documents.sparkSession
    context = spark.sparkContext
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    texts, ends = _with_language(documents.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"), lang.cast("string").alias("lang")))
    languages = len(ends)
    uses, scores = _names("uses", languages), _names("score", languages)
    counted = _stored(texts.select("text", "language").mapInArrow(
        _count_words(languages), f"key long, word binary, {', '.join(f'{c} long' for c in uses)}")
        .groupBy("key", "word").agg(*[F.sum(c).alias(c) for c in uses]), "word-counts")
    all_uses = reduce(Column.__add__, map(F.col, uses))
    in_words = np.array(counted.agg(
        F.count_if(all_uses > 0), *[F.coalesce(F.sum(c), F.lit(0)) for c in uses],
        *[F.count_if(F.col(c) > 0) for c in uses],
        *[F.count_if((F.col(c) > 0) & (F.col(c) == all_uses)) for c in uses]).first())
    by_language = in_words[1:].reshape(3, languages)
    # The end of a text is a token that every language has.
    model = WordModel(by_language[0] + ends, by_language[1] + (ends > 0), by_language[2])
    tokens, kinds = int(model.tokens.sum()), int(in_words[0]) + int(ends.sum() > 0)

    lattice = context.broadcast(train_lattice(
        counted.where(all_uses > 0), int(in_words[0]), languages, Vocabulary(vocabulary)))
    words = _stored(counted.mapInArrow(_score_words(lattice, model), (
        f"key long, uses long, {', '.join(f'{c} double' for c in scores)}")), "word-scores")

    def base(uses: np.ndarray | Column) -> np.ndarray | Column:
        log10 = F.log10 if isinstance(uses, Column) else np.log10
        return log10((uses + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1)))

    frequent = words.where(F.col("uses") >= _least_frequent(words, min(HEAD_WORDS, HEAD_SCORES // languages))).toArrow()
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    n = frequent.column("uses").to_numpy()[order]
    # The last key stands for none: its values are never used, as 0 is no word's hash.
    head = context.broadcast((np.append(keys[order], np.uint64(0)), [
        np.ones(len(n)), base(n), *_matrix(frequent, "score", languages)[order].T.copy()]))

    looked_up = F.arrow_udf(_score_texts(head, languages), (
        f"struct<n_words:bigint,n_known:bigint,base:double,{','.join(f'{c}:double' for c in scores)},"
        "rest:array<bigint>>"))
    rows = _stored(texts.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row_id"),
                                looked_up("text").alias("found")), "text-scores")
    rare = (rows.select("row_id", F.explode("found.rest").alias("key"))
            .groupBy("row_id", "key").agg(F.count("*").alias("n"))
            .join(words, "key")
            .groupBy("row_id").agg(
                F.sum(F.when(F.col("uses") > 0, F.col("n")).otherwise(0)).alias("n_known"),
                F.sum(F.col("n") * base(F.col("uses"))).alias("base"),
                *[F.sum(F.col("n") * F.col(c)).alias(c) for c in scores]))
    end = np.log10(np.maximum(ends, 1) / (model.tokens + model.kinds + 1))
    share = np.log10(np.maximum(ends, 1) / max(1, ends.sum()))

    def whole(name: str) -> Column:
        return F.col("found")[name] + F.coalesce(rare[name], F.lit(0))
    return rows.join(rare, "row_id", "left").select(
        "doc_id", "held_out", (F.col("found.n_words") + 1).alias("n_tokens"),
        (whole("n_known") + int(ends.sum() > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (whole("base") + float(base(ends.sum()))).alias("base_score"),
        _log10_sum([whole(c) + float(e) for c, e in zip(scores, end + share, strict=True)]).alias("score"))


def scores_of_documents(spark: SparkSession, src_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document; a tenth, by a hash of the id, is held out of training."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        vocabulary = file.read()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = spark.read.parquet(f"{src_dir}/documents.parquet")
    return score_texts(documents.select("doc_id", "text", "lang", held_out.alias("held_out")), vocabulary)
