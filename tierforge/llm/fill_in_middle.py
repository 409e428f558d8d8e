"""Fill-in-the-middle training texts, cut between words.

A text is cut into prefix, middle and suffix and rearranged, so that a model
learns to write the middle from both sides. Cuts are drawn as ranks of units (a
run of letters or any other single character), but texts are cut at characters.
An indexable skip list over the units of a block of documents turns one into the
other: every link knows how many units and how many characters it passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.text import Block, blocks, byte_set, free_name, mix

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A lane of the skip list has about one node in this many of the lane below.
LANE_STEP = 8

CUTS_TYPE = "struct<n:bigint,prefix_chars:bigint,middle_chars:bigint>"
_ARROW_TYPE = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


class SkipList:
    """Units in order, with express lanes whose links carry their widths.

    Lane 0 links every unit to the next. A node is in a higher lane if the hash
    of its rank says so; the first unit is in all lanes. A link's widths are the
    units and the characters from its node to the next one of the lane.
    """

    def __init__(self, characters: np.ndarray) -> None:
        """``characters`` is the number of characters of each unit."""
        units = np.ones(len(characters), np.int64)
        towers = mix(np.arange(1, len(characters) + 1, dtype=np.uint64))
        self.lanes = [(units, characters, None)]
        while len(units) > LANE_STEP:
            towers = towers // np.uint64(LANE_STEP)
            rises = towers % np.uint64(LANE_STEP) == 0
            rises[0] = True
            down = np.flatnonzero(rises)
            # The end of a lane lies above the end of the lane below.
            ends = np.append(down, len(units))
            units, characters = np.add.reduceat(units, down), np.add.reduceat(characters, down)
            towers = towers[down]
            self.lanes.append((units, characters, ends))

    def characters_before(self, ranks: np.ndarray) -> np.ndarray:
        """Characters before each of the units with these ranks; the last rank is the list's end."""
        left, node, passed = ranks.copy(), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for units, characters, down in reversed(self.lanes):
            going = np.flatnonzero(left)
            while len(going := going[node[going] < len(units)]):
                going = going[units[node[going]] <= left[going]]
                left[going] -= units[node[going]]
                passed[going] += characters[node[going]]
                node[going] += 1
            if down is not None:
                node = down[node]
        return passed


def _unit_starts(block: Block) -> np.ndarray:
    """Byte offsets where a run of letters or another single character begins."""
    letter = LETTERS[block.data]
    within = np.concatenate(([False], letter[:-1])) & letter
    within[block.bounds[:-1][np.diff(block.bounds) > 0]] = False
    return np.flatnonzero(~within & ((block.data & 0xC0) != 0x80))


def _cuts(block: Block, draws: np.ndarray) -> dict[str, np.ndarray]:
    """Units of each text, and characters of its prefix and middle, from two draws a text."""
    starts = _unit_starts(block)
    first = np.searchsorted(starts, block.bounds)
    n = np.diff(first)
    cuts = np.sort(draws % (n + 1)[:, None], axis=1) + first[:-1, None]
    places = np.column_stack((first[:-1], cuts))
    skips = SkipList(np.diff(block.characters[np.append(starts, len(block.data))]))
    at = skips.characters_before(places.ravel()).reshape(places.shape)
    return {"n": n, "prefix_chars": at[:, 1] - at[:, 0], "middle_chars": at[:, 2] - at[:, 1]}


def _cut_texts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    draws = np.column_stack((one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)))
    parts, row = [], 0
    for block in blocks(texts):
        parts.append(_cuts(block, draws[row:row + len(block)]))
        row += len(block)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[f.name] for p in parts] or [np.zeros(0, np.int64)]), f.type)
         for f in _ARROW_TYPE], fields=list(_ARROW_TYPE))


def with_middle_last(documents: DataFrame, name: str, seed: int = 1, plain_percent: int = 10,
                     suffix_first_percent: int = 20) -> DataFrame:
    """``documents`` with a struct column ``name``: n, form, prefix_chars, middle_chars, output.

    ``n`` is the number of units. All draws come from a hash of ``seed`` and
    ``doc_id``, so a rerun gives the same texts; repeated rows are cut alike, and
    a null id counts as empty text. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle, for ``suffix_first_percent`` of the rearranged texts)
    or ``plain``: the unchanged text, for ``plain_percent`` of the texts, null and
    empty ones (output is empty) and those that hold one of the markers. Plain
    texts have null character counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    cuts = free_name(documents, "cuts")
    cut = F.arrow_udf(_cut_texts, CUTS_TYPE).asNondeterministic()
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    before, inside = F.col(f"{cuts}.prefix_chars"), F.col(f"{cuts}.middle_chars")
    prefix, middle = F.substring(text, F.lit(1), before), F.substring(text, before + 1, inside)
    suffix = F.substring(text, before + inside + 1, F.char_length(text))
    output = (F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    made = F.struct(F.col(f"{cuts}.n").alias("n"), form.alias("form"),
                    F.when(form != "plain", before).alias("prefix_chars"),
                    F.when(form != "plain", inside).alias("middle_chars"), output.alias("output"))
    return (documents.withColumn(cuts, cut(F.col("text").cast("binary"), draw[0], draw[1]))
            .withColumn(name, made).drop(cuts))


def original_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    middle, sides = F.substring_index(output, MIDDLE, -1), F.substring_index(output, MIDDLE, 1)

    def sides_at(marker: str) -> tuple[Column, Column]:
        """What stands between the first marker and this one, and what follows it."""
        first = F.substring_index(sides, marker, 1)
        return F.substring(first, F.lit(len(PREFIX) + 1), F.char_length(first)), F.substring_index(sides, marker, -1)

    (prefix, suffix), (early_suffix, late_prefix) = sides_at(SUFFIX), sides_at(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, early_suffix)).otherwise(output))


def middles_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Form, cut sizes and digests of every document's rearranged and restored text."""
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
    made = with_middle_last(documents, "made")
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2(F.col("made.output"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"))
