"""Each language's most strongly bound phrases of two to five words.

A phrase is as strong as its weakest cut: how much more often its two parts stand
together than they would by chance.  No phrase is stronger than 1000 * n / f, where n
words are in the language and f of them are the phrase's first word, because the
rest of a phrase is at least as frequent as the phrase.  So phrases are grown from the
first words with the highest bounds, and then only from words whose bound reaches the last
place of the ranking found so far.  Nothing that is left out could still enter it.

Texts are coded once: a block of text becomes a list of its different words and an array of
their numbers.  Every count reads these blocks.  Which phrases are worth counting is told to
the tasks by Bloom filters of bounded size.  A filter that lets through too much costs time
only, since counts are summed over the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.storage import stored
from matchlytics.session import fresh_location

LONGEST = 5
BLOCK_BYTES = 8 << 20  # of text coded together
FIRST_BOUND = 1_000_000  # phrases that start with a thousandth of all words or more wait
FILTER_BITS = 1 << 27  # most bits of a filter: 16 MB
_MARKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(
    b"\t" + _MARKS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " + b"\n" * len(_MARKS) + b"abcdefghijklmnopqrstuvwxyz"
)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class _Vocabulary(dict):
    """Word -> its number, in order of appearance; 1 is the end of a piece and 0 is no word."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _as_text(words: list[bytes]) -> pa.Array:
    return pc.cast(pa.array(words, pa.binary()), options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def coded_blocks(docs: DataFrame) -> DataFrame:
    """lang, words, counts, codes: the texts of ``docs``, coded in blocks of about 8 MB.

    A text is never cut, so a block is as long as its longest text at least.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                vocabulary = _Vocabulary()
                words = b"\n".join(texts).translate(_TABLE).replace(b"\n", b" \n ").split(b" ")
                codes = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                codes = codes[codes > 0]
                counts = np.bincount(codes, minlength=len(vocabulary))
                counts[1] = 0
                columns = [_one_list(_as_text(list(vocabulary))), _one_list(pa.array(counts)), pa.array([codes.tobytes()])]
                yield pa.RecordBatch.from_arrays([pa.array([lang]), *columns], ["lang", "words", "counts", "codes"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                held.setdefault(lang, []).append(text.as_py())
                size += len(held[lang][-1])
                if size >= BLOCK_BYTES:
                    yield from blocks()
                    held, size = {}, 0
        yield from blocks()

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    coded = texts.mapInArrow(code, "lang string, words array<string>, counts array<long>, codes binary")
    path = fresh_location(docs.sparkSession, "coded_texts")
    # Small row groups, because readers hold a whole one.
    sized = coded.write.option("parquet.block.size", 2 * BLOCK_BYTES).option("parquet.page.size.row.check.min", 1)
    sized.parquet(path)
    return docs.sparkSession.read.schema(coded.schema).parquet(path)


def _start(lang_hash: int) -> np.uint64:
    return np.uint64(lang_hash * int(_PRIME) & 0xFFFFFFFFFFFFFFFF)


def _mixed(so_far: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (so_far ^ words) * _PRIME
    return mixed ^ (mixed >> np.uint64(29))


class _Filter:
    """Tells whether a phrase may be among those given: always yes for these, seldom for others."""

    def __init__(self, phrases: DataFrame):
        """``phrases``: lang and phrase, stored."""
        many = phrases.count()
        bits = self.bits = np.uint64(min(FILTER_BITS, max(1024, 1 << (16 * many).bit_length())))

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.zeros(batch.num_rows, np.uint64)
                for i, (lang, words) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                    value = np.full(1, _start(lang))
                    for word in words.values.to_numpy().view(np.uint64):
                        value = _mixed(value, word)
                    found[i] = value[0]
                at = np.concatenate([found % bits, (found >> np.uint64(32)) % bits]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at // 32), pa.array(1 << (at % 32))], ["at", "bit"])

        hashed = phrases.select(F.xxhash64("lang"), F.transform(F.split("phrase", " "), lambda word: F.xxhash64(word)))
        merged = hashed.mapInArrow(places, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits"))
        table = merged.toArrow()  # at most one row for every 32 bits of the filter
        filled = np.zeros(int(bits) // 32, np.uint32)
        filled[table.column("at").to_numpy()] = table.column("bits").to_numpy()
        self.filled = phrases.sparkSession.sparkContext.broadcast(filled)

    def __getstate__(self):
        return {"bits": self.bits, "filled": self.filled}

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        filled, found = self.filled.value, np.ones(len(hashes), bool)
        for at in (hashes % self.bits, (hashes >> np.uint64(32)) % self.bits):
            found &= (filled[at // np.uint64(32)] >> (at % np.uint64(32)).astype(np.uint32)) & 1 == 1
        return found


def _groups(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the places ``at`` by the ``size`` words that start there; also return where each group begins."""
    key, width = codes[at].astype(np.int64), int(codes.max()) + 1
    for offset in range(1, size):
        if offset > 1:  # renumber, so that the next word fits into 64 bits
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + codes[at + offset]
    order = np.argsort(key, kind="stable")
    key = key[order]
    return at[order], np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


def count_phrases(blocks: DataFrame, sizes: list[int], whole: _Filter | None = None, start: _Filter | None = None,
                  last: _Filter | None = None) -> DataFrame:
    """lang, phrase, a and inner of every phrase that the filters let through (and of some others).

    ``whole`` is asked about the phrase, ``start`` about all words but the last, and ``last``
    about that one.  a is how often a phrase occurs.  inner says whether the same word always precedes it,
    or always follows it, within its piece.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, lang_hash = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                words, hashes = batch.column(2)[row].values, batch.column(3)[row].values.to_numpy().view(np.uint64)
                codes = np.frombuffer(batch.column(4)[row].as_buffer(), np.int32)
                codes = np.concatenate([[1], codes, np.ones(LONGEST, np.int32)]).astype(np.int32)
                usable = last.may_hold(_mixed(np.full(len(hashes), _start(lang_hash)), hashes)) if last else np.ones(len(hashes), bool)
                usable[1] = False
                at = np.flatnonzero(codes[:-LONGEST] != 1)
                value, length = _mixed(np.full(len(at), _start(lang_hash)), hashes[codes[at]]), 1
                for size in sizes:
                    while length < size:
                        if start and length == size - 1:
                            begun = start.may_hold(value)
                            at, value = at[begun], value[begun]
                        following = codes[at + length]
                        going_on = usable[following]
                        at, value = at[going_on], _mixed(value[going_on], hashes[following[going_on]])
                        length += 1
                    kept = at[whole.may_hold(value)] if whole else at
                    if not len(kept):
                        continue
                    kept, begins = _groups(codes, kept, size)
                    first, many = kept[begins], np.diff(begins, append=len(kept))
                    columns = [words.take(pa.array(codes[first + offset])) for offset in range(size)]
                    columns = [pa.array(np.full(len(first), lang, object), pa.string()), pc.binary_join_element_wise(*columns, " "), pa.array(many)]
                    for beside in (codes[kept - 1], codes[kept + size]):
                        low, high = np.minimum.reduceat(beside, begins), np.maximum.reduceat(beside, begins)
                        alone = (low == high) & (low != 1) & bool(whole)
                        columns.append(words.take(pa.array(low, mask=~alone)))
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "before", "after"])

    coded = blocks.select("lang", F.xxhash64("lang"), "words", F.transform("words", lambda word: F.xxhash64(word)), "codes")
    counted = coded.mapInArrow(count, "lang string, phrase string, n long, before string, after string")
    if not whole:
        return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("a"))

    def always(word: str) -> Column:
        return (F.count(word) == F.count("*")) & (F.min(word) == F.max(word))

    inner = F.coalesce(always("before") | always("after"), F.lit(False))
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("a"), inner.alias("inner"))


def _scored(grown: DataFrame, counts: DataFrame, cuts: DataFrame) -> DataFrame:
    """The phrases of ``grown`` that no longer phrase always contains, with their weakest cut."""
    part = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    weakest = (
        cuts.join(part, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .withColumn("above", (exact("a") * exact("n")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"))
        .withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    longest = F.size(F.split("phrase", " ")) == LONGEST
    alone = grown.join(counts.select("lang", "phrase", "inner"), ["lang", "phrase"]).where(longest | ~F.col("inner"))
    return alone.join(weakest, ["lang", "phrase"]).select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")


def strongest_phrases(docs: DataFrame, top: int = 2000, min_count: int = 100) -> DataFrame:
    """The first ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``docs``: lang (null: ``und``) and text (null: empty).  Pieces end at ``.,;:!?`` and line
    ends, words at blanks and tabs; A-Z count as lower-case.  A phrase lies in one piece and occurs
    a >= ``min_count`` times.  Its score is the least floor(1000 * a * n / (l * r)) over its cuts into a first part
    that occurs l times and a rest that occurs r times (ties: the shortest first part).  Phrases that only occur
    inside one longer phrase are left out.  Ties in score go by a, then by the phrase's bytes.  Repeated rows
    count each time, no rows give no rows, and other columns are ignored.
    """
    blocks = coded_blocks(docs)
    words = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x")).select(
        "lang", F.col("x.words").alias("phrase"), F.col("x.counts").alias("f")
    )
    words = stored(words.where("f > 0").groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= min_count).join(totals, "lang")
    frequent = stored(frequent.withColumn("bound", F.expr("1000 * n div f")), "frequent_words")
    last = _Filter(frequent)

    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked, below = None, None
    for bound in (FIRST_BOUND, 0):
        frontier = frequent.where(F.col("bound") >= bound)
        if below is not None:
            frontier = frontier.where(F.col("bound") < below)
        if ranked is not None:
            settled = ranked.where(F.col("rank") == top).select("lang", F.col("score").alias("least"))
            frontier = frontier.join(settled, "lang", "left").where("least is null or bound >= least")
        below, level, levels = bound, stored(frontier.select("lang", "phrase"), "phrase_starts"), []
        # The filters may let through phrases of the other turn, which would be ranked twice.
        starts = level.select("lang", F.col("phrase").alias("first"))
        for size in range(2, LONGEST + 1):
            if level.isEmpty():
                break
            level = count_phrases(blocks, [size], start=_Filter(level), last=last).where(F.col("a") >= min_count)
            level = level.withColumn("first", F.substring_index("phrase", " ", 1)).join(starts, ["lang", "first"], "left_semi")
            level = stored(level.select("lang", "phrase", "a"), "phrases")
            levels.append(level)
        if not levels:
            continue
        grown = reduce(DataFrame.union, levels).join(totals, "lang")
        parts = F.split("phrase", " ")
        cuts = grown.select("*", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")).select(
            "*",
            F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("first"),
            F.array_join(F.slice(parts, F.col("k") + 1, LONGEST), " ").alias("rest"),
        )
        cuts = stored(cuts, "phrase_cuts")
        asked = reduce(DataFrame.union, [cuts.select("lang", F.col(c).alias("phrase")) for c in ("phrase", "first", "rest")])
        asked = stored(asked.where(F.col("phrase").contains(" ")).distinct(), "phrases_to_count")
        counts = count_phrases(blocks, list(range(2, LONGEST + 1)), whole=_Filter(asked))
        single = frequent.select("lang", "phrase", F.col("f").alias("a"), F.lit(False).alias("inner"))
        counts = stored(counts.where(F.col("a") >= min_count).union(single), "phrase_counts")
        scored = _scored(grown, counts, cuts)
        if ranked is not None:
            scored = scored.union(ranked.select(scored.columns))
        ranked = scored.withColumn("rank", F.row_number().over(in_order).cast("long")).where(F.col("rank") <= top)
        ranked = stored(ranked, "strongest_phrases")
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if ranked is None:
        empty = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    return ranked.select(columns)
