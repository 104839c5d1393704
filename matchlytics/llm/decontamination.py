"""Benchmark decontamination by a prefix-filtered join of word windows.

A benchmark item becomes windows of ``window`` consecutive words, and a document
is contaminated where a whole window occurs in it.  A window can only occur
where its rarest shingle does, so documents are joined on that shingle alone.
The window's place around the shingle must then lie inside the document, and
its words must agree one by one.

One scan of the documents finds every occurrence of a benchmark shingle with the
words around it; rarity is counted from these.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words with upper-case A-Z still in them; lower-casing later moves no boundary.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3
# Beyond so many benchmark shingles (16 bytes each) the join shuffles instead.
MOST_BROADCAST = 4_000_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def shingle_key(of: Column, at: Column, width: int) -> Column:
    """Hash of ``width`` words from ``at``.  Lower-cases all letters: finds no less than A-Z alone."""
    return F.xxhash64(F.lit(width), *[F.lower(F.get(of, at + i)) for i in range(width)])


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, words, length: the windows of each item; one short window if it has fewer words."""
    split = benchmark.select("item_id", words(lower_ascii(F.col("text"))).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("of"))
        .select("item_id", F.array_join("of", " ").alias("words"), F.size("of").alias("length"))
        .distinct()
    )


def window_shingles(windows: DataFrame) -> DataFrame:
    """words, length, shift, key: every shingle of every distinct window."""
    of, shift, length = F.col("of"), F.col("shift"), F.col("length")
    key = shingle_key(of, shift, SHINGLE)
    for width in range(SHINGLE - 1, 0, -1):
        key = F.when(length == width, shingle_key(of, shift, width)).otherwise(key)
    return (
        windows.select("words", "length", F.split("words", " ").alias("of"))
        .distinct()
        .select("words", "length", "of", F.posexplode("of").alias("shift", "_word"))
        .where(shift <= F.greatest(length - SHINGLE, F.lit(0)))
        .where((length >= SHINGLE) | (shift == 0))
        .select("words", "length", "shift", key.alias("key"))
    )


def shingle_hits(docs: DataFrame, keys: DataFrame, widths: list[int], window: int) -> DataFrame:
    """One row per document (``first``) and one per benchmark shingle found in it, with its surroundings."""
    if keys.count() <= MOST_BROADCAST:
        keys = F.broadcast(keys)
    at, of = F.col("at"), F.col("words")
    placed = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.xxhash64(F.lit(1), "text").alias("text_check"),
            words(F.coalesce("text", F.lit(""))).alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("at", "_word"))
        .select("*", F.posexplode(F.array(*[shingle_key(of, at, w) for w in widths])).alias("_width", "key"))
    )
    found = placed.join(keys.withColumn("found", F.lit(True)), "key", "left")
    first = F.coalesce(at == 0, F.lit(True)) & (F.col("_width") == 0)
    begin = F.greatest(at - window + 1, F.lit(0))
    return found.where(F.col("found") | first).select(
        "doc_id",
        "text_key",
        "text_check",
        F.size("words").alias("n_words"),
        first.alias("first"),
        F.when(F.col("found") & at.isNotNull(), F.col("key")).alias("key"),
        at.alias("at"),
        begin.alias("begin"),
        F.when(F.col("found"), F.array_join(F.slice("words", begin + 1, 2 * window), " ")).alias("around"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document belong to a benchmark item, and to which items.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit
    (words inside any occurrence of a window), n_items, items_sha256 (of the item
    ids sorted as text and joined by commas), contaminated and text_key (the text's
    xxhash64, which tells rows apart where ids repeat).

    A null text, like an empty one, has no words and is never contaminated.
    Items without words match nothing; items without an id mark words but are not
    listed.  Repeated rows on either side count as they stand; copies of a text
    are searched once per task and judged alike.  Empty tables and further
    columns are fine.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    shingles = stored(window_shingles(windows), "benchmark_shingles")
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    keys = stored(shingles.select("key").distinct(), "benchmark_keys")
    hits = stored(shingle_hits(docs, keys, sorted(lengths) or [SHINGLE], window), "shingle_hits")

    text = ["text_key", "text_check"]
    places = hits.where("key is not null").select(*text, "n_words", "key", "at", "begin", "around").distinct()
    counts = places.groupBy("key").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", "key", "shift")).alias("rarest")
    # A window with a shingle that no document has drops out here.
    missing = shingles.join(counts, "key", "left_anti").select("words").distinct()
    prefixes = stored(
        shingles.join(counts, "key")
        .groupBy("words", "length")
        .agg(rarest)
        .join(missing, "words", "left_anti")
        .select("words", "length", "rarest.key", "rarest.shift"),
        "window_prefixes",
    )
    start = F.col("at") - F.col("shift")
    there = F.array_join(F.slice(F.split("around", " "), start - F.col("begin") + 1, F.col("length")), " ")
    matches = stored(
        places.join(prefixes, "key")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .where(lower_ascii(there) == F.col("words"))
        .select(*text, start.alias("start"), "length", "words"),
        "window_matches",
    )
    inside = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    marked = matches.select(*text, inside.alias("at")).distinct().groupBy(*text).agg(F.count("*").alias("n_hit"))
    listed = (
        matches.select(*text, "words")
        .distinct()
        .join(windows.select("words", F.col("item_id").cast("string").alias("item_id")), "words")
        .groupBy(*text)
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = stored(marked.join(listed, text), "contaminated_texts")
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        hits.where("first")
        .select("doc_id", *text, "n_words")
        .join(found, text, "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            hit.alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            (hit > 0).alias("contaminated"),
            "text_key",
        )
    )
