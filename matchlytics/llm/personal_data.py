"""Personal data in texts: what fixed forms find, and what its surroundings give away.

Fixed forms find e-mail addresses, IP addresses, payment cards and phone numbers.  These
are the seeds.  The one or two words before them are patterns, such as ``phone:`` or ``reach
me at``.  A pattern is as sure as the share of its occurrences that a known identifier of one kind follows.
Looser forms, such as phone numbers without a country code, are believed only after sure patterns.
An identifier believed in one place raises the patterns before it in others, so patterns
and identifiers are scored in turns.

Everything is made of Spark's own functions.  The regular expressions never retry what they have passed,
so their time grows with a text's length and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Believed only after a sure pattern: numbers of 7 to 19 digits, addresses without a dot or with
# "at" and "dot" spelt out, and IP addresses in groups of hexadecimal digits.
LOOSE = {
    "number": r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![\w-])",
    "address": r"(?<![\w.%+-])[\w.%+-]++(?:@[\w-]++|(?: at | ?\[at\] ?| ?\(at\) ?)[\w-]++(?:(?: dot | ?\[dot\] ?| ?\(dot\) ?|\.)[\w-]++)++)",
    "groups": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![\w:])",
}
LOOSE_KINDS = {"number": ("card", "phone"), "address": ("email",), "groups": ("ip",)}

CONTEXT_CHARS = 100  # of text before an identifier, to take its two words from
MIN_SEEDS = 3  # different identifiers that a pattern must precede
SURE = 0.5  # least score of a pattern's or an identifier's kind
TURNS = 3


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds() -> Column:
    """Whether a match of a fixed form is what it looks like; loose ones always are."""
    digits = F.length(_digits("value"))
    return (
        F.when(F.col("form") == "ip", F.forall(F.split("value", r"\."), lambda part: part.cast("double") <= 255))
        .when(F.col("form") == "card", digits.between(14, 19) & F.call_function("luhn_check", _digits("value")))
        .when(F.col("form") == "phone", digits.between(10, 15))
        .otherwise(True)
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"\s+|(?<=[:=(])"), lambda word: word != "")


def _matches(text: Column, form: str, pattern: str) -> Column:
    """Each match in order, with the length of the text since the one before and that text's end."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.when(F.size(found) > 0, F.split(text, pattern, -1))
    described = F.zip_with(
        found,
        pieces,
        lambda value, before: F.struct(
            value.alias("value"), F.char_length(before).alias("gap"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before")
        ),
    )
    return F.struct(F.lit(form).alias("form"), F.filter(described, lambda m: m["value"].isNotNull()).alias("found"))


def _spans(matches: DataFrame) -> DataFrame:
    """row, form, value, before, start and end (code points; end exclusive) of all matches that hold."""
    single = matches.select("row", F.explode("matches").alias("m")).select(
        "row", "m.form", F.posexplode("m.found").alias("place", "f")
    )
    so_far = Window.partitionBy("row", "form").orderBy("place")
    size = F.char_length("f.value")
    return (
        single.withColumn("end", F.sum(F.col("f.gap") + size).over(so_far))
        .select("row", "form", "f.value", "f.before", (F.col("end") - size).alias("start"), "end")
        .where(_holds())
    )


def _believed(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """form, value, kind: the loosely formed identifiers that their surroundings give away."""
    words = _words(F.col("before"))
    last = F.element_at(F.slice(words, -1, 1), 1)
    contexts = F.when(F.size(words) > 1, F.array(last, F.array_join(F.slice(words, -2, 2), " "))).when(
        F.size(words) > 0, F.array(last)
    )
    kinds = F.create_map(*[F.lit(x) for form, names in LOOSE_KINDS.items() for x in (form, list(names))])
    seed = F.col("form").isin(*KINDS)
    seen = spans.select(
        F.explode(F.when(seed, F.array("form")).otherwise(kinds[F.col("form")])).alias("kind"),
        "form",
        "value",
        seed.alias("seed"),
        contexts.alias("contexts"),
    )
    seen = seen.select("kind", "form", "value", "seed", F.explode("contexts").alias("context"))
    edges = seen.groupBy("kind", "form", "value", "seed", "context").agg(F.count("*").alias("n"))
    edges = stored(edges, "identifier_contexts")

    often = edges.where("seed").groupBy("kind", "context").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    # Only patterns that stand before something still unknown can matter.
    useful = often.join(edges.where("not seed").select("kind", "context").distinct(), ["kind", "context"])
    patterns = stored(useful.select("kind", "context"), "identifier_patterns")
    if patterns.isEmpty():
        return edges.where("false").select("form", "value", "kind")
    every = _words(F.col("text"))
    pairs = F.zip_with(every, F.concat(F.array(F.lit("")), every), lambda word, before: F.struct(word.alias("w"), before.alias("b")))
    following = texts.select(F.explode(pairs).alias("p")).where("p.w is not null")
    following = following.select(F.explode(F.array("p.w", F.concat_ws(" ", "p.b", "p.w"))).alias("context"))
    totals = following.join(patterns.select("context").distinct(), "context").groupBy("context").agg(F.count("*").alias("total"))
    edges = stored(edges.join(patterns, ["kind", "context"]).join(totals, "context"), "identifier_graph")

    known = edges.select("form", "value", "kind", F.col("seed").cast("double").alias("belief")).distinct()
    for _ in range(TURNS):
        weighed = edges.join(known, ["form", "value", "kind"])
        score = F.least(F.sum(F.col("n") * F.col("belief")) / F.max("total"), F.lit(0.999))
        scores = weighed.groupBy("kind", "context").agg(score.alias("score")).where(F.col("score") >= SURE)
        doubt = F.exp(F.sum(F.log(1 - F.coalesce("score", F.lit(0.0)))))
        known = stored(
            edges.join(scores, ["kind", "context"], "left")
            .groupBy("form", "value", "kind")
            .agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("belief")),
            "identifier_beliefs",
        )
    best = known.where(~F.col("form").isin(*KINDS) & (F.col("belief") >= SURE))
    return best.groupBy("form", "value").agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every row of ``docs`` (doc_id, text).

    ``spans``: kind (email, ip, card or phone), start and end in code points (end exclusive), and
    ``seed``: found by its form alone.  They are sorted by start, then by kind in that order.  Identifiers that
    only their surroundings give away never overlap the others.  A null or empty text has no spans; repeated
    rows each get theirs, no rows give no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = [_matches(text, form, pattern) for form, pattern in {**FORMS, **LOOSE}.items()]
    matches = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*forms).alias("matches"))
    matches = stored(matches, "identifier_matches")
    spans = _spans(matches)
    seed = F.col("form").isin(*KINDS)
    earlier, by_row = (Window.unboundedPreceding, -1), Window.partitionBy("row")
    ended = F.max(F.when(seed, F.col("end"))).over(by_row.orderBy("start", "end").rowsBetween(*earlier))
    begins = F.min(F.when(seed, F.col("start"))).over(by_row.orderBy(F.desc("start"), F.desc("end")).rowsBetween(*earlier))
    free = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(begins, F.col("end")) >= F.col("end"))
    spans = stored(spans.withColumn("free", seed | free).where("free").drop("free"), "identifier_spans")

    believed = _believed(docs.select(text.alias("text")), spans)
    unseen = spans.where(~seed).join(believed, ["form", "value"]).withColumn("seed", F.lit(False))
    found = spans.where(seed).withColumn("kind", F.col("form")).withColumn("seed", F.lit(True))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place")
    columns = ["row", F.struct("start", place, "end", "kind", "seed").alias("span")]
    gathered = found.select(columns).union(unseen.select(columns)).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    ordered = F.transform(
        F.coalesce("spans", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["seed"].alias("seed"))
    )
    return matches.select("row", "doc_id").join(gathered, "row", "left").select("doc_id", ordered.alias("spans"))
