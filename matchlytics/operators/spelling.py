"""Names that differ by one letter, case or outer blanks, found without comparing all pairs.

Two texts that one insertion, deletion or replacement makes equal become the same text when
the right letter is left out of one or both.  So each text is filed under itself and under
every text with one letter left out, and texts that meet there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def near_matches(texts: DataFrame) -> DataFrame:
    """Pairs of different texts of one kind with an edit distance of 0 or 1.

    ``texts``: kind and text, one row per use; NULL texts are ignored.  Texts are compared without
    outer blanks and with A-Z in lower case.  Returns kind, text_a (the first in binary
    order), text_b, distance, and count_a and count_b, how often each is used.
    """
    used = texts.where("text is not null").groupBy("kind", "text").agg(F.count("*").alias("uses"))
    used = used.withColumn("plain", F.translate(F.trim("text"), UPPER, LOWER))
    forms = used.select("kind", "plain").distinct()
    places = F.when(F.length("plain") > 0, F.sequence(F.lit(1), F.length("plain"))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.expr("plain").substr(F.lit(1), i - 1), F.expr("plain").substr(i + 1, F.length("plain"))))
    keys = F.array_distinct(F.transform(F.concat(F.array("plain"), shorter), lambda key: F.xxhash64(key)))
    filed = forms.select("kind", "plain", F.explode(keys).alias("key"))
    met = filed.join(filed.select("kind", "key", F.col("plain").alias("other")), ["kind", "key"]).where("plain < other")
    one = met.select("kind", "plain", "other").distinct().where(F.levenshtein("plain", "other") == 1)
    # Both ways round, so that each pair of texts can be put in order below; and each form with itself.
    near = one.select("kind", "plain", "other", F.lit(1).alias("distance"))
    near = near.union(one.select("kind", "other", "plain", F.lit(1))).union(forms.select("kind", "plain", "plain", F.lit(0)))
    first = used.select("kind", "plain", F.col("text").alias("text_a"), F.col("uses").alias("count_a"))
    second = used.select("kind", F.col("plain").alias("other"), F.col("text").alias("text_b"), F.col("uses").alias("count_b"))
    pairs = near.join(first, ["kind", "plain"]).join(second, ["kind", "other"]).where("text_a < text_b")
    return pairs.select("kind", "text_a", "text_b", "distance", "count_a", "count_b")


def near_match_names(ball_by_ball: DataFrame, matches: DataFrame, player: DataFrame, team: DataFrame) -> DataFrame:
    """Near matches among all team, venue and player names, wherever the tables hold them."""
    columns = [
        ("team", matches, "team1"),
        ("team", matches, "team2"),
        ("team", ball_by_ball, "team_batting"),
        ("team", ball_by_ball, "team_bowling"),
        ("team", team, "team_name"),
        ("venue", matches, "venue_name"),
        ("player", player, "player_name"),
        ("player", matches, "manofmatch"),
    ]
    texts = [df.select(F.lit(kind).alias("kind"), F.col(column).alias("text")) for kind, df, column in columns]
    return near_matches(reduce(DataFrame.unionAll, texts))
