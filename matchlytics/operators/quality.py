"""Validation reports over the raw source tables.

They count what the cleaning and the inner joins of the reports silently
absorb: repeated deliveries, dangling references, self-contradicting match
rows, name collisions, NULLs and team names that miss the team list.  Every
row counts as given; nothing is de-duplicated unless stated.

Anti-joins run on pre-aggregated keys: the fact side is first reduced to one
row per key with its row count (a map-side partial aggregate), so the join
moves distinct keys rather than every delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.columns import clean_name
from matchlytics.schemas import ALL_SCHEMAS, DELIVERY_GRAIN
from matchlytics.sources.tables import Tables

DELIVERY_DUPLICATES_SQL = """
SELECT match_id, innings_no, over_id, ball_id, count(*) AS copies
FROM ball_by_ball GROUP BY match_id, innings_no, over_id, ball_id
HAVING count(*) > 1
"""


def delivery_duplicates(ball_by_ball: DataFrame) -> DataFrame:
    """Every delivery grain key occurring more than once, with its number of copies."""
    return (
        ball_by_ball.groupBy(*DELIVERY_GRAIN)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


ORPHAN_REFERENCES_SQL = """
SELECT 'delivery_match' AS check_name, count(*) AS violations FROM ball_by_ball b
  WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = b.match_id)
UNION ALL
SELECT 'delivery_striker', count(*) FROM ball_by_ball b
  WHERE NOT EXISTS (SELECT 1 FROM player_match pm WHERE pm.match_id = b.match_id AND pm.player_id = b.striker)
UNION ALL
SELECT 'delivery_bowler', count(*) FROM ball_by_ball b
  WHERE NOT EXISTS (SELECT 1 FROM player_match pm WHERE pm.match_id = b.match_id AND pm.player_id = b.bowler)
UNION ALL
SELECT 'appearance_player', count(*) FROM player_match pm
  WHERE NOT EXISTS (SELECT 1 FROM player p WHERE p.player_id = pm.player_id)
UNION ALL
SELECT 'appearance_match', count(*) FROM player_match pm
  WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = pm.match_id)
UNION ALL
SELECT 'delivery_team', count(*) FROM ball_by_ball b
  WHERE b.team_batting IS NULL OR NOT EXISTS (SELECT 1 FROM team t WHERE t.team_name = b.team_batting)
"""


def _unresolved(
    check: str, rows: DataFrame, keys: list[Column], target: DataFrame, on: list[str]
) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` find no match among ``target``'s ``on`` columns."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    missing = counted.join(target.select(*on).distinct(), on, "left_anti")
    return missing.agg(
        F.lit(check).alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"),
    )


def orphan_references(tables: Tables) -> DataFrame:
    """Counts of references that do not resolve, one row per check, zeros included."""
    b, m, p, pm, t = (
        tables.ball_by_ball,
        tables.matches,
        tables.player,
        tables.player_match,
        tables.team,
    )
    appearance = ["match_id", "player_id"]
    checks = [
        _unresolved("delivery_match", b, [F.col("match_id")], m, ["match_id"]),
        _unresolved(
            "delivery_striker", b, [F.col("match_id"), F.col("striker").alias("player_id")], pm, appearance
        ),
        _unresolved(
            "delivery_bowler", b, [F.col("match_id"), F.col("bowler").alias("player_id")], pm, appearance
        ),
        _unresolved("appearance_player", pm, [F.col("player_id")], p, ["player_id"]),
        _unresolved("appearance_match", pm, [F.col("match_id")], m, ["match_id"]),
        _unresolved(
            "delivery_team",
            b,
            [F.col("team_batting")],
            t.select(F.col("team_name").alias("team_batting")),
            ["team_batting"],
        ),
    ]
    return reduce(DataFrame.unionAll, checks)


MATCH_RESULT_CONSISTENCY_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches),
i AS (
  SELECT match_id, 'toss_winner_not_playing' AS issue FROM m
    WHERE toss_winner IS NOT NULL AND toss_winner <> team1 AND toss_winner <> team2
  UNION ALL SELECT match_id, 'winner_not_playing' FROM m
    WHERE match_winner IS NOT NULL AND match_winner <> team1 AND match_winner <> team2
  UNION ALL SELECT match_id, 'same_teams' FROM m WHERE team1 = team2
  UNION ALL SELECT match_id, 'margin_missing' FROM m
    WHERE win_type IN ('runs', 'wickets') AND win_margin IS NULL
  UNION ALL SELECT match_id, 'wicket_margin_over_10' FROM m WHERE win_type = 'wickets' AND win_margin > 10
  UNION ALL SELECT match_id, 'date_season_mismatch' FROM m
    WHERE match_date IS NOT NULL AND year(match_date) <> season_year
)
SELECT DISTINCT match_id, issue FROM i
"""


def match_result_consistency(matches: DataFrame) -> DataFrame:
    """One row per match id and issue where a match row contradicts itself."""
    t1, t2 = F.col("team1"), F.col("team2")

    def not_playing(c: str) -> Column:
        x = F.col(c)
        return x.isNotNull() & (x != t1) & (x != t2)

    issues = {
        "toss_winner_not_playing": not_playing("toss_winner"),
        "winner_not_playing": not_playing("match_winner"),
        "same_teams": t1 == t2,
        "margin_missing": F.col("win_type").isin("runs", "wickets") & F.col("win_margin").isNull(),
        "wicket_margin_over_10": (F.col("win_type") == "wickets") & (F.col("win_margin") > 10),
        "date_season_mismatch": F.col("match_date").isNotNull()
        & (F.year("match_date") != F.col("season_year")),
    }
    flagged = F.array(
        *(F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in issues.items())
    )
    return (
        matches.select("match_id", F.explode(flagged).alias("issue"))
        .where(F.col("issue").isNotNull())
        .distinct()
    )


NAME_COLLISIONS_SQL = """
SELECT lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       count(DISTINCT player_id) AS id_count,
       list_sort(list_distinct(list(player_id))) AS player_ids
FROM player WHERE player_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT player_id) >= 2
"""


def name_collisions(player: DataFrame) -> DataFrame:
    """Cleaned player names shared by two or more player ids, with the ids in ascending order."""
    return (
        player.where(F.col("player_name").isNotNull())
        .groupBy(clean_name("player_name").alias("player_name"))
        .agg(F.sort_array(F.collect_set("player_id")).alias("player_ids"))
        .where(F.size("player_ids") >= 2)
        .select("player_name", F.size("player_ids").cast("bigint").alias("id_count"), "player_ids")
    )


NAME_COLLISION_IDS_SQL = """
WITH named AS (
  SELECT DISTINCT lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name, player_id
  FROM player WHERE player_name IS NOT NULL AND player_id IS NOT NULL
)
SELECT player_name, player_id, id_count
FROM (SELECT *, count(*) OVER (PARTITION BY player_name) AS id_count FROM named)
WHERE id_count >= 2
"""


def name_collision_ids(player: DataFrame) -> DataFrame:
    """One row per cleaned name and player id where two or more ids share the name.

    Unlike :func:`name_collisions` no row grows with the number of ids, so a name
    that a large share of players have is no burden.
    """
    named = (
        player.where(F.col("player_name").isNotNull() & F.col("player_id").isNotNull())
        .select(clean_name("player_name").alias("player_name"), "player_id")
        .distinct()
    )
    shared = named.groupBy("player_name").agg(F.count("*").alias("id_count")).where("id_count >= 2")
    return named.join(shared, "player_name")


def column_null_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """NULL count per column of every table, with the table's row count.

    One pass per table: all columns' NULL counts are computed in a single
    aggregate, then unpivoted into rows.  Empty strings and the text 'NULL'
    are values, not NULLs.
    """
    profiles = []
    for name, df in frames.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *(F.count_if(F.col(c).isNull()).alias(c) for c in df.columns),
        )
        long = counts.unpivot("__rows", df.columns, "column_name", "null_count")
        profiles.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "null_count",
                F.col("__rows").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionAll, profiles)


def column_null_profile_sql(columns: dict[str, list[str]]) -> str:
    """DuckDB statement of :func:`column_null_profile` for tables with these columns."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(
    {name: schema.fieldNames() for name, schema in ALL_SCHEMAS.items()}
)


TEAM_NAME_CONFORMANCE_SQL = """
WITH x AS (
  SELECT team_batting, count(*) AS rows FROM ball_by_ball
  WHERE team_batting IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM team t WHERE t.team_name = ball_by_ball.team_batting)
  GROUP BY team_batting
),
c AS (
  SELECT x.team_batting, count(t.team_name) AS n, max(t.team_name) AS name
  FROM x LEFT JOIN team t ON lower(trim(x.team_batting)) = lower(t.team_name)
  GROUP BY x.team_batting
)
SELECT x.team_batting, x.rows, CASE WHEN c.n = 1 THEN c.name END AS canonical
FROM x JOIN c ON x.team_batting = c.team_batting
"""


def team_name_conformance(ball_by_ball: DataFrame, team: DataFrame) -> DataFrame:
    """Batting-team texts that miss the team list exactly, with the team they match when folded.

    ``canonical`` is the single team whose lower-cased name equals the
    trimmed, lower-cased text; NULL when none or several match.  Deliveries
    are reduced to one row per distinct text before meeting the team list.
    """
    texts = (
        ball_by_ball.where(F.col("team_batting").isNotNull())
        .groupBy("team_batting")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = team.select(F.col("team_name").alias("team_batting"))
    missing = texts.join(names, "team_batting", "left_anti")
    folded = team.select("team_name", F.lower("team_name").alias("_folded"))
    candidates = missing.join(
        folded, F.lower(F.trim(missing["team_batting"])) == folded["_folded"], "left"
    )
    return candidates.groupBy("team_batting", "rows").agg(
        F.when(F.count("team_name") == 1, F.max("team_name")).alias("canonical")
    )
