"""Players' ladder history, rankings, benchmarks and recommendations as jobs, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import common
from matchlake.jobs.staging import DEDUP_MASTERY_SQL, with_staging
from matchlake.operators import benchmarks, players, recommend, staging
from matchlake.operators.flatten import CHALLENGE_METRICS
from matchlake.sources.tables import read_table


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each player's ladder standing held."""
    return players.account_history(read_table(spark, root, "accounts"))


def player_mastery_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All players by their mastery points over all champions, overall and within their region."""
    return players.player_mastery_ranking(staging.dedup_mastery(read_table(spark, root, "champion_mastery")))


def challenge_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """What is usual and what is excellent in every challenge metric, per match tier."""
    challenges = staging.dedup_challenges(read_table(spark, root, "player_challenges_match"))
    return benchmarks.challenge_benchmarks(challenges, common.staged_players(spark, root, ["win"]), common.match_rank(spark, root))


def recommend_champions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Champions each player might like; which champions players have matters, not their points."""
    return recommend.recommend_champions(read_table(spark, root, "champion_mastery"), common.champions(spark, root), k)


ACCOUNT_HISTORY_SQL = """
WITH one AS (
  SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY name, region, last_updated ORDER BY leagueId NULLS FIRST,
    rank NULLS FIRST, leaguePoints NULLS FIRST, wins NULLS FIRST, losses NULLS FIRST) = 1),
marked AS (
  SELECT *, row(leagueId, rank, leaguePoints, wins, losses) AS state,
    lag(row(leagueId, rank, leaguePoints, wins, losses)) OVER w AS before, row_number() OVER w AS n
  FROM one WINDOW w AS (PARTITION BY name, region ORDER BY last_updated)),
starts AS (SELECT * FROM marked WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT name, region, leagueId, rank, leaguePoints, wins, losses, last_updated AS valid_from,
  lead(last_updated) OVER w AS valid_to, lead(last_updated) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY name, region ORDER BY last_updated)
"""

PLAYER_MASTERY_RANKING_SQL = f"""
WITH mastery AS ({DEDUP_MASTERY_SQL}),
best AS (
  SELECT summonerName, region, championId, championPoints FROM mastery
  QUALIFY row_number() OVER (PARTITION BY summonerName, region ORDER BY championPoints DESC, championId) = 1),
totals AS (
  SELECT summonerName, region, count(*) AS champions, CAST(sum(championPoints) AS BIGINT) AS total_points
  FROM mastery GROUP BY ALL)
SELECT t.summonerName, t.region, champions, total_points, championId AS best_champion, championPoints AS best_points,
  rank() OVER (ORDER BY total_points DESC) AS overall_rank,
  rank() OVER (PARTITION BY t.region ORDER BY total_points DESC) AS region_rank
FROM totals t JOIN best b ON t.summonerName = b.summonerName AND t.region = b.region
"""

_METRICS = [f'"{m}"' for m in CHALLENGE_METRICS]
CHALLENGE_BENCHMARKS_SQL = with_staging(
    f""",
one AS (
  SELECT * FROM player_challenges_match QUALIFY row_number() OVER (PARTITION BY summonerName, matchId
    ORDER BY {", ".join(f"{m} NULLS FIRST" for m in _METRICS)}) = 1),
metrics AS (
  SELECT matchId, summonerName, unnest([{", ".join(f"'{m}'" for m in CHALLENGE_METRICS)}]) AS metric, unnest([{", ".join(_METRICS)}]) AS value FROM one),
placed AS (
  SELECT m.metric, coalesce(r.tier, 'UNRANKED') AS tier, m.value, p.win,
    row_number() OVER (PARTITION BY m.metric, coalesce(r.tier, 'UNRANKED') ORDER BY m.value) AS place,
    count(*) OVER (PARTITION BY m.metric, coalesce(r.tier, 'UNRANKED')) AS n
  FROM metrics m LEFT JOIN match_rank r USING (matchId)
  LEFT JOIN dedup_players p ON p.matchId = m.matchId AND p.summonerName = m.summonerName
  WHERE m.value IS NOT NULL)
SELECT metric, tier, count(*) AS participants, min(value) FILTER (WHERE place * 100 >= n * 50) AS median,
  min(value) FILTER (WHERE place * 100 >= n * 90) AS p90,
  avg(value) FILTER (WHERE win) AS won_mean, avg(value) FILTER (WHERE NOT win) AS lost_mean
FROM placed GROUP BY metric, tier
"""
)

RECOMMEND_CHAMPIONS_SQL = with_staging(
    """,
pools AS (
  SELECT DISTINCT m.summonerName, m.region, c.id FROM dedup_mastery m JOIN champions c ON c.key = m.championId),
players AS (SELECT id, count(*) AS n FROM pools GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS other, count(*) AS n FROM pools a JOIN pools b
    ON a.summonerName IS NOT DISTINCT FROM b.summonerName AND a.region IS NOT DISTINCT FROM b.region AND a.id <> b.id
  GROUP BY ALL),
alike AS (
  SELECT p.id, p.other, p.n / (a.n + b.n - p.n) AS similarity FROM pairs p JOIN players a ON a.id = p.id JOIN players b ON b.id = p.other),
scores AS (
  SELECT p.summonerName, p.region, s.other AS id, round(sum(s.similarity), 6) AS score
  FROM pools p JOIN alike s ON s.id = p.id GROUP BY ALL),
open AS (
  SELECT s.* FROM scores s WHERE s.score > 0 AND NOT EXISTS (SELECT 1 FROM pools p
    WHERE p.summonerName IS NOT DISTINCT FROM s.summonerName AND p.region IS NOT DISTINCT FROM s.region AND p.id = s.id))
SELECT summonerName, region, row_number() OVER (PARTITION BY summonerName, region ORDER BY score DESC, id) AS rank, id, score
FROM open QUALIFY rank <= 5
"""
)
