"""Jobs on arena activity over time: log arrival delays, weekly model activity, service
spans, per-category pair counts and the monthly drift of ratings.

Each job takes the session and the folder holding the arena tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelboard.operators import activity as A
from duelboard.operators import lateness
from duelboard.operators import matches as M
from duelboard.operators import netscores as N
from duelboard.operators import pairwise as P
from duelboard.operators import rejects
from duelboard.plans.basic import MATCH_TABLE_SQL, NET_WINNERS_SQL, net_score_winners
from duelboard.plans.common import match_table, tables
from duelboard.plans.leaderboards import DEFAULT_REPLICATES, monthly_leaderboard


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay bins per event day for the vote log and the reaction log."""
    t = tables(spark, data_dir)
    return A.arrival_delay(t.votes(), "vote").unionByName(A.arrival_delay(t.reactions(), "reaction"))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, wins, draws and losses per model, ISO week and feedback source."""
    return A.model_activity(match_table(tables(spark, data_dir)))


def service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week each model played, its active weeks and its matches."""
    return A.service_span(weekly_activity(spark, data_dir))


def category_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrored wins, losses and draws per ordered model pair within every category."""
    t = tables(spark, data_dir)
    return P.pair_counts(M.tag_categories(match_table(t), t.vocab()), "category")


def monthly_rating_drift(
    spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES
) -> DataFrame:
    """Per model and month, the move of its bootstrap median from its previous rated month,
    and whether the two 95% intervals overlap."""
    return A.rating_drift(monthly_leaderboard(spark, data_dir, replicates), period="month")


def lateness_bounds(spark: SparkSession, data_dir: str, kept_in_1000: int = 999) -> DataFrame:
    """Per log, the smallest lateness bound that keeps 99.9 % of its rows on time: the choice of
    watermark for the Elo stream."""
    t = tables(spark, data_dir)
    logs = {"vote": t.votes(), "reaction": t.reactions()}
    vote, reaction = (
        lateness.lateness_bound(log, kept_in_1000).select(F.lit(name).alias("source"), "*") for name, log in logs.items()
    )
    return vote.union(reaction)


def win_rate_by_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisive win rate per model and number of user turns: which models hold up in long
    conversations."""
    turns = tables(spark, data_dir).pairs().select("conversation_pair_id", "conv_turns")
    return N.decisive_win_rate(net_score_winners(spark, data_dir).join(turns, "conversation_pair_id"), "conv_turns")


def lost_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair whose votes or reactions gave no match, with the reason."""
    t = tables(spark, data_dir)
    return rejects.vote_rejects(t.votes(), t.pairs()).union(rejects.reaction_rejects(t.reactions(), t.pairs()))


# ---- reference SQL -------------------------------------------------------------------
# Views named arena_votes, arena_reactions, arena_pairs and category_vocab.

ARRIVAL_DELAYS_SQL = """
WITH ev AS (
  SELECT 'vote' AS log, timestamp, received_at FROM arena_votes
  UNION ALL
  SELECT 'reaction' AS log, timestamp, received_at FROM arena_reactions
),
d AS (
  SELECT log, CAST(timestamp AS DATE) AS day, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay_s
  FROM ev WHERE timestamp IS NOT NULL AND received_at IS NOT NULL
)
SELECT day, log, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_s <= 60) AS within_1m,
       count(*) FILTER (WHERE delay_s > 60 AND delay_s <= 3600) AS within_1h,
       count(*) FILTER (WHERE delay_s > 3600 AND delay_s <= 86400) AS within_1d,
       count(*) FILTER (WHERE delay_s > 86400) AS after_1d,
       max(delay_s) AS max_delay_s
FROM d GROUP BY day, log
"""

WEEKLY_ACTIVITY_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL}),
s AS (
  SELECT model_a AS model_name, CAST(date_trunc('week', ts) AS DATE) AS week, source,
         score = 2 AS won, score = 0 AS lost FROM m
  UNION ALL
  SELECT model_b AS model_name, CAST(date_trunc('week', ts) AS DATE) AS week, source,
         score = 0 AS won, score = 2 AS lost FROM m
)
SELECT model_name, week, source, count(*) AS n_matches,
       count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won AND NOT lost) AS draws,
       count(*) FILTER (WHERE lost) AS losses
FROM s WHERE model_name IS NOT NULL GROUP BY model_name, week, source
"""

SERVICE_SPANS_SQL = f"""
SELECT model_name, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS active_weeks, sum(n_matches) AS n_matches
FROM ({WEEKLY_ACTIVITY_SQL}) GROUP BY model_name
"""

CATEGORY_PAIR_COUNTS_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL}),
tagged AS (
  SELECT DISTINCT m.conversation_pair_id, m.source, c.category, m.model_a, m.model_b, m.score
  FROM m, unnest(m.categories) AS c(category)
  WHERE c.category IN (SELECT category FROM category_vocab) AND m.model_a <> m.model_b
),
oriented AS (
  SELECT category, model_a AS x, model_b AS y, score = 2 AS x_won, score = 0 AS y_won, score = 1 AS drew FROM tagged
  UNION ALL
  SELECT category, model_b AS x, model_a AS y, score = 0 AS x_won, score = 2 AS y_won, score = 1 AS drew FROM tagged
)
SELECT category, x AS model_a, y AS model_b,
       count(*) FILTER (WHERE x_won) AS a_wins,
       count(*) FILTER (WHERE y_won) AS b_wins,
       count(*) FILTER (WHERE drew) AS draws,
       count(*) AS n
FROM oriented GROUP BY category, x, y
"""

LOST_FEEDBACK_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY conversation_pair_id ORDER BY timestamp, id) AS k FROM arena_votes
),
r AS (
  SELECT conversation_pair_id, count(DISTINCT id) AS n_feedback,
         count(DISTINCT id) FILTER (WHERE model_pos IS NOT NULL) AS n_sided
  FROM arena_reactions GROUP BY ALL
),
n AS (SELECT conversation_pair_id, count(DISTINCT id) AS n_feedback FROM arena_votes GROUP BY ALL)
SELECT 'vote' AS source, v.conversation_pair_id,
       CASE WHEN p.conversation_pair_id IS NULL THEN 'no_pair'
            WHEN v.model_a_name IS NULL OR v.model_b_name IS NULL THEN 'no_model'
            WHEN v.chosen_model_name IS NULL THEN 'no_verdict' ELSE 'unknown_choice' END AS reason,
       n.n_feedback
FROM v JOIN n USING (conversation_pair_id)
LEFT JOIN (SELECT DISTINCT conversation_pair_id FROM arena_pairs) p ON p.conversation_pair_id = v.conversation_pair_id
WHERE v.k = 1 AND v.conversation_pair_id NOT IN (SELECT conversation_pair_id FROM m WHERE source = 'vote')
UNION ALL
SELECT 'reaction', r.conversation_pair_id,
       CASE WHEN p.conversation_pair_id IS NULL THEN 'no_pair' WHEN n_sided = 0 THEN 'no_side'
            WHEN p.model_a_name IS NULL OR p.model_b_name IS NULL THEN 'no_model' ELSE 'too_many' END,
       r.n_feedback
FROM r LEFT JOIN arena_pairs p ON p.conversation_pair_id = r.conversation_pair_id
WHERE r.conversation_pair_id NOT IN (SELECT conversation_pair_id FROM m WHERE source = 'reaction')
"""

LATENESS_BOUNDS_SQL = """
WITH d AS (
  SELECT source, greatest(epoch_us(received_at) - epoch_us(timestamp), 0) AS bound_us
  FROM (SELECT 'vote' AS source, timestamp, received_at FROM arena_votes
        UNION ALL SELECT 'reaction', timestamp, received_at FROM arena_reactions)
),
c AS (
  SELECT DISTINCT source, count(*) OVER (PARTITION BY source) AS n_rows,
         count(*) OVER (PARTITION BY source ORDER BY bound_us) AS n_on_time, bound_us
  FROM d
)
SELECT * FROM c WHERE n_on_time * 1000 >= n_rows * 999
QUALIFY row_number() OVER (PARTITION BY source ORDER BY bound_us) = 1
"""

WIN_RATE_BY_TURNS_SQL = f"""
WITH w AS (SELECT n.*, p.conv_turns FROM ({NET_WINNERS_SQL}) n JOIN arena_pairs p USING (conversation_pair_id)),
sides AS (SELECT conv_turns, model_a_name AS m FROM w UNION ALL SELECT conv_turns, model_b_name FROM w),
played AS (SELECT conv_turns, m AS model_name, count(*) AS matches FROM sides WHERE m IS NOT NULL GROUP BY ALL),
won AS (SELECT conv_turns, model_name, count(*) AS wins FROM w WHERE model_name IS NOT NULL GROUP BY ALL)
SELECT conv_turns, model_name, matches, coalesce(wins, 0) AS wins, 100.0 * coalesce(wins, 0) / matches AS winrate
FROM played LEFT JOIN won USING (conv_turns, model_name)
"""
