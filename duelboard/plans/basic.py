"""Jobs over one dataset folder for the match table, pairwise, cost and feedback figures.

Every job takes the session and the folder holding the arena tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelboard.operators import cost as C
from duelboard.operators import matches as M
from duelboard.operators import netscores as N
from duelboard.operators import pairwise as P
from duelboard.operators import preferences as PR
from duelboard.plans.common import enriched_votes, known_reactions, match_table, shared_match_table, tables
from duelboard.sources.arena import load_enriched

DEFAULT_CATEGORY = "coding"


# ---- sources and matches -------------------------------------------------------------

def load_enriched_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw votes with their pair attributes; votes of unknown pairs drop out."""
    return enriched_votes(tables(spark, data_dir))


def load_enriched_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return load_enriched(t.reactions(), t.pairs())


def first_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First vote per known pair, before any validity check."""
    t = tables(spark, data_dir)
    votes = t.votes().join(t.pairs().select("conversation_pair_id"), "conversation_pair_id", "left_semi")
    return M.vote_dedup(votes)


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, disagreeing and lost votes per day of the pair's first vote."""
    t = tables(spark, data_dir)
    return M.vote_agreement(t.votes(), t.pairs())


def scored_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.vote_matches(M.vote_dedup(t.votes()), t.pairs())


def reaction_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.reaction_sessions(t.reactions(), t.pairs())


def scored_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.reaction_matches(t.reactions(), t.pairs())


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_table(tables(spark, data_dir))


def coding_matches(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    t = tables(spark, data_dir)
    return M.category_matches(match_table(t), t.vocab(), category)


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.match_funnel(t.votes(), t.reactions(), t.pairs(), match_table(t))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_roster(matches(spark, data_dir))


def catalogued_models(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.catalog_enrich(M.model_roster(match_table(t)), t.catalog())


# ---- net reaction scores -----------------------------------------------------------------

def net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.net_reaction_scores(known_reactions(tables(spark, data_dir)))


def net_score_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.net_winners(net_scores(spark, data_dir))


def net_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.net_matches(N.net_reaction_scores(known_reactions(tables(spark, data_dir)), with_ts=True))


def net_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.decisive_win_rate(net_score_winners(spark, data_dir))


# ---- pairwise ----------------------------------------------------------------------------

def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_counts(matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.head_to_head(matches(spark, data_dir))


def weighted_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weighted_win_rate(P.head_to_head(matches(spark, data_dir)))


def closed_form_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.closed_form_ratings(matches(spark, data_dir))


def pair_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_win_probability(closed_form_ratings(spark, data_dir))


def mean_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mean_win_probability(closed_form_ratings(spark, data_dir))


# ---- cost --------------------------------------------------------------------------------

def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.model_match_counts(matches(spark, data_dir))


def active_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.model_params(matches(spark, data_dir))


def output_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.model_tokens(matches(spark, data_dir))


def energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.model_energy(matches(spark, data_dir))


def wasted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy that models spent beyond their opponent's without being preferred."""
    return C.needless_energy(matches(spark, data_dir))


def log_cost(spark: SparkSession, data_dir: str, mean_how: str = "token") -> DataFrame:
    return C.normalized_log_cost(energy(spark, data_dir), mean_how)


def cost_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    m = shared_match_table(t)
    ratings = P.closed_form_ratings(m).withColumnRenamed("rating", "median")
    cost = C.normalized_log_cost(C.model_energy(m), "token")
    return C.cost_adjusted_rating(ratings, cost, t.catalog())


def rating_and_cost(
    spark: SparkSession, data_dir: str, license: str | None = None, organization: str | None = None
) -> DataFrame:
    t = tables(spark, data_dir)
    m = shared_match_table(t)
    ratings = P.closed_form_ratings(m).withColumnRenamed("rating", "median")
    return C.rating_vs_cost(ratings, C.model_energy(m), t.catalog(), license, organization)


# ---- feedback flags ----------------------------------------------------------------------

def vote_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.vote_preferences(enriched_votes(tables(spark, data_dir)))


def reaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.reaction_preferences(known_reactions(tables(spark, data_dir)))


def flag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.preference_ratio(vote_flags(spark, data_dir), reaction_flags(spark, data_dir))


def combined_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.combined_preferences(vote_flags(spark, data_dir), reaction_flags(spark, data_dir))


def category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote and reaction flags added per category label and model, with total and ratio.

    Each vote or reaction id counts once per distinct vocabulary label of its pair, so a
    model's strengths can be compared across tasks.
    """
    t = tables(spark, data_dir)
    # copies of a vote are equal rows, so they are removed after tagging, by (id, category)
    votes = M.tag_categories(enriched_votes(t), t.vocab())
    reactions = M.tag_categories(load_enriched(t.reactions().dropDuplicates(["id"]), t.pairs()), t.vocab())
    return PR.combined_preferences(
        PR.vote_preferences(votes, "category"), PR.reaction_preferences(reactions, "category"), "category"
    )



# ---- reference SQL -------------------------------------------------------------------
# The same results stated in plain SQL over the raw tables (views named arena_votes,
# arena_reactions, arena_pairs, ...); tests run these in DuckDB and compare.

PAIR_ATTRIBUTES_SQL = """
SELECT conversation_pair_id, model_a_name AS pair_model_a, model_b_name AS pair_model_b, categories,
       model_a_active_params, model_b_active_params,
       CASE WHEN isnan(total_conv_a_output_tokens) THEN NULL ELSE total_conv_a_output_tokens END AS total_conv_a_output_tokens,
       CASE WHEN isnan(total_conv_a_kwh) THEN NULL ELSE total_conv_a_kwh END AS total_conv_a_kwh,
       CASE WHEN isnan(total_conv_b_output_tokens) THEN NULL ELSE total_conv_b_output_tokens END AS total_conv_b_output_tokens,
       CASE WHEN isnan(total_conv_b_kwh) THEN NULL ELSE total_conv_b_kwh END AS total_conv_b_kwh
FROM arena_pairs
"""

_ATTRIBUTE_COLUMNS_SQL = """pa.categories, pa.model_a_active_params, pa.model_b_active_params,
       pa.total_conv_a_output_tokens, pa.total_conv_a_kwh, pa.total_conv_b_output_tokens, pa.total_conv_b_kwh"""

ENRICHED_VOTES_SQL = f"""
SELECT v.*, {_ATTRIBUTE_COLUMNS_SQL}
FROM arena_votes v JOIN ({PAIR_ATTRIBUTES_SQL}) pa USING (conversation_pair_id)
"""

FIRST_VOTES_SQL = """
SELECT conversation_pair_id, id, timestamp, model_a_name, model_b_name, chosen_model_name, both_equal
FROM (
  SELECT v.*, row_number() OVER (PARTITION BY conversation_pair_id ORDER BY timestamp, id) AS rn
  FROM arena_votes v
  WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)
)
WHERE rn = 1
"""

VOTE_AGREEMENT_SQL = """
WITH v AS (
  SELECT DISTINCT ON (id) id, conversation_pair_id, timestamp,
         CAST(CASE WHEN model_a_name IS NOT NULL AND model_b_name IS NOT NULL THEN
           CASE WHEN both_equal THEN 1
                WHEN chosen_model_name = model_a_name THEN 2
                WHEN chosen_model_name = model_b_name THEN 0 END
         END AS INTEGER) AS score
  FROM arena_votes
  WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conversation_pair_id ORDER BY timestamp, id) AS rn FROM v
),
p AS (
  SELECT conversation_pair_id, min(timestamp) AS first_ts, count(*) AS n_votes, count(score) AS n_usable,
         min(score) AS lo, max(score) AS hi, max(CASE WHEN rn = 1 THEN score END) AS first_score
  FROM ranked GROUP BY conversation_pair_id
)
SELECT CAST(first_ts AS DATE) AS day, count(*) AS n_pairs,
       count(*) FILTER (WHERE n_votes >= 2) AS n_repeated,
       count(*) FILTER (WHERE n_usable >= 2 AND lo <> hi) AS n_disagree,
       count(*) FILTER (WHERE first_score IS NULL AND n_usable >= 1) AS n_first_unusable
FROM p GROUP BY CAST(first_ts AS DATE)
"""

SCORED_VOTES_SQL = f"""
SELECT * FROM (
  SELECT fv.conversation_pair_id, 'vote' AS source, fv.timestamp AS ts,
         fv.model_a_name AS model_a, fv.model_b_name AS model_b,
         CAST(CASE WHEN fv.both_equal THEN 1
                   WHEN fv.chosen_model_name = fv.model_a_name THEN 2
                   WHEN fv.chosen_model_name = fv.model_b_name THEN 0 END AS INTEGER) AS score,
         {_ATTRIBUTE_COLUMNS_SQL}
  FROM ({FIRST_VOTES_SQL}) fv JOIN ({PAIR_ATTRIBUTES_SQL}) pa USING (conversation_pair_id)
  WHERE fv.model_a_name IS NOT NULL AND fv.model_b_name IS NOT NULL
)
WHERE score IS NOT NULL
"""

# one reaction decides by its side and like; two decide by sides, likes and message ranks
SCORED_REACTIONS_SQL = f"""
WITH known AS (
  SELECT DISTINCT ON (id) *
  FROM arena_reactions
  WHERE model_pos IS NOT NULL
    AND conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)
),
ordered AS (
  SELECT conversation_pair_id, msg_rank, model_pos, coalesce(liked, false) AS liked,
         row_number() OVER (PARTITION BY conversation_pair_id ORDER BY msg_rank, id) AS rn,
         count(*) OVER (PARTITION BY conversation_pair_id) AS n,
         min(timestamp) OVER (PARTITION BY conversation_pair_id) AS first_ts
  FROM known
),
firsts AS (
  SELECT r1.conversation_pair_id, r1.n, r1.first_ts,
         r1.model_pos AS s1, r1.liked AS l1, r1.msg_rank AS k1,
         r2.model_pos AS s2, r2.liked AS l2, r2.msg_rank AS k2
  FROM ordered r1
  LEFT JOIN ordered r2 ON r2.conversation_pair_id = r1.conversation_pair_id AND r2.rn = 2
  WHERE r1.rn = 1 AND r1.n <= 2
),
scored AS (
  SELECT conversation_pair_id, first_ts,
    CAST(CASE
      WHEN n = 1 THEN (CASE WHEN (s1 = 'a') = l1 THEN (CASE WHEN s1 IN ('a', 'b') THEN 2 END)
                            ELSE (CASE WHEN s1 IN ('a', 'b') THEN 0 END) END)
      WHEN l1 AND l2 AND s1 = s2 THEN (CASE s1 WHEN 'a' THEN 2 WHEN 'b' THEN 0 END)
      WHEN l1 AND l2 AND k1 = k2 THEN 1
      WHEN l1 AND l2 THEN (CASE s1 WHEN 'a' THEN 2 WHEN 'b' THEN 0 END)
      WHEN NOT l1 AND NOT l2 AND s1 = s2 THEN (CASE s1 WHEN 'a' THEN 0 WHEN 'b' THEN 2 END)
      WHEN NOT l1 AND NOT l2 AND k1 = k2 THEN 1
      WHEN NOT l1 AND NOT l2 THEN (CASE s1 WHEN 'a' THEN 0 WHEN 'b' THEN 2 END)
      WHEN s1 <> s2 AND l1 THEN (CASE s1 WHEN 'a' THEN 2 WHEN 'b' THEN 0 END)
      WHEN s1 <> s2 THEN (CASE s2 WHEN 'a' THEN 2 WHEN 'b' THEN 0 END)
      WHEN l1 AND k1 < k2 THEN (CASE s1 WHEN 'a' THEN 2 WHEN 'b' THEN 0 END)
      ELSE (CASE s1 WHEN 'a' THEN 0 WHEN 'b' THEN 2 END)
    END AS INTEGER) AS score
  FROM firsts
)
SELECT s.conversation_pair_id, 'reaction' AS source, s.first_ts AS ts,
       pa.pair_model_a AS model_a, pa.pair_model_b AS model_b, s.score, {_ATTRIBUTE_COLUMNS_SQL}
FROM scored s JOIN ({PAIR_ATTRIBUTES_SQL}) pa USING (conversation_pair_id)
WHERE s.score IS NOT NULL AND pa.pair_model_a IS NOT NULL AND pa.pair_model_b IS NOT NULL
"""

MATCH_TABLE_SQL = f"""
SELECT * FROM ({SCORED_VOTES_SQL})
UNION ALL
SELECT * FROM ({SCORED_REACTIONS_SQL})
"""

_SIDES_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL})
SELECT model_a AS model_name, total_conv_a_output_tokens AS output_tokens FROM m
UNION ALL
SELECT model_b AS model_name, total_conv_b_output_tokens AS output_tokens FROM m
"""

ROSTER_SQL = f"""
SELECT model_name, count(*) AS n_matches FROM ({_SIDES_SQL}) WHERE model_name IS NOT NULL GROUP BY model_name
"""

MATCH_COUNTS_SQL = f"""
SELECT model_name, count(*) AS n_match FROM ({_SIDES_SQL}) GROUP BY model_name
"""

OUTPUT_TOKENS_SQL = f"""
SELECT model_name, CAST(coalesce(sum(output_tokens), 0) AS DOUBLE) AS total_output_tokens
FROM ({_SIDES_SQL}) GROUP BY model_name
"""

PAIR_COUNTS_SQL = f"""
WITH m AS (SELECT * FROM ({MATCH_TABLE_SQL}) WHERE model_a <> model_b),
oriented AS (
  SELECT model_a AS x, model_b AS y, score = 2 AS x_won, score = 0 AS y_won, score = 1 AS drew FROM m
  UNION ALL
  SELECT model_b AS x, model_a AS y, score = 0 AS x_won, score = 2 AS y_won, score = 1 AS drew FROM m
)
SELECT x AS model_a, y AS model_b,
       count(*) FILTER (WHERE x_won) AS a_wins,
       count(*) FILTER (WHERE y_won) AS b_wins,
       count(*) FILTER (WHERE drew) AS draws,
       count(*) AS n
FROM oriented GROUP BY x, y
"""

_FLAG_NAMES = ("useful", "creative", "complete", "clear_formatting", "incorrect", "superficial",
               "instructions_not_followed")


def _side_flags_sql(side: str) -> str:
    flags = ", ".join(f"coalesce(conv_{f}_{side}, false) AS {f}" for f in _FLAG_NAMES)
    return f"SELECT model_{side}_name AS model_name, {flags} FROM votes"


VOTE_FLAGS_SQL = f"""
WITH votes AS (
  SELECT DISTINCT ON (id) *
  FROM arena_votes
  WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)
),
sides AS ({_side_flags_sql("a")} UNION ALL {_side_flags_sql("b")}),
counts AS (
  SELECT model_name, {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in _FLAG_NAMES)}
  FROM sides WHERE model_name IS NOT NULL GROUP BY model_name
)
SELECT *, {" + ".join(_FLAG_NAMES)} AS total_prefs,
       CAST(useful + creative + complete + clear_formatting AS DOUBLE)
         / nullif({" + ".join(_FLAG_NAMES)}, 0) AS positive_prefs_ratio
FROM counts
"""

# both orientations of every match: (x, y) with x's outcome, self-matches on the diagonal
_HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL})
SELECT model_a AS x, model_b AS y, score = 2 AS won, score = 0 AS lost, score = 1 AS drew FROM m
UNION ALL
SELECT model_b AS x, model_a AS y, score = 0 AS won, score = 2 AS lost, score = 1 AS drew FROM m
"""

# win ratio to 2 places, half up, in integer arithmetic: (200 w + d) div (2 d) / 100
HEAD_TO_HEAD_SQL = f"""
WITH counts AS (
  SELECT x AS model_a, y AS model_b,
         count(*) FILTER (WHERE won) AS a_wins,
         count(*) FILTER (WHERE lost) AS b_wins,
         count(*) FILTER (WHERE drew) AS draws
  FROM ({_HEAD_TO_HEAD_RECORDS_SQL}) GROUP BY x, y
)
SELECT model_a, model_b, a_wins, b_wins, draws, a_wins + b_wins + draws AS count,
       CASE WHEN a_wins + b_wins > 0
            THEN ((200 * a_wins + a_wins + b_wins) // (2 * (a_wins + b_wins))) / 100.0 END AS a_win_ratio
FROM counts
"""

WEIGHTED_WIN_RATE_SQL = f"""
WITH h AS (SELECT * FROM ({HEAD_TO_HEAD_SQL}) WHERE a_win_ratio IS NOT NULL),
roles AS (
  SELECT model_a AS model_name, a_win_ratio * count AS weighted, count FROM h
  UNION ALL
  SELECT model_b AS model_name, (1 - a_win_ratio) * count AS weighted, count FROM h
)
SELECT model_name, sum(weighted) AS final_weighted_sum, sum(count) AS final_total_count,
       sum(weighted) / sum(count) AS win_rate
FROM roles GROUP BY model_name
"""

ENERGY_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL}),
sides AS (
  SELECT model_a AS model_name, total_conv_a_output_tokens AS tokens, total_conv_a_kwh AS kwh FROM m
  UNION ALL
  SELECT model_b AS model_name, total_conv_b_output_tokens AS tokens, total_conv_b_kwh AS kwh FROM m
),
totals AS (
  SELECT model_name, CAST(coalesce(sum(tokens), 0) AS DOUBLE) AS total_output_tokens,
         CAST(coalesce(sum(kwh), 0) AS DOUBLE) AS conso_all_conv, count(*) AS n_match
  FROM sides WHERE model_name IS NOT NULL GROUP BY model_name
)
SELECT model_name, total_output_tokens, conso_all_conv, n_match,
       conso_all_conv / n_match AS mean_conso_per_match,
       CASE WHEN total_output_tokens <> 0 THEN conso_all_conv / total_output_tokens END AS mean_conso_per_token
FROM totals
WHERE NOT (total_output_tokens = 0 AND conso_all_conv = 0)
"""

ACTIVE_PARAMS_SQL = f"""
WITH m AS ({MATCH_TABLE_SQL}),
records AS (
  SELECT model_a AS model_name, model_a_active_params AS active_params, ts, conversation_pair_id, source, 0 AS side FROM m
  UNION ALL
  SELECT model_b AS model_name, model_b_active_params AS active_params, ts, conversation_pair_id, source, 1 AS side FROM m
)
SELECT model_name, active_params FROM (
  SELECT model_name, active_params,
         row_number() OVER (PARTITION BY model_name ORDER BY ts, conversation_pair_id, source, side) AS rn
  FROM records WHERE active_params IS NOT NULL AND model_name IS NOT NULL
)
WHERE rn = 1
"""

_KNOWN_REACTIONS_SQL = """
SELECT DISTINCT ON (id) *
FROM arena_reactions
WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)
"""

_REACTION_FLAG_COUNTS = ", ".join(
    [f"count(*) FILTER (WHERE liked AND {f}) AS {f}" for f in _FLAG_NAMES[:4]]
    + [f"count(*) FILTER (WHERE disliked AND {f}) AS {f}" for f in _FLAG_NAMES[4:]]
)

REACTION_FLAGS_SQL = f"""
WITH counts AS (
  SELECT refers_to_model AS model_name, {_REACTION_FLAG_COUNTS}
  FROM ({_KNOWN_REACTIONS_SQL}) WHERE refers_to_model IS NOT NULL GROUP BY refers_to_model
)
SELECT *, {" + ".join(_FLAG_NAMES)} AS total_prefs,
       CAST(useful + creative + complete + clear_formatting AS DOUBLE)
         / nullif({" + ".join(_FLAG_NAMES)}, 0) AS positive_prefs_ratio
FROM counts
"""

_NET_SIGNAL_SQL = " + ".join(
    f"CAST(coalesce({f}, false) AS INTEGER)" for f in ("liked", "useful", "creative", "clear_formatting")
) + " - " + " - ".join(
    f"CAST(coalesce({f}, false) AS INTEGER)" for f in ("disliked", "incorrect", "superficial", "instructions_not_followed")
)

NET_SCORES_SQL = f"""
WITH signals AS (
  SELECT conversation_pair_id, model_a_name, model_b_name, model_pos, {_NET_SIGNAL_SQL} AS s
  FROM ({_KNOWN_REACTIONS_SQL})
)
SELECT conversation_pair_id, model_a_name, model_b_name,
       CAST(coalesce(sum(s) FILTER (WHERE model_pos = 'a'), 0) AS BIGINT) AS score_a,
       CAST(coalesce(sum(s) FILTER (WHERE model_pos = 'b'), 0) AS BIGINT) AS score_b
FROM signals GROUP BY conversation_pair_id, model_a_name, model_b_name
"""

NET_WINNERS_SQL = f"""
SELECT *, CASE WHEN score_a > score_b THEN model_a_name ELSE model_b_name END AS model_name
FROM ({NET_SCORES_SQL}) WHERE score_a <> score_b
"""

NET_MATCHES_SQL = f"""
WITH scores AS ({NET_SCORES_SQL}),
first_ts AS (
  SELECT conversation_pair_id, model_a_name, model_b_name, min(timestamp) AS ts
  FROM ({_KNOWN_REACTIONS_SQL}) GROUP BY conversation_pair_id, model_a_name, model_b_name
)
SELECT s.conversation_pair_id, f.ts, s.model_a_name AS model_a, s.model_b_name AS model_b,
       CAST(CASE WHEN s.score_a > s.score_b THEN 2 WHEN s.score_a = s.score_b THEN 1 ELSE 0 END AS INTEGER) AS score
FROM scores s JOIN first_ts f
  ON f.conversation_pair_id = s.conversation_pair_id
 AND f.model_a_name = s.model_a_name AND f.model_b_name = s.model_b_name
WHERE s.model_a_name IS NOT NULL AND s.model_b_name IS NOT NULL
"""

DECISIVE_WIN_RATE_SQL = f"""
WITH w AS ({NET_WINNERS_SQL}),
sides AS (SELECT model_a_name AS m FROM w UNION ALL SELECT model_b_name AS m FROM w),
played AS (SELECT m AS model_name, count(*) AS matches FROM sides WHERE m IS NOT NULL GROUP BY m),
won AS (SELECT model_name, count(*) AS wins FROM w WHERE model_name IS NOT NULL GROUP BY model_name)
SELECT p.model_name, p.matches, coalesce(won.wins, 0) AS wins,
       100.0 * coalesce(won.wins, 0) / p.matches AS winrate
FROM played p LEFT JOIN won USING (model_name)
"""

FLAG_RATIOS_SQL = f"""
SELECT model_name, 'vote' AS source, total_prefs, positive_prefs_ratio FROM ({VOTE_FLAGS_SQL})
UNION ALL
SELECT model_name, 'reaction' AS source, total_prefs, positive_prefs_ratio FROM ({REACTION_FLAGS_SQL})
"""

COMBINED_FLAGS_SQL = f"""
WITH both_sources AS (
  SELECT model_name, {", ".join(_FLAG_NAMES)} FROM ({VOTE_FLAGS_SQL})
  UNION ALL
  SELECT model_name, {", ".join(_FLAG_NAMES)} FROM ({REACTION_FLAGS_SQL})
),
summed AS (
  SELECT model_name, {", ".join(f"CAST(sum({f}) AS BIGINT) AS {f}" for f in _FLAG_NAMES)}
  FROM both_sources GROUP BY model_name
)
SELECT *, {" + ".join(_FLAG_NAMES)} AS total_prefs,
       CAST(useful + creative + complete + clear_formatting AS DOUBLE)
         / nullif({" + ".join(_FLAG_NAMES)}, 0) AS positive_prefs_ratio
FROM summed
"""

_CATEGORY_FLAG_SIDES_SQL = " UNION ALL ".join(
    "SELECT category, model_{s}_name AS model_name, ".format(s=side)
    + ", ".join(f"coalesce(conv_{f}_{side}, false) AS {f}" for f in _FLAG_NAMES)
    + " FROM vtag"
    for side in ("a", "b")
)

CATEGORY_FLAGS_SQL = f"""
WITH votes AS (
  SELECT DISTINCT ON (v.id) v.*, p.categories
  FROM arena_votes v JOIN arena_pairs p USING (conversation_pair_id)
),
vtag AS (
  SELECT DISTINCT ON (votes.id, c.category) votes.*, c.category
  FROM votes, unnest(votes.categories) AS c(category)
  WHERE c.category IN (SELECT category FROM category_vocab)
),
vsides AS ({_CATEGORY_FLAG_SIDES_SQL}),
vcounts AS (
  SELECT category, model_name, {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in _FLAG_NAMES)}
  FROM vsides WHERE model_name IS NOT NULL GROUP BY category, model_name
),
reactions AS (
  SELECT DISTINCT ON (r.id) r.*, p.categories
  FROM arena_reactions r JOIN arena_pairs p USING (conversation_pair_id)
),
rtag AS (
  SELECT DISTINCT ON (reactions.id, c.category) reactions.*, c.category
  FROM reactions, unnest(reactions.categories) AS c(category)
  WHERE c.category IN (SELECT category FROM category_vocab)
),
rcounts AS (
  SELECT category, refers_to_model AS model_name, {_REACTION_FLAG_COUNTS}
  FROM rtag WHERE refers_to_model IS NOT NULL GROUP BY category, refers_to_model
),
summed AS (
  SELECT category, model_name, {", ".join(f"CAST(sum({f}) AS BIGINT) AS {f}" for f in _FLAG_NAMES)}
  FROM (SELECT * FROM vcounts UNION ALL BY NAME SELECT * FROM rcounts) GROUP BY category, model_name
)
SELECT *, {" + ".join(_FLAG_NAMES)} AS total_prefs,
       CAST(useful + creative + complete + clear_formatting AS DOUBLE)
         / nullif({" + ".join(_FLAG_NAMES)}, 0) AS positive_prefs_ratio
FROM summed
"""

CATALOGUED_MODELS_SQL = f"""
SELECT r.model_name, c.name, c.organization, c.license
FROM ({ROSTER_SQL}) r JOIN model_catalog c ON c.model_name = r.model_name
"""

CODING_MATCHES_SQL = f"""
SELECT * FROM ({MATCH_TABLE_SQL}) WHERE list_contains(categories, 'coding')
"""

FUNNEL_SQL = f"""
SELECT 'vote' AS source, rows_read, pairs_seen, matches_kept, pairs_seen - matches_kept AS pairs_dropped FROM (
  SELECT (SELECT count(*) FROM arena_votes) AS rows_read,
         (SELECT count(DISTINCT conversation_pair_id) FROM arena_votes
           WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)) AS pairs_seen,
         (SELECT count(*) FROM ({SCORED_VOTES_SQL})) AS matches_kept
)
UNION ALL
SELECT 'reaction' AS source, rows_read, pairs_seen, matches_kept, pairs_seen - matches_kept AS pairs_dropped FROM (
  SELECT (SELECT count(*) FROM arena_reactions) AS rows_read,
         (SELECT count(DISTINCT conversation_pair_id) FROM arena_reactions
           WHERE conversation_pair_id IN (SELECT conversation_pair_id FROM arena_pairs)) AS pairs_seen,
         (SELECT count(*) FROM ({SCORED_REACTIONS_SQL})) AS matches_kept
)
"""

LOG_COST_SQL = f"""
WITH x AS (SELECT model_name, log10(mean_conso_per_token) AS x FROM ({ENERGY_SQL}) WHERE mean_conso_per_token > 0)
SELECT model_name, x - (SELECT median(x) FROM x) AS cost FROM x
"""

# stand-in ratings: 1000 + 400 log10((wins + draws / 2 + 1) / (losses + draws / 2 + 1)), self-matches left out
CLOSED_FORM_RATINGS_SQL = f"""
WITH m AS (SELECT * FROM ({MATCH_TABLE_SQL}) WHERE model_a <> model_b),
records AS (
  SELECT model_a AS model_name, score = 2 AS won, score = 0 AS lost, score = 1 AS drew FROM m
  UNION ALL
  SELECT model_b AS model_name, score = 0 AS won, score = 2 AS lost, score = 1 AS drew FROM m
)
SELECT model_name,
       1000 + 400 * log10((count_if(won) + count_if(drew) / 2.0 + 1) / (count_if(lost) + count_if(drew) / 2.0 + 1)) AS rating
FROM records GROUP BY model_name
"""

PAIR_WIN_PROBABILITY_SQL = f"""
WITH r AS ({CLOSED_FORM_RATINGS_SQL})
SELECT a.model_name AS model_a, b.model_name AS model_b, a.rating AS rating_a, b.rating AS rating_b,
       1 / (1 + power(10, (b.rating - a.rating) / 400)) AS win_probability
FROM r a JOIN r b ON a.model_name <> b.model_name
"""

MEAN_WIN_PROBABILITY_SQL = f"""
SELECT model_a AS model_name, any_value(rating_a) AS median, avg(win_probability) AS mean_win_prob
FROM ({PAIR_WIN_PROBABILITY_SQL}) GROUP BY model_a
"""

COST_ADJUSTED_SQL = f"""
SELECT r.model_name, w.weight, r.rating AS median, c.cost, r.rating - w.weight * 366 * c.cost AS adjusted_rating,
       cat.name, cat.organization, cat.license
FROM ({CLOSED_FORM_RATINGS_SQL}) r
JOIN ({LOG_COST_SQL}) c USING (model_name)
JOIN model_catalog cat USING (model_name)
CROSS JOIN (SELECT CAST(unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS DOUBLE) AS weight) w
"""

REACTION_SESSIONS_SQL = f"""
SELECT k.conversation_pair_id, p.model_a_name AS model_a, p.model_b_name AS model_b,
       min(k.timestamp) AS first_ts, count(*) AS n_reactions,
       list({{'id': k.id, 'msg_rank': k.msg_rank, 'model_pos': k.model_pos, 'liked': k.liked}}
            ORDER BY k.msg_rank, k.id) AS reactions
FROM ({_KNOWN_REACTIONS_SQL}) k JOIN arena_pairs p USING (conversation_pair_id)
WHERE k.model_pos IS NOT NULL
GROUP BY k.conversation_pair_id, p.model_a_name, p.model_b_name
"""

RATING_AND_COST_SQL = f"""
SELECT r.model_name, r.rating AS median, e.conso_all_conv, e.mean_conso_per_match, e.mean_conso_per_token,
       c.organization, c.license
FROM ({CLOSED_FORM_RATINGS_SQL}) r
JOIN ({ENERGY_SQL}) e USING (model_name)
JOIN model_catalog c USING (model_name)
"""

WASTED_ENERGY_SQL = f"""
WITH m AS (
  SELECT *, total_conv_a_kwh AS a, total_conv_b_kwh AS b FROM ({MATCH_TABLE_SQL})
  WHERE model_a <> model_b AND isfinite(total_conv_a_kwh) AND isfinite(total_conv_b_kwh)
    AND total_conv_a_kwh >= 0 AND total_conv_b_kwh >= 0
),
s AS (
  SELECT model_a AS model_name, a AS kwh, CASE WHEN score < 2 THEN greatest(a - b, 0) ELSE 0 END AS needless FROM m
  UNION ALL
  SELECT model_b, b, CASE WHEN score > 0 THEN greatest(b - a, 0) ELSE 0 END FROM m
)
SELECT model_name, count(*) AS n_matches, sum(kwh) AS total_kwh, sum(needless) AS needless_kwh,
       CASE WHEN sum(kwh) > 0 THEN sum(needless) / sum(kwh) END AS needless_share
FROM s GROUP BY model_name
"""
