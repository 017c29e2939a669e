"""The leaderboards resample outcome cells; their summaries must stay within the stated
error of the same summaries over exact seeded row draws."""

from __future__ import annotations

from conftest import data_dir
from duelboard.operators import bootstrap as BS
from duelboard.plans import leaderboards
from duelboard.plans.common import match_table, tables


def exact_draw_summary(spark, folder, replicates, rate):
    draws = BS.bootstrap_resample(match_table(tables(spark, folder)), replicates, 0)
    ratings = rate(draws).select("replicate", "model_name", "rating")
    return {r.model_name: r for r in BS.rank_intervals(BS.bootstrap_fill(ratings, replicates)).collect()}


def assert_within_allowed_error(board, ref):
    """Medians within 0.1 w + 0.05 and rating quantiles within 0.25 w + 0.05 of the exact-draw
    summary (w its interval width); the rank equal unless another median lies within 0.2 w.

    Rank quantiles of closely matched models are noisier: two exact resamplings with
    different seeds already move a 2.5% or 97.5% rank by 2 for about one model in forty.
    So rank bounds must agree within 1 for at least 90% of the models and within 2 for all.
    """
    assert set(board) <= set(ref)
    off_by_more_than_one = 0
    for name, row in board.items():
        r = ref[name]
        w = r.p97_5 - r.p2_5
        assert abs(row.median - r.median) <= 0.1 * w + 0.05, name
        assert abs(row.p2_5 - r.p2_5) <= 0.25 * w + 0.05, name
        assert abs(row.p97_5 - r.p97_5) <= 0.25 * w + 0.05, name
        gap = max(abs(row.rank_p2_5 - r.rank_p2_5), abs(row.rank_p97_5 - r.rank_p97_5))
        assert gap <= 2, name
        off_by_more_than_one += gap > 1
        close = any(abs(o.median - r.median) <= 0.2 * w for n, o in ref.items() if n != name)
        if not close:
            assert row.rank == r.rank, name
    assert off_by_more_than_one <= 0.1 * len(board)


def test_flagship_leaderboard_agrees_with_exact_draws(spark):
    # at the smallest scale a model has a couple of dozen matches and its rank quantiles are
    # mostly noise; the next scale up is the smallest where the bounds are informative
    folder = data_dir("sf0.01")
    board = {r.model_name: r for r in leaderboards.leaderboard(spark, folder).collect()}
    ref = exact_draw_summary(spark, folder, 1000, BS.bootstrap_bt)
    assert_within_allowed_error(board, ref)


def test_elo_leaderboard_equals_exact_draws(spark):
    folder = data_dir("sf0.001")
    board = {r.model_name: r for r in leaderboards.elo_leaderboard(spark, folder).collect()}
    ref = exact_draw_summary(spark, folder, 100, BS.bootstrap_elo)
    assert_within_allowed_error(board, ref)
    for name, row in board.items():
        assert row.median == ref[name].median and row.rank == ref[name].rank
