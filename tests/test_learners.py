"""The registered model jobs on a small log: complete rows, repeatable results, saved models, and scoring of streams."""

import json

import numpy as np
import pytest

from clicklens.models import trees
from clicklens.models.trees import BoostSettings, fit_boosted
from clicklens.streaming import scoring

SHORT = BoostSettings(rounds=4, depth=3, row_share=0.9, column_share=0.7, l1=0.04, seed=11)


def test_small_trees_are_scored_by_tables_as_by_walking():
    draw = np.random.default_rng(0)
    x = draw.integers(0, [400, 30, 3, 1], (9000, 4)).astype(float)
    y = (draw.random(9000) < 0.1 + 0.3 * (x[:, 0] % 50 < 9)).astype(int)
    for settings in (BoostSettings(rounds=6, depth=4), BoostSettings(rounds=6, depth=6, max_leaves=15), BoostSettings(rounds=3, depth=0)):
        fitted = fit_boosted(x, y, settings)
        walked = np.full(len(x), fitted.base)
        for tree in range(fitted.n_trees):
            walked += fitted.leaf_values(x, tree)
        assert fitted.masks is not None and (fitted.score(x) == walked).all()
    assert fit_boosted(x, y, BoostSettings(rounds=1, depth=6)).masks is None


def test_bins_take_a_byte_and_trees_score_the_rows_they_were_not_grown_on():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 4))
    y = (x[:, 0] + 0.2 * rng.random(3000) > 0.6).astype(int)
    edges = trees.cut_points(x, 250)
    assert trees.to_bins(x, edges).dtype == np.uint8
    some = fit_boosted(x, y, BoostSettings(rounds=20, row_share=0.3, seed=1))
    assert ((some.score(x) > 0) == (y > 0)).mean() > 0.9
