"""The run store takes every run whole from its first source."""

import glob
import os

import pandas as pd
import pytest

from trialflow.operators.drilling import best_cuts
from trialflow.schema import RUN


def _sizes(rows: pd.DataFrame) -> dict:
    return rows.groupby(RUN).size().to_dict()


@pytest.mark.parametrize(
    ("values", "cuts"),
    [([1.0] * 20, (5, 10)), ([1.0] * 6 + [5.0] * 7 + [2.0] * 5, (6, 13)), ([3.0] * 15, (5, 10))],
)
def test_layers_are_cut_where_the_feed_rate_changes(values, cuts):
    assert best_cuts(pd.Series(values).to_numpy(), 5) == cuts
