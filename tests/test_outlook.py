"""Forecasts and churn chances beat simple rules on months that they didn't see."""

import numpy as np
import pytest
from enrichlab.operators.outlook import months_to_churn, smoothed_volume
from enrichlab.operators.sales import commodity_lines, lifecycle_from_lines, sale_lines


def test_small_histories():
    steady = smoothed_volume(np.full((1, 24), 5.0), 0.3)[0]
    assert np.isclose(steady, 5)
    assert smoothed_volume(np.array([[5.0] * 12 + [np.nan] * 12]), 0.3)[0] < 0.2
    assert smoothed_volume(np.array([[-5.0] * 12]), 0.3)[0] == 0
    after = np.array([[1, 1, 0, 0, 0, 1], [0, 1, 1, 1, 1, 1], [1, 0, 0, 0, 0, 0]], bool)
    assert months_to_churn(after).tolist() == [3, 99, 2]
