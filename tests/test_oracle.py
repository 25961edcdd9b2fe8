"""Every job that has reference SQL returns exactly the SQL's rows at sf0.01."""

import os

import pytest

from enrichlab.plans import batch, buyers, features, history, profile, reports, requests, star_schema, streams
from tests.oracle import assert_same, data_dir, duck


def _pairs():
    out = {}
    for mod in (features, profile, requests, reports, batch, streams, buyers, star_schema, history):
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out[fn.__name__] = (fn, getattr(mod, attr))
    out["incremental_entity_features"] = (streams.incremental_entity_features, features.ENTITY_FEATURES_SQL)
    return out


PAIRS = _pairs()


_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(data_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name):
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir("sf0.01")), _con("sf0.01"), sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    if not os.path.isdir(data_dir("odd")):
        pytest.skip("no odd-row tables next to the scale folders")
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir("odd")), _con("odd"), sql)


def test_every_job_with_sql_is_covered():
    assert len(PAIRS) >= 55
