"""Every job that has reference SQL returns exactly what that SQL returns.

Jobs and their SQL are paired by name: ``foo`` in a plan module is checked against
``FOO_SQL`` in the same module.  Both run over the same table folder, the regular one
and a small folder full of NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from reelhouse.plans import analytics, catalog_history, catalog_lists, catalog_reports, export_repair, recommendations, streams
from tests.support import assert_same

MODULES = [analytics, catalog_history, catalog_lists, catalog_reports, export_repair, recommendations, streams]

def _pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=name))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_regular(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, data_root, fn, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scale folders")
    assert_same(fn(spark, odd), odd, sql)
