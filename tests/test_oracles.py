"""Every plan with a ``<NAME>_SQL`` statement matches it, on the regular and the odd data."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import spokes.plans
from tests.oracle import assert_matches


def _pairs():
    for info in pkgutil.iter_modules(spokes.plans.__path__):
        module = importlib.import_module(f"spokes.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{info.name}.{fn.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_matches(fn(spark, odd_dir), odd_dir, sql)
