"""Every query that has reference SQL must return exactly the rows the SQL
states, on the regular extracts and on the extracts full of odd rows."""

import importlib
import pkgutil

import pytest

import mosaico.plans as plans
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _reference_sql():
    out = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if mod.name.endswith("_sql"):
            m = importlib.import_module(f"mosaico.plans.{mod.name}")
            for name, value in vars(m).items():
                if name.isupper() and not name.startswith("_") and isinstance(value, str) \
                        and value.lstrip().upper().startswith(("SELECT", "WITH")):
                    out[name.lower()] = value
    return out


def _query(name):
    modules = [f"mosaico.plans.{m.name}" for m in pkgutil.iter_modules(plans.__path__)
               if not m.name.endswith("_sql")] + ["mosaico.streaming.refresh"]
    for module in modules:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn):
            return fn
    return None


REFERENCE = {k: v for k, v in _reference_sql().items() if _query(k) is not None}


def test_every_reference_statement_has_a_query():
    helpers = {"room_tenants"}
    assert set(_reference_sql()) - helpers == set(REFERENCE)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(_query(name)(spark, d), REFERENCE[name], d)
