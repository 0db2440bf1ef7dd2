"""Every query that has a ``<NAME>_SQL`` constant beside it equals that SQL run by DuckDB."""

import importlib
import pkgutil

import pytest

import tessera.plans
from conftest import data_dir
from oracle import assert_same, duck


def _cases():
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(mod, name, id=f"{info.name}.{name}")


# Modules whose inputs carry the dirty rows (repeats, nulls, malformed lines) of the odd tables.
DIRTY = {"articles", "questions", "survey", "posts", "words"}


@pytest.mark.parametrize("mod,name", list(_cases()))
def test_query_equals_sql(spark, mod, name):
    base = data_dir("sf0.01")
    assert_same(getattr(mod, name)(spark, base), duck(base), getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("mod,name", [c for c in _cases() if c.values[0].__name__.rsplit(".", 1)[1] in DIRTY])
def test_query_equals_sql_on_dirty_rows(spark, mod, name):
    base = data_dir("odd")
    assert_same(getattr(mod, name)(spark, base), duck(base), getattr(mod, f"{name.upper()}_SQL"))
