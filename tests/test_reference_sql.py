"""Every query with reference SQL returns what the SQL states."""

import importlib

import pytest

from tests.compare import assert_same, duck

MODULES = ["history", "training_sets", "fixed_models", "stored", "csv_uploads", "messages"]


def _cases():
    for m in MODULES:
        try:
            mod = importlib.import_module(f"txnscore.plans.{m}")
        except ImportError:
            continue
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield m, name[: -len("_SQL")].lower()


CASES = list(_cases())
ORDERED = {"class_counts", "preview_first_rows"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", CASES)
def test_matches_reference_sql(spark, data_root, scale, module, query):
    folder = f"{data_root}/{scale}"
    mod = importlib.import_module(f"txnscore.plans.{module}")
    expected = duck(folder, getattr(mod, query.upper() + "_SQL"))
    assert_same(getattr(mod, query)(spark, folder), expected, ordered=query in ORDERED)
