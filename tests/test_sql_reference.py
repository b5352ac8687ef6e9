"""Every job with reference SQL returns the same rows as the SQL run in DuckDB."""

import importlib

import pytest

from tests.compare import assert_same, data_dir, duck

MODULES = ["dashboard", "bronze", "climate", "landing", "requests", "streams"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"stratus.plans.{m}")
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((m, job, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_equals_sql(spark, scale, module, job, sql):
    mod = importlib.import_module(f"stratus.plans.{module}")
    tables = data_dir(scale)
    assert_same(getattr(mod, job)(spark, tables), duck(tables), getattr(mod, sql))


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 60


REQUEST_CASES = [c for c in CASES if c[0] == "requests"]


@pytest.mark.parametrize("module,job,sql", REQUEST_CASES, ids=[c[1] for c in REQUEST_CASES])
def test_request_jobs_equal_sql_at_the_larger_scale(spark, module, job, sql):
    # The larger log holds requests whose last attempt timed out after earlier failures.
    mod = importlib.import_module(f"stratus.plans.{module}")
    tables = data_dir("sf0.1")
    assert_same(getattr(mod, job)(spark, tables), duck(tables), getattr(mod, sql))
