"""Check that every job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from gavelcast import plans
from gavelcast.session import parallel_map
from tests.compare import assert_matches_sql

TOPICS = [
    module.name.removesuffix("_sql")
    for module in iter_modules(plans.__path__)
    if module.name.endswith("_sql")
]


def get_job_sql_pairs():
    """Pair each job with the query of the same name in its topic's SQL module."""
    for topic in TOPICS:
        jobs = import_module(f"gavelcast.plans.{topic}")
        queries = import_module(f"gavelcast.plans.{topic}_sql")
        for name, job in vars(jobs).items():
            if getattr(job, "__module__", None) == jobs.__name__ and hasattr(
                queries, name.upper()
            ):
                yield pytest.param(job, getattr(queries, name.upper()), id=name)


@pytest.mark.parametrize(("job", "sql"), list(get_job_sql_pairs()))
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, job, sql):
    data_dirs = [sample_dir, awkward_dir, empty_dir]
    parallel_map(
        spark,
        lambda data_dir: assert_matches_sql(job(spark, data_dir), sql, data_dir),
        data_dirs,
    )
