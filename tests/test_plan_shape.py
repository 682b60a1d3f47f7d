"""Plan shape: the hot paths stay in the JVM and never form all pairs."""

import pytest

from ringdex import jobs
from tests.conftest import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.fragment_table, jobs.id_list_lookup, jobs.fragment_map,
                                 jobs.fragment_cooccurrence, jobs.structure_validity, jobs.registry_history],
                         ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, tables("0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.catalogue_extract(spark, tables("0.001")))
    assert "EqualTo(entity_type,COMPOUND)" in text
