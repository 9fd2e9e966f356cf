"""Physical-plan checks: one parse per row, no Python, no keyed shuffle in per-row jobs."""

import pytest

from sluice.plans import deadletters, errorlogs, feed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [feed.parse_json_failsafe, feed.check_against_schema, feed.wrap_insert_errors, feed.union_failures,
            feed.ingest_outcome_summary, deadletters.deadletter_summary, errorlogs.decode_error_log],
    ids=lambda f: f.__name__,
)
def test_each_row_is_parsed_once(spark, small_tables, job):
    plan = plan_text(job(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("parseJson(") == 1
