"""The quality report counts what the single checks find."""

from collections import Counter

import pytest

from tidemark.jobs import reports
from tidemark.plans import quality


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_equals_the_single_checks(spark, data_dir, scale):
    tables = reports._model_tables(spark, f"{data_dir}/{scale}")
    got = {r.check_name: (r.failures, r.passed) for r in quality.quality_report(tables).collect()}
    expected = Counter()
    for r in quality.unique_violations(tables).collect():
        expected[f"unique:{r.table_name}.{r.column_name}"] += 1
    for r in quality.not_null_counts(tables).collect():
        expected[f"not_null:{r.table_name}.{r.column_name}"] = r.null_rows
    for r in quality.relationship_violations(tables).collect():
        expected[f"relationships:{r.child_table}.{r.child_column}"] += 1
    for r in quality.accepted_value_violations(tables).collect():
        expected[f"accepted_values:{r.table_name}.{r.column_name}"] += 1
    dim_c, dim_a = tables["dim_customers"], tables["dim_accounts"]
    for name, df in {"duplicate_current_customers": quality.duplicate_current_customers(dim_c), "no_negative_account_balance": quality.no_negative_account_balance(dim_a),
                     "positive_transaction_amount": quality.positive_transaction_amount(tables["fact_transactions"]), "orphan_accounts": quality.orphan_accounts(dim_a, dim_c)}.items():
        expected[f"test:{name}"] = df.count()
    assert len(got) == 56 and sum(expected.values()) > 0
    assert got == {name: (expected[name], expected[name] == 0) for name in got}
    assert set(expected) <= set(got)


def test_report_reads_each_table_a_few_times_only(spark, data_dir):
    tables = reports._model_tables(spark, f"{data_dir}/sf0.001")
    plan = quality.quality_report(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 40
