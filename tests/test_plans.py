"""Physical plans of the core models: single JSON parse, no nested-loop or Cartesian joins, no Python UDFs."""

import contextlib
import io

import pytest

from tidemark.plans import feed, gold, ledger, reports, staging
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return {n: read_table(spark, root, n) for n in [
        "landing_records", "transaction_facts", "account_history", "customer_history", "bank_accounts",
        "bank_transactions", "change_messages"]}


def test_staging_parses_each_payload_once(tables):
    for build in (staging.stg_customers, staging.stg_accounts, staging.stg_transactions):
        assert _plan(build(tables["landing_records"])).count("parseJson") == 1


def test_latest_row_is_limited_before_the_shuffle(tables):
    plan = _plan(staging.stg_accounts(tables["landing_records"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_core_plans_avoid_nested_loops_cartesians_and_python(tables):
    dim_acc = gold.dim_accounts(tables["account_history"])
    dim_cust = gold.dim_customers(tables["customer_history"])
    fact = tables["transaction_facts"]
    stg = staging.stg_transactions(tables["landing_records"])
    frames = [
        gold.fact_incremental(fact, stg, dim_acc, "2025-04-02 00:00:00"),
        gold.account_summary(dim_acc, fact), gold.customer_summary(dim_cust, dim_acc, fact),
        gold.fraud_monitoring(fact), reports.history_integrity(tables["account_history"], "account_id", "a"),
        reports.daily_account_balances(tables["account_history"], "2025-03-01", "2025-03-14"),
        ledger.account_statement(tables["bank_transactions"]),
        ledger.ledger_balances(tables["bank_accounts"], tables["bank_transactions"]),
        feed.unlanded_messages(tables["change_messages"], tables["landing_records"]),
    ]
    for df in frames:
        plan = _plan(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, bad


def test_message_texts_are_not_moved_to_find_unlanded_messages(tables):
    missing = feed.unlanded_messages(tables["change_messages"], tables["landing_records"])
    above = missing._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[0]
    assert "length(value" not in above
