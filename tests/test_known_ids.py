"""Tests that stored IDs are streamed through a hash join on incoming IDs, bounded per task."""

import re

from fraudmart.operators.skew import KEYS_PER_TASK_SETTING
from fraudmart.plans.catalog import JOBS, load_reference_sql
from tests.support.bank import (
    HEADER,
    make_file_lines,
    make_transaction,
    write_bank_tables,
)
from tests.support.compare import assert_matches_sql
from tests.support.plans import executed_plans, count_table_scans
from tests.support.session import settings


def capture_fact_table_plans(spark, bank_path, job_name: str, task_keys: int) -> str:
    """Run and verify a job on duplicate, resent and null IDs; return plans that scan the fact table."""

    def make_transaction_file(file_day: str, *ids) -> list[tuple]:
        lines = [
            f"{trans_id};2024-03-01 10:00:00;{file_day};K;PAYMENT;SUCCESS;T"
            for trans_id in ids
        ]
        return make_file_lines(
            "centre", f"transactions_{file_day}032024.txt", HEADER, *lines
        )

    stored_ids = [None, "25", *map(str, range(30))]
    bank_dir = write_bank_tables(
        bank_path,
        stored_transactions=[
            make_transaction(trans_id, "01-10 10:00") for trans_id in stored_ids
        ],
        transaction_lines=make_transaction_file("01", "", 35, *range(20, 40))
        + make_transaction_file("02", "", *range(25, 50)),
    )
    conf = {
        KEYS_PER_TASK_SETTING: str(task_keys),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf), executed_plans(spark) as plans:
        assert (
            assert_matches_sql(
                JOBS[job_name](spark, bank_dir), load_reference_sql(job_name), bank_dir
            )
            > 0
        )
    return "\n".join(
        plan for plan in plans if count_table_scans("stored_transactions", [plan])
    )


def find_semi_join_operators(plans: str) -> set[str]:
    return set(re.findall(r"\) (\w+Join).*\n.*\n.*\nJoin type: LeftSemi", plans))


def test_resent_transaction_lookup_does_not_sort_fact_table(spark, tmp_path):
    plans = capture_fact_table_plans(
        spark, tmp_path, "resent_transaction_conflicts", task_keys=4
    )
    assert find_semi_join_operators(plans) == {"ShuffledHashJoin"}


def test_large_load_scales_partition_count_to_bound_task_size(spark, tmp_path):
    plans = capture_fact_table_plans(spark, tmp_path, "transactions_load", task_keys=4)
    assert find_semi_join_operators(plans) == {"ShuffledHashJoin"}
    assert (
        max(map(int, re.findall(r"hashpartitioning\(trans_id#\d+, (\d+)\)", plans)))
        >= 48 / 4
    )


def test_small_load_does_not_shuffle_fact_table(spark, tmp_path):
    plans = capture_fact_table_plans(spark, tmp_path, "transactions_load", task_keys=48)
    assert find_semi_join_operators(plans) == {"BroadcastHashJoin"}
