"""Tests for the scans and shuffles in the main jobs' physical plans."""

import re

import pytest
from pyspark.sql.functions import to_date

from fraudmart.fraud.enrichment import Enricher
from fraudmart.fraud.report import compute_all_hits
from fraudmart.operators.versions import DateRange
from fraudmart.plans import operations, reports
from fraudmart.plans.catalog import load_reference_sql
from fraudmart.sources.landing import filter_by_file_dates, read_lines
from fraudmart.sources.tables import DEFAULT_MARK, BankTables
from fraudmart.streaming.loading import TransactionLoad
from fraudmart.warehouse import daily
from fraudmart.warehouse.opening import open_warehouse
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import day
from tests.support.compare import collect_rows
from tests.support.plans import executed_plans, plan_of, count_table_scans
from tests.support.session import settings


def test_report_reuses_window_shuffle_for_cardholder_join(spark, sample_bank):
    tables = BankTables(spark, sample_bank)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(compute_all_hits(Enricher(tables.transactions(), tables)))
    above_fact_scan, *below_fact_scan = plan.split("FileScan parquet [trans_id")
    assert len(below_fact_scan) == 1
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", above_fact_scan)
    assert shuffle_keys == ["card_num", "terminal"]


@pytest.mark.parametrize(
    "job, most",
    [
        (reports.fraud_report_all_days, 3),
        (reports.fraud_report_day, 3),
        (reports.fraud_mart_replay, 4),
        (reports.missed_fraud_hits, 4),
    ],
)
def test_fact_table_scans_are_bounded_when_splitting_hot_keys(
    spark, cluster_like, sample_bank, job, most
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}), executed_plans(
        spark
    ) as plans:
        job(spark, sample_bank).toArrow()
    assert job is reports.fraud_report_day or any(
        "_card_num_part" in plan for plan in plans
    )
    assert 0 < count_table_scans("stored_transactions", plans) <= most


def assert_index_only_scan(plans: list[str]) -> None:
    """Assert that stored IDs go from the index scan into a hash join with no shuffle or sort."""
    assert count_table_scans("stored_transactions", plans) == 0
    index_plans = [
        plan for plan in plans if count_table_scans("transaction_ids", [plan])
    ]
    assert index_plans
    for plan in index_plans:
        split_at_scan = re.split("Location: .*transaction_ids", plan)
        (stored_id_attr,) = re.findall(r"Output \[1\]: \[(.*?)\]", split_at_scan[0])[
            -1:
        ]
        split_at_join = split_at_scan[1].partition(") ShuffledHashJoin")
        assert split_at_join[1] and "Bucketed: true" in plan
        assert not re.search(
            rf"\) (Exchange|Sort).*\nInput \[1\]: \[{stored_id_attr}\]",
            split_at_join[0],
        )


def test_incremental_daily_run_skips_fact_table_and_inactive_cards(
    spark, cluster_like, sample_bank, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "the bank's warehouse")
    contexts = []
    original_day_hits = daily.day_hits
    operations.daily_run(spark, sample_bank, warehouse_dir)

    def day_hits_spy(context_df, *args):
        contexts.append(collect_rows(context_df, "card_num", to_date("trans_date")))
        return original_day_hits(context_df, *args)

    monkeypatch.setattr(daily, "day_hits", day_hits_spy)
    with executed_plans(spark) as plans:
        operations.daily_run(spark, sample_bank, warehouse_dir)
    assert_index_only_scan(plans)
    (context_rows,) = contexts
    assert {card for card, _ in context_rows} == {
        card for card, dt in context_rows if dt >= day("03-01")
    }


def test_subsequent_micro_batch_reads_only_id_index(
    spark, cluster_like, hostile_bank, tmp_path
):
    tables = BankTables(spark, hostile_bank)
    job = TransactionLoad(
        open_warehouse(tables, str(tmp_path), DEFAULT_MARK), DEFAULT_MARK
    )
    for batch_id, file_day in enumerate(["02-29", "03-01"]):
        with executed_plans(spark) as plans:
            job.process(
                filter_by_file_dates(
                    tables.transaction_lines(), "transactions", [day(file_day)]
                ),
                batch_id,
            )
    assert_index_only_scan(plans)


def test_single_day_read_of_migrated_fact_table_prunes_partitions(
    spark, hostile_bank, tmp_path
):
    operations.warehouse_init(spark, hostile_bank, str(tmp_path))
    df = Warehouse(spark, str(tmp_path)).transactions(
        dated=DateRange(day("02-27"), day("02-27"))
    )
    assert re.search(r"PartitionFilters: \[\(isnull\(trans_day", plan_of(df))
    assert set(collect_rows(df, to_date("trans_date"))) == {(day("02-27"),), (None,)}
