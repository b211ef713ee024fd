"""Tests that approximate results stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, length, lit

from fraudmart.analytics.estimates import (
    build_daily_card_sketches,
    estimate_weekly_active_cards,
)
from fraudmart.operators.bloom import build_bloom_filter, probe_bloom_filter
from fraudmart.plans import estimates
from fraudmart.plans.catalog import load_reference_sql
from fraudmart.warehouse.table import save
from tests.support.compare import collect_rows, connect_duckdb


@pytest.fixture(params=["sf0.1", "hostile"])
def bank(request, data_root, hostile_bank) -> str:
    return (
        hostile_bank if request.param == "hostile" else str(data_root / request.param)
    )


def run_exact_query(bank: str, sql: str) -> list[tuple]:
    with connect_duckdb(bank) as connection:
        return connection.sql(sql).fetchall()


def test_approx_active_cards_is_within_error_bound(spark, bank):
    expected = run_exact_query(
        bank,
        """SELECT terminal, date_trunc('week', trans_date)::DATE, count(*), count(DISTINCT card_num)
           FROM stored_transactions
           WHERE terminal IS NOT NULL AND card_num IS NOT NULL AND trans_date IS NOT NULL
           GROUP BY ALL""",
    )
    actual = sorted(collect_rows(estimates.approx_active_cards(spark, bank)))
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert abs(actual_row[3] - expected_row[3]) <= max(2, 0.05 * expected_row[3])


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(600_000).select(
        lit("T").alias("terminal"),
        (col("id") % 200_000).cast("string").alias("card_num"),
        expr("TIMESTAMP_NTZ '2024-01-01 10:00:00' + id % 7 * INTERVAL 1 DAY").alias(
            "trans_date"
        ),
    )
    sketches_df = build_daily_card_sketches(transactions_df)
    assert sketches_df.agg(F.max(length("cards"))).first()[0] < 17_000
    assert estimate_weekly_active_cards(
        sketches_df
    ).first().card_estimate == pytest.approx(200_000, rel=0.03)


def test_approx_amount_quantiles_are_within_rank_error(spark, bank):
    groups = run_exact_query(
        bank,
        """SELECT oper_type, oper_result, list(amt ORDER BY amt)
           FROM stored_transactions WHERE amt IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_amount_quantiles(spark, bank))
    }
    assert len(actual) == len(groups)
    for oper_type, oper_result, amounts in groups:
        count, *quantiles = actual[oper_type, oper_result]
        assert count == len(amounts)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.002
                and upper_rank / count >= probability - 0.002
            )


def test_approx_heavy_keys_match_exact_heavy_hitters(spark, bank):
    expected = run_exact_query(
        bank,
        """SELECT kind, value, count(*)
           FROM (SELECT card_num AS card, terminal FROM stored_transactions)
           UNPIVOT (value FOR kind IN (card, terminal))
           GROUP BY ALL HAVING count(*) >= 0.005 * (SELECT count(*) FROM stored_transactions)""",
    )
    assert expected and sorted(
        collect_rows(estimates.approx_heavy_keys(spark, bank))
    ) == sorted(expected)


def test_known_id_screen_has_no_false_negatives_and_few_false_positives(spark, bank):
    expected = run_exact_query(
        bank,
        f"""SELECT trans_id, count(*), trans_id IN (SELECT trans_id FROM stored_transactions)
            FROM ({load_reference_sql("transactions_file_ingest")})
            WHERE update_dt > DATE '2024-02-28' AND trans_id IS NOT NULL GROUP BY trans_id""",
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_known_id_screen(spark, bank))
    }
    assert set(actual) == {row[:2] for row in expected}
    assert all(actual[row[:2]] for row in expected if row[2])
    false_positive_flags = [actual[row[:2]] for row in expected if not row[2]]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_bloom_filter_has_no_false_negatives_and_uses_under_two_bytes_per_key(
    spark, tmp_path
):
    keys_df = spark.range(400_000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") < 200_000
    bloom_filter = save(
        build_bloom_filter(keys_df.filter(is_member), "key"), str(tmp_path / "filter")
    )
    probes_by_membership = probe_bloom_filter(
        keys_df, bloom_filter, "key", "passes"
    ).groupBy(is_member)
    pass_rates = dict(
        collect_rows(probes_by_membership.agg(avg(col("passes").cast("int"))))
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.005
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 200_000
    )
