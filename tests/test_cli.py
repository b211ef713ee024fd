"""End-to-end CLI tests, from real files and a real database connection to the data mart."""

import json

import pytest

from fraudmart.cli import main
from fraudmart.plans.catalog import JOBS
from fraudmart.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from fraudmart.warehouse.store import Warehouse
from tests.support.bank import (
    HEADER,
    DEFAULT_START_DATE,
    client,
    day,
    time,
    make_history_row,
)
from tests.support.compare import collect_rows
from tests.support.database import create_source_database
from tests.support.workbook import build_workbook


def test_daily_load_report_and_export_across_month_boundary(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    landing.mkdir()
    terminals = [("TA", "POS", "Аск", "д. 1"), ("TB", "ATM", "Бовск", "д. 2")]
    march_lines = [
        "1;2024-03-31 10:00:00;10,50;K;PAYMENT;SUCCESS;TA",
        "2;2024-03-31 10:30:00;20,00;K;PAYMENT;SUCCESS;TB",
        "3;2024-03-31 23:50:00;30,00;K;PAYMENT;SUCCESS;TB",
    ]
    april_lines = [
        march_lines[0],
        "4;2024-04-01 00:10:00;40,00;K;PAYMENT;SUCCESS;TA",
        "5;soon;1;K;;;TA",
    ]
    files = {
        "transactions_31032024.txt": "\n".join([HEADER, *march_lines]).encode(),
        "transactions_01042024.txt": "\r\n".join([HEADER, *april_lines]).encode(),
        "terminals_31032024.xlsx": build_workbook(
            [TERMINALS.columns.names, *terminals]
        ),
        "terminals_01042024.xlsx": b"damaged on purpose",
        "passport_blacklist_01042024.xlsx": build_workbook(
            [("date", "passport"), (45383, "P")]
        ),
    }
    for name, content in files.items():
        (landing / name).write_bytes(content)
    database = create_source_database(
        spark,
        {
            CLIENTS: [(*client("C", "P"), DEFAULT_START_DATE)],
            ACCOUNTS: [("A  ", None, "C", DEFAULT_START_DATE)],
            CARDS: [("K ", "A  ", DEFAULT_START_DATE)],
        },
    )
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text(
        json.dumps({"url": database.url, "namespace": database.namespace})
    )
    daily_command = [
        "daily",
        root,
        "--landing",
        str(landing),
        "--database",
        str(db_config_path),
    ]

    for command in (["init", root], daily_command, daily_command, ["status", root]):
        main(command)
    output = capsys.readouterr().out
    assert "loaded: 2024-03-31, 2024-04-01\nloaded: nothing was pending" in output

    warehouse = Warehouse(spark, root)
    assert sorted(collect_rows(warehouse.transactions(), "trans_id")) == list(
        zip("1234")
    )
    assert sorted(collect_rows(warehouse.history(TERMINALS))) == [
        make_history_row(*terminal, start=day("03-31")) for terminal in terminals
    ]
    assert collect_rows(warehouse.quarantine("transactions").read(), "line_no") == [
        (4,)
    ]
    assert collect_rows(warehouse.quarantine("workbooks").read(), "reason") == [
        ("unreadable",)
    ]
    expected_hits = {time("03-31 10:00"): "3", time("04-01 00:10"): "1"}
    assert (
        dict(collect_rows(warehouse.report(), "event_dt", "event_type"))
        == expected_hits
    )

    main(["report", root, "2024-03-31"])
    assert dict(collect_rows(warehouse.report(), "event_dt", "event_type")) == {
        **expected_hits,
        time("03-31 23:50"): "3",
    }

    (tmp_path / "rules.json").write_text('{"city_seconds": 1500}')
    main(["report", root, "2024-03-31", "--rules", str(tmp_path / "rules.json")])
    main(["export", root, "2024-03-31", "hits", "--database", str(db_config_path)])
    exported_df = spark.read.option("preferTimestampNTZ", True).jdbc(
        database.url, "info.hits"
    )
    assert collect_rows(exported_df) == [
        (time("03-31 23:50"), "P", "L F P", None, "3", day("03-31"))
    ]
    assert {path.name for path in landing.iterdir()} == set(files)


def test_init_bootstraps_warehouse_from_stored_tables(spark, hostile_bank, tmp_path):
    main(["init", str(tmp_path), "--stored", hostile_bank, "--mark", "2024-02-28"])
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.mark("cards") == day("02-28")
        and not warehouse.history(CARDS).isEmpty()
    )


def test_run_applies_and_validates_job_parameters(spark, hostile_bank, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["run", "riskiest_terminals", hostile_bank, output_path, "--set", "per_city=1"]
    )
    assert set(collect_rows(spark.read.parquet(output_path), "city_rank")) == {(1,)}
    with pytest.raises(SystemExit, match="per_city"):
        main(
            [
                "run",
                "riskiest_terminals",
                hostile_bank,
                output_path,
                "--set",
                "colour=red",
            ]
        )


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
