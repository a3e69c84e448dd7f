"""End-to-end CLI tests, from raw file ingestion to the fund report."""

import pytest

from fundflow.cli import main
from fundflow.streaming.landing import hourly_counts_table
from tests.support import HEADER, day, collect_sorted_rows, write_files


def test_ingests_raw_files_and_prints_report(spark, warehouse, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, "--warehouse", warehouse.root, *map(str, args)])

    write_files(
        tmp_path,
        {
            "funds.csv": "Ticker,Name,Inception Date\nFND,The Fund,2020-01-01\n",
            "listings.csv": "Symbol,Name,Country,IPO Year,Exchange\nAC-A,Acme,North,1999,X\n",
            f"landing/dt={day(1)}/1.csv": HEADER + "AC.A,ACME,100,50,1000,10\n",
        },
    )
    run_cli(
        "load-master",
        f"fund={tmp_path / 'funds.csv'}",
        f"exchange={tmp_path / 'listings.csv'}",
    )
    run_cli("ingest", "--landing", tmp_path / "landing")
    second_day_files = {
        "1.csv": HEADER + "AC.A,ACME,175,50,1750,10\n",
        "2.csv": "\n",
        "3.csv": "",
    }
    write_files(tmp_path / "landing" / f"dt={day(2)}", second_day_files)
    run_cli("watch", "--landing", tmp_path / "landing")
    capsys.readouterr()
    run_cli("report", "FND")
    run_cli("refresh-movers", "--output", tmp_path / "movers")

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "movers")), "stock", "shares_change"
    ) == [("AC.A", 75)]
    stdout = capsys.readouterr().out
    assert "Change in Market Value (USD)" in stdout and "750.00" in stdout
    assert collect_sorted_rows(
        hourly_counts_table(warehouse).read().groupBy().sum("n_files", "n_empty")
    ) == [(4, 1)]
    assert collect_sorted_rows(
        warehouse.read("load_log"), "file_id", "dt", "outcome"
    ) == [
        (1, day(1), "accepted"),
        (2, day(2), "accepted"),
        (3, day(2), "unreadable"),
        (4, day(2), "unknown_fund"),
    ]


def test_rejects_unknown_source(capsys):
    with pytest.raises(SystemExit):
        main(["load-master", "--warehouse", "unused", "rumours=somewhere"])
    assert "broker, exchange, fund" in capsys.readouterr().err
