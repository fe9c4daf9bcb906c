import pytest

from tests.support import february
from tests.support.compare import QUERIES
from tests.support.tables import mail, write_tables
from tests.support.xlsx_files import build_stock_workbook
from tradegrid import cli


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    # The email is synthetic test data.
    attachments = [
        (f"Replenishment Repot {path}.xlsx", path) for path in ("stored", "lost")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        deliveries=[mail(1, "2024-02-10", "Replenishment Report", *attachments)],
        workbooks=[
            ("stored", build_stock_workbook(["10 Feb 2024", "North", "Soap", 1, 2, 3]))
        ],
        **february.TABLES,
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        reads_data = args[0] not in ("compact", "compare", "unused")
        cli.main([*map(str, args), *["--data", data_dir] * reads_data])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_month_prints_published_and_rejected_counts(run, tmp_path):
    output_args = "--store", tmp_path / "store", "--sheets", tmp_path / "sheets"
    output = run("month", "--kpi", "stock", "--as-of", "2024-02-29", *output_args)
    assert "stock: 1 period reports" in output
    assert "replenishment: 1 rejected as missing" in output
    [sheet_path] = tmp_path.glob("sheets/*/kpi=stock/*/period_name=2024-02-10/*/*.csv")
    assert '"SKIN","SOAP",3.000000,,,,,,,,,\n' in sheet_path.read_text()


def test_backfill_accepts_kpis_months_and_grains(run, tmp_path):
    filter_args = "--kpi", "mix_quality", "--months", "2024-02", "--grains", "tdp"
    assert "mix_quality: 3 period reports" in run(
        "backfill", *filter_args, "--store", tmp_path / "store"
    )
    output = run(
        "compare",
        "mix_quality",
        "2024-02-TDP2",
        "North",
        "East",
        "--store",
        tmp_path / "store",
    )
    assert "|2024-02-TDP2|SHAMPOO|0.6|NULL|" in output.replace(" ", "")


def test_load_ingests_all_tables_and_leaves_no_unused_files(run, tmp_path):
    with pytest.raises(ValueError, match="nothing has been loaded"):
        run("export", "--loaded", tmp_path / "loaded", "--out", tmp_path / "sheets")
    output = run("load", "--store", tmp_path / "loaded")
    assert output.startswith(
        "order_invoice, order_resends, replenishment, workbooks loaded"
    )
    assert run("unused", "--store", tmp_path / "loaded", "--keep-runs", 1) == ""


def test_run_uses_all_sources_and_mail_accepts_sheet_overrides(run, tmp_path):
    output = run("run", "--kpi", "stock", "--store", tmp_path / "store")
    assert "stock: 2 period reports" in output
    assert "replenishment: 1 rejected as missing" in output
    sheet_args = (
        "--replenishment-sheet",
        "Stock",
        "--replenishment-spare-sheets",
        "Export",
        "Notes",
    )
    assert "replenishment: 1 rejected as no_header" in run(
        "mail", *sheet_args, "--store", tmp_path / "store"
    )
    assert "stock: 2 period reports" in run(
        "refresh", "--kpi", "stock", "--store", tmp_path / "store"
    )


def test_daily_accepts_cutoff_and_compact_requires_fact_tables(run, tmp_path):
    daily_args = "daily", "--kpi", "stock", "--store", tmp_path / "store"
    assert "stock: 0 period reports" in run(*daily_args, "--cutoff", "2024-01-31 09:00")
    assert "stock: 2 period reports" in run(*daily_args)
    assert "landed_lines: 0 days compacted" in run(
        "compact", "--store", tmp_path / "store/loaded", "--target-mb", 1
    )
    with pytest.raises(ValueError, match="holds no fact table"):
        run("compact", "--store", tmp_path / "store")


def test_alert_prints_message_count(run, tmp_path):
    assert run("alert", "--days", 2, "--store", tmp_path / "store").startswith(
        "0 messages"
    )


def test_query_shows_or_writes_result(spark, run, tmp_path):
    assert "SHAMPOO" in run("query", "basepack_categories")
    run("query", "basepack_categories", "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    run("query", "basepack_categories", "--out", tmp_path / "csv", "--csv")
    [csv_path] = tmp_path.glob("csv/*.csv")
    assert '2024-02,SOAP,SKIN,"[""SKIN""]",false' in csv_path.read_text().splitlines()
    with pytest.raises(ValueError, match="takes no as_of"):
        run("query", "basepack_categories", "--as-of", "2024-02-29")
