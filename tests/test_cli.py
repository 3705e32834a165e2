import pytest

from tallyhouse import cli
from tests.tables import write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_command_prints_help(capsys):
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_job_requires_out_dir(capsys, tiny_dir):
    with pytest.raises(SystemExit):
        cli.main(["checkout", tiny_dir])
    assert "--out-dir" in capsys.readouterr().err


def test_report_reads_published_job_output(spark, tmp_path, out_dir, capsys):
    products = [(1, "tea", 10, 1, 5), (2, "milk", 4, 1, 3)]
    data_dir = write_tables(
        tmp_path / "in", products=products, sale_items=[(1, 1, 1, 4)]
    )
    cli.main(["stock_deduct", data_dir, "--out-dir", out_dir])
    cli.main(["published_table", out_dir, "products"])
    assert "milk" in capsys.readouterr().out
    cli.main(
        [
            "low_stock",
            out_dir,
            "--k",
            "1",
            "--save",
            str(tmp_path / "list"),
            "--format",
            "csv",
        ]
    )
    (csv_file,) = (tmp_path / "list").glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "place,id_product,name_product,stock",
        "1,1,tea,1.000",
    ]
