"""Tests for the command-line interface."""

import pytest

from racklens import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_keyword_arguments_become_typed_options():
    args = cli.build_parser().parse_args(["crawl_to_catalog", "in", "--run-id", "7"])
    assert (args.data_dir, args.run_id, args.target) == ("in", 7, None)


def test_show_option_prints_result(spark, data_root, capsys):
    cli.main(["median_price", str(data_root / "sf0.001"), "--show", "2"])
    assert "median_price" in capsys.readouterr().out
