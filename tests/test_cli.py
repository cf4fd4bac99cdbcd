from ebbwatch import cli


def test_missing_input_prints_error_and_returns_nonzero(spark, tmp_path, capsys):
    assert cli.main(["price_stats", str(tmp_path)]) == 1
    assert "account_prices is missing" in capsys.readouterr().err
