"""The command-line entry point runs a job and shows or writes its result."""

from churnscope.__main__ import main
from churnscope.sources import sinks


def test_cli_writes_a_job_result(spark, sf0001, tmp_path, capsys):
    assert main(["segment_counts", sf0001, "--out", str(tmp_path / "counts")], spark=spark) == 0
    written = sinks.read_table(spark, str(tmp_path / "counts"))
    assert written.count() == 5 and written.columns == ["position", "segment", "members"]
    assert main(["card_options", sf0001, "--rows", "3"], spark=spark) == 0
    assert "loyalty_card" in capsys.readouterr().out
