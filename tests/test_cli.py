"""The command line publishes, rejects bad requests and reports unknown stores."""

import os
import tempfile

from shelfmix.__main__ import main


def test_publishes_and_rejects(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="shelfmix-cli-")
    assert main(["--data", small_dir, "--out", out, "0", "1", "2", "3"], spark=spark) == 0
    assert os.path.exists(f"{out}/sales_profile_by_store.json")
    assert os.path.exists(f"{out}/PowerBI/sales_profile_by_store.csv")
    assert os.path.exists(f"{out}/Tableau/sales_profile_by_store.csv")
    assert "unknown store ids skipped: 0, 2, 3" in capsys.readouterr().out
    assert main(["--data", small_dir, "--out", out, "--test", "1"], spark=spark) == 0
    assert os.path.exists(f"{out}/test_sales_profile_by_store.json")
    assert main(["--data", small_dir, "--out", out, "1", "b"], spark=spark) == 2
    assert main(["--data", small_dir, "--out", out, "100"], spark=spark) == 2
    assert main(["--data", small_dir, "--out", out], spark=spark) == 2
