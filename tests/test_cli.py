from pathlib import Path

import pytest

from anaquel.cli import get_jobs, main


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in get_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
