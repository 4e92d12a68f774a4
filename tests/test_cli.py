import pytest

from shortlist import cli


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__
        for name, query in cli.discover_queries().items()
    )
