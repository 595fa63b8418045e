import pytest

from starmart.cli import QUERIES, build_parser, main
from starmart.definitions import read_sql_definition
from tests.support import assert_same_table, run_sql


def test_query_result_is_saved_as_report(warehouse, odd_dir, capsys):
    main(
        [
            "query",
            "salary_gross_range",
            "--source",
            odd_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    report = warehouse.report("salary_gross_range").read()
    assert_same_table(
        report.toArrow(), run_sql(odd_dir, read_sql_definition("salary_gross_range"))
    )
    assert "outside_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    ["bank-load", "payroll-build", "query no_such_query", "daily-load --clock soon"],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            [*command.split(), "--source", "in", "--warehouse", "out"]
        )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
