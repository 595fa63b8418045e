"""Reference SQL definitions of the query results.

In each package, `sql/<query>.sql` defines a query's expected result in straightforward, unoptimized DuckDB SQL.
The tests compare the Spark jobs against these definitions. `${name}` includes another definition.
"""

from pathlib import Path
from string import Template

SQL_DEFINITION_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def read_sql_definition(name: str) -> str:
    """Return the SQL for `name` with its includes expanded. It reads from views named after the source tables."""
    template = Template(SQL_DEFINITION_PATHS[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            included: read_sql_definition(included)
            for included in template.get_identifiers()
        }
    )
