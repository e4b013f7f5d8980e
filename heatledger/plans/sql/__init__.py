"""Reference implementations of the reports in DuckDB SQL, written for clarity rather than scale.

``<report>.sql`` implements the report of that name and may use the CTEs defined
in ``_shared.sql``. The tests compare each report with its reference query.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Combine the shared CTEs and ``query`` into a single SQL statement."""
    return f"{files(__name__).joinpath('_shared.sql').read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each report that has one, keyed by report name."""
    sql_files = [
        entry
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql") and entry.name[0] != "_"
    ]
    return {
        sql_file.name.removesuffix(".sql"): with_shared_ctes(
            sql_file.read_text("utf-8")
        )
        for sql_file in sorted(sql_files, key=lambda entry: entry.name)
    }
