"""Reference SQL that the queries are tested against. Each input is read as a view of the same name."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (launches, orders, sales, etc.) to a statement."""
    return f"{(_SQL_DIR / 'shared_definitions.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def load_sql_statement(query_name: str) -> str:
    """Load a query's DuckDB statement, including the shared CTEs."""
    (path,) = _SQL_DIR.glob(f"*/{query_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))
