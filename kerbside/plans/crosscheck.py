"""Reference SQL queries for cross-checking plan results in DuckDB."""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_SHARED_SQL_PATH = SQL_FOLDER / "shared" / "clean_data.sql"


def with_shared_sql(query: str) -> str:
    """Prepend the shared SQL that defines the cleaned datasets, so ``query`` can run on the input tables."""
    return f"{_SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{query.strip()}\n)"


def load_crosscheck_sql(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the queries in ``sql_dir`` as executable SQL, keyed by plan name."""
    return {
        path.stem: with_shared_sql(path.read_text())
        for path in sorted(sql_dir.glob("*.sql"))
    }
