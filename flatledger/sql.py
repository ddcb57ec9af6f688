"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Each package stores ``sql/<job>.sql`` alongside its code. The queries reference input tables by
name and may use the CTEs in ``common.sql``. They are written to be clearly correct on small
datasets and are never run by the jobs themselves.
"""

from importlib.resources import files


def prepend_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a complete statement."""
    common_ctes = (files("flatledger") / "common.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{query}\n)"


def equivalent_sql() -> dict[str, str]:
    """Return the complete reference query for each job expressible in SQL, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): prepend_common_ctes(file.read_text("utf-8"))
        for package in files("flatledger").iterdir()
        if (package / "sql").is_dir()
        for file in (package / "sql").iterdir()
    }
