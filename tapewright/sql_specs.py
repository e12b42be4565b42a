"""Load the `.sql` files that specify each query's expected result in plain DuckDB SQL.

Each file is stored next to the code it describes and contains one SELECT. A directive such as
`-- uses: clean_daily_bars` makes other files available to it as common table expressions (CTEs).
"""

import re
from pathlib import Path

_PACKAGE_FOLDER = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the paths of all SQL files in the package and `extra_folders`, keyed by file stem."""
    folders = (_PACKAGE_FOLDER, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load the statement in `<name>.sql` with its dependencies inlined as CTEs."""
    files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, _USES_PATTERN.sub("", sql).strip())

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
