"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Tests compare each query with its reference SQL. A file may start with ``-- uses: a, b`` to read
the results of other files by name. ``$SPACES`` expands to all Unicode whitespace characters.
"""

import re
from importlib import resources

# Every character with the Unicode property White_Space.
_ASCII_SPACES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]
_OTHER_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))

_WHITE_SPACE_SQL = " || ".join(f"chr({ord(space)})" for space in WHITE_SPACE)


def build_statement(name: str) -> str:
    """Build the SQL for ``<name>.sql``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}".replace(
        "$SPACES", _WHITE_SPACE_SQL
    )
