"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file reads the news tables as views named after them and
returns the same rows as the Spark query of that name; tests compare the two.
A file that starts with ``-- after <part>`` continues ``shared/<part>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- after "):
        return (_HERE / "shared" / f"{first[9:]}.sql").read_text() + rest
    return text
