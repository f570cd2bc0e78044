"""What the queries return, stated once more as plain DuckDB SQL over the input tables.

The statements sit in a ``sql`` folder beside the code they describe. They are written for clarity
and not for scale, and share no logic with it; the tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def crosscheck_sql(name: str) -> str:
    """The statement in ``<name>.sql``, ready to run."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(paths)}")
    return expand(paths[0].read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    """Replace each ``${name}`` with that statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{crosscheck_sql(match[1])})", statement
    )
