"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each file in ``sql/`` is named for what it computes and reads the input tables as views of the same
names.  Common table expressions that several queries need, such as the decoded bus, stand once in
``sql/shared/``; a query names such a file in braces where they belong.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def read_queries(folder: Path) -> dict[str, str]:
    """The whole text of each query in ``folder`` by name."""
    shared = {path.stem: path.read_text().rstrip() for path in (_HERE / "shared").glob("*.sql")}
    return {
        path.stem: re.sub(r"\{([a-z]\w*)\}", lambda name: shared[name[1]], path.read_text()) for path in sorted(folder.glob("*.sql"))
    }


ORACLES = read_queries(_HERE)
