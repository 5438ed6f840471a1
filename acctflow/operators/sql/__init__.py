"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file here is a plain left-join-and-group statement of
the query's result, used by the tests as an independent check of the
DataFrame code.  Shared common-table expressions live in ``fragments/`` and
are pulled in with ``{{name}}`` or ``{{name:filter}}``, where ``filter`` is
a SQL condition on the usage rows.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_MARK = re.compile(r"\{\{([a-z_]+)(?::([^}]*))?\}\}")


def _expand(text: str) -> str:
    def sub(m):
        frag = (HERE / "fragments" / f"{m.group(1)}.sql").read_text()
        return _expand(frag.replace("{filter}", m.group(2) or "TRUE"))
    return _MARK.sub(sub, text)


def reference_sql(name: str) -> str:
    """The expanded reference SQL of query ``name``."""
    return _expand((HERE / f"{name}.sql").read_text())


def reference_queries() -> dict[str, str]:
    """All reference SQL statements by query name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql"))}
