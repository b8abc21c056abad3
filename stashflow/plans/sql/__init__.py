"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` holds one SELECT. A first line ``-- uses: a, b`` names other
files whose SELECTs it reads as common table expressions; ``reference_sql``
resolves them into one statement over the stored tables, registered as views
under their table names. The statements are written independently of the
Spark jobs (self-joins instead of panes, row_number instead of grouped
min_by) so that tests can compare the two formulations.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        deps = [d.strip() for d in first[len("-- uses:"):].split(",") if d.strip()]
        return deps, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen:
            _order(d, seen)
            seen.append(d)


def reference_sql(name: str, replace: dict[str, str] | None = None) -> str:
    """One statement for ``name`` with its dependencies inlined as CTEs.

    ``replace`` maps a dependency to another statement used in its place, to
    state a variant (for example the same pricing over another dedup).
    """
    replace = replace or {}
    deps: list[str] = []
    _order(name, deps)
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{replace.get(d) or _read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
