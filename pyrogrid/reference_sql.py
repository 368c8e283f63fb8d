"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``<query>.sql`` file lives beside the module that implements the query.
Files may include shared common-table expressions with a line of the form
``-- include: <name>``, which is replaced by ``<name>.sql`` from the same package.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["pyrogrid.operators", "pyrogrid.sources", "pyrogrid.plans"]


def _files() -> dict[str, str]:
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out


def _expand(text: str, files: dict[str, str], depth: int = 0) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append(_expand(files[line.split(":", 1)[1].strip()], files, depth + 1))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL; shared fragments (names starting with '_') are not queries."""
    files = _files()
    return {n: _expand(t, files) for n, t in files.items() if not n.startswith("_")}
