"""Reference SQL (DuckDB dialect) stating what each query returns.

A file may start with ``-- with: a, b`` to use the results of other files as named views;
``reference_sql`` places them in front as common table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _body(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    deps: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- with:"):
            deps += [d.strip() for d in line.split(":", 1)[1].split(",") if d.strip()]
    return deps, text


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with every view it uses defined in front."""
    order: list[str] = []

    def visit(n: str) -> None:
        deps, _ = _body(n)
        for d in deps:
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    *deps, _ = order
    _, body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
