"""Reference SQL for the reports, as plain files next to the operators.

Each ``careledger/operators/<name>.sql`` file states what one report returns
in standard SQL over the landed tables registered as views under their table
names. A file may start with ``-- requires: a, b`` naming other files whose
queries it reads as common table expressions; ``load_sql`` inlines them.
The files are used to check the Spark plans on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    requires: list[str] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            requires += [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
        else:
            body_lines.append(line)
    return requires, "\n".join(body_lines).strip().rstrip(";")


def load_sql(name: str) -> str:
    """The standalone SQL of report ``name`` with every required query inlined."""
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in bodies:
            return
        if n in stack:
            raise ValueError(f"circular SQL requirement: {' -> '.join(stack + (n,))}")
        requires, body = _read(n)
        for r in requires:
            visit(r, stack + (n,))
        bodies[n] = body
        order.append(n)

    visit(name, ())
    ctes = [n for n in order if n != name]
    if not ctes:
        return bodies[name]
    with_clause = ",\n".join(f"{n} AS (\n{bodies[n]}\n)" for n in ctes)
    return f"WITH {with_clause}\n{bodies[name]}"


def available() -> list[str]:
    """Names of the reports that have reference SQL (files not starting with ``_``)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
