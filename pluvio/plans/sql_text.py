"""Independent SQL statements of what the queries return.

They are plain SQL over tables registered under their names (observations,
fixed_observations, forecast_requests, model_params), a second implementation
that tests check the DataFrame plans against. A statement that starts with
``-- uses: <names>`` reads the named shared steps: ``typed`` (the raw
observations converted), ``clean`` (the clean table) and ``params`` (the
parameter rows with their first failing check), ``places`` (every spelling of a location
with the key of its place) and ``redelivered`` (the clean re-delivered observations); they are prepended as common table expressions, and the statement may continue the WITH list.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps and the steps each needs first.
_STEPS = {"typed": ("observations_typed", ()), "clean": ("clean_observations", ("typed",)), "params": ("params_checked", ()),
          "places": ("places", ()), "redelivered": ("redelivered", ())}


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- uses:"))


def sql_statement(name: str) -> str:
    """The complete SQL statement for ``name``."""
    text = sql_file(name)
    needed: list[str] = []

    def need(step: str) -> None:
        for dep in _STEPS[step][1]:
            need(dep)
        if step not in needed:
            needed.append(step)

    for step in _uses(text):
        need(step)
    if not needed:
        return _body(text)
    ctes = [f"{step} AS (\n{_body(sql_file(_STEPS[step][0]))}\n)" for step in needed]
    return "WITH " + ",\n".join(ctes) + "\n" + _body(text).lstrip()
