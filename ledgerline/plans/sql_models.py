"""Models added to a rebuild as plain SQL files.

A file holds statements separated by semicolons. Its last statement is a query,
whose result is stored in the mart layer as a table named after the file. Those
before it prepare: they may define temporary views or functions. Every stored
table can be read under its own name, those of earlier files included.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.warehouse import Warehouse

#: Quoted text and comments, inside which a semicolon separates nothing, or a semicolon.
_PARTS = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;""", re.DOTALL)
_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)


def statements(text: str) -> list[str]:
    """The statements of a SQL file in order."""
    ends = [m.start() for m in _PARTS.finditer(text) if m[0] == ";"]
    parts = [text[a:b] for a, b in zip([0, *(e + 1 for e in ends)], [*ends, len(text)])]
    return [p.strip() for p in parts if _COMMENTS.sub("", p).strip()]


def run_sql_file(warehouse: Warehouse, path: str) -> str:
    """Store the model of one file; returns the table's name. If a statement fails, the table stays as it was."""
    with open(path, encoding="utf-8") as file:
        *before, query = statements(file.read())
    # names of one file do not reach the next
    session = warehouse.spark.newSession()
    for layer, table in warehouse.tables():
        session.read.parquet(warehouse.current(layer, table)).createOrReplaceTempView(table)
    for statement in before:
        session.sql(statement)
    name = os.path.splitext(os.path.basename(path))[0]
    with warehouse.together():
        warehouse.overwrite(session.sql(query), "mart", name)
    return name


def run_sql_files(spark: SparkSession, warehouse: Warehouse, paths: list[str]) -> DataFrame:
    """Run the files in order; returns the table of the last one. A missing file fails before any is run."""
    missing = [p for p in paths if not os.path.isfile(p)]
    if missing or not paths:
        raise FileNotFoundError(f"no such SQL files: {missing}")
    for path in paths:
        name = run_sql_file(warehouse, path)
    return warehouse.with_session(spark).read("mart", name)
