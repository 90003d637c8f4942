"""Comparing a job's result with that of its SQL twin."""

from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from marketwake.sources.feeds import FEED_SCHEMAS, feed_path
from marketwake.sql_twins import SqlTwins


class Dataset:
    """A folder of feeds, and what DuckDB makes of them."""

    def __init__(self, input_dir: str):
        self.dir = input_dir
        self._database = duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": ""}
        )
        self._database.execute("SET TimeZone = 'UTC'")
        for name in FEED_SCHEMAS:
            path = Path(feed_path(input_dir, name))
            if files := [
                str(file) for file in (path.iterdir() if path.is_dir() else [path])
            ]:
                self._database.read_parquet(files).create_view(name)

    def query(self, statement: str):
        return self._database.sql(statement)

    def twin(self, name: str):
        return self.query(SqlTwins().statement(name))

    @cached_property
    def returns(self):
        """The daily returns beside the conflict measures of their days, in pandas."""
        panel = self.twin("daily_return_panel").df().dropna(subset="log_return")
        return panel.merge(
            self.twin("build_conflict_daily").df(),
            "left",
            left_on="trade_date",
            right_on="event_date",
        )


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ, ignoring row order and the last digits of doubles; empty if they do not."""
    if _columns(actual) != _columns(expected):
        return f"columns differ: {set(enumerate(_columns(actual))) ^ set(enumerate(_columns(expected)))}"
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in doubles
    )
    database = duckdb.connect()
    ours, theirs = database.from_arrow(actual), database.from_arrow(expected)
    for kind, left, right in (("unexpected", ours, theirs), ("missing", theirs, ours)):
        rows = (
            left.select(exact)
            .except_(right.select(exact))
            .order("ALL")
            .to_arrow_table()
        )
        if rows.num_rows:
            others = (
                right.select(exact)
                .except_(left.select(exact))
                .order("ALL")
                .limit(1)
                .to_arrow_table()
            )
            return f"{rows.num_rows} {kind} rows, first {rows.slice(0, 1).to_pylist()}\nagainst {others.to_pylist()}"

    ours, theirs = (
        rows.order(", ".join([exact, *doubles])).to_arrow_table()
        for rows in (ours, theirs)
    )
    for name in doubles:
        close = np.isclose(
            ours[name].to_numpy(),
            theirs[name].to_numpy(),
            rtol=1e-8,
            atol=1e-11,
            equal_nan=True,
        )
        wrong = np.flatnonzero(
            ~close
            | (ours[name].is_null().to_numpy() != theirs[name].is_null().to_numpy())
        )
        if wrong.size:
            return f"{name} differs in {wrong.size} rows: {ours.take(wrong[:1]).to_pylist()}, {theirs[name][wrong[0]]}"
    return ""


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def describe(kind: pa.DataType) -> str:
        if pa.types.is_list(kind):
            return f"list of {describe(kind.value_type)}"
        return "timestamp" if pa.types.is_timestamp(kind) else str(kind)

    return [(field.name, describe(field.type)) for field in table.schema]
