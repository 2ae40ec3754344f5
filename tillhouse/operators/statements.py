"""User-supplied SQL with placeholders bound from the parameter table.

``@Name`` binds a single value and ``$Name`` iterates over a list of values. In Spark SQL, values are bound as data and
never interpolated into the statement, so quotes in them are safe.
"""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, suppress
from datetime import date
from functools import reduce
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parameter value that resolves to the run date (case-insensitive).
TODAY = "GETDATE()"

# Quoted text and comments are matched first only so that placeholders inside them are skipped.
_PLACEHOLDER_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<!\w)(?P<marker>[@$][A-Za-z_]\w*)""",
    re.DOTALL,
)
# Temporary views are session-scoped, so statements must access them one at a time.
_TEMP_VIEW_LOCK = threading.Lock()


class UnboundPlaceholderError(LookupError):
    """Raised when a statement uses an ``@`` placeholder that has no value."""


def load_referenced_tables(
    text: str, readers: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Load only the tables whose names appear in the statement, so the others need not exist."""
    tokens = set(re.findall(r"\w+", text.lower()))
    return {name: read() for name, read in readers.items() if name.lower() in tokens}


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    arguments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL statement unmodified, registering ``tables`` as temporary views for the duration of the call."""
    with _TEMP_VIEW_LOCK, ExitStack() as cleanup:
        for name, df in tables.items():
            try:
                df.createTempView(name)
                cleanup.callback(spark.catalog.dropTempView, name)
            except AnalysisException:
                cleanup.callback(spark.table(name).createOrReplaceTempView, name)
                df.createOrReplaceTempView(name)
        return spark.sql(text, args=dict(arguments or {}))


class ParameterizedStatement:
    """A SQL statement and its parameter values. An unbound ``@`` placeholder raises on construction."""

    def __init__(self, text: str, parameters: DataFrame, as_of: date):
        self._spark = parameters.sparkSession
        self._as_of = as_of
        self._text = text.strip().rstrip(";")
        param_values = _collect_parameter_values(find_placeholders(text), parameters)
        if unbound := [
            name
            for name, values in param_values.items()
            if name.startswith("@") and not values
        ]:
            raise UnboundPlaceholderError(
                f"No value is configured for {', '.join(unbound)}"
            )
        self._singles = {
            name: values[0]
            for name, values in param_values.items()
            if name.startswith("@")
        }
        self._lists = {
            name: values
            for name, values in param_values.items()
            if name.startswith("$")
        }

    @property
    def list_markers(self) -> list[str]:
        return list(self._lists)

    def bind_parameters(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the statement once, binding each ``@`` placeholder to its smallest value."""
        if self._lists:
            raise ValueError(
                f"{', '.join(self._lists)} take several values, so the statement must be swept"
            )
        return self._run(self._text, tables, {})

    def bindings(self) -> DataFrame:
        """Return one row per combination of ``$`` placeholder values, in columns named after the placeholders.

        ``binding`` numbers the rows from 1, ordered by the first placeholder's value, then the second's, and so on.
        """
        return self._numbered_bindings().select("binding", *self._lists)

    def sweep_parameters(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the statement's results for every binding, prefixed with the columns of :meth:`bindings`.

        If Spark can decorrelate the statement, as a lateral subquery, into equi-joins, tables are scanned once for all
        bindings. Any other query, and every statement that writes, runs once per binding, in binding order.
        """
        select_list = ", ".join(
            f"_bindings.`{name}`" for name in ("binding", *self._lists)
        )
        lateral_sql = f"SELECT {select_list}, _result.* FROM _bindings JOIN LATERAL (\n{self._text}\n) AS _result"
        with suppress(AnalysisException):
            joined = self._run(
                lateral_sql, {**tables, "_bindings": self._numbered_bindings()}, {}
            )
            if not re.search(
                "NestedLoop|Cartesian",
                joined._jdf.queryExecution().sparkPlan().toString(),
            ):
                return joined
        results = [
            _add_binding_columns(
                self._run(self._text, tables, binding), binding_id, binding
            )
            for binding_id, binding in enumerate(self._each_binding(), 1)
        ]
        return (
            reduce(lambda acc, df: acc.union(df), results)
            if results
            else self._no_rows(tables)
        )

    def texts(self, to_literal: Callable[[str], str]) -> list[str]:
        """Render one statement per binding for an external database, formatting values with ``to_literal``."""
        param_sets = (self._singles | binding for binding in self._each_binding())
        return [
            _substitute_placeholders(
                self._text,
                {
                    key: to_literal(self._resolve(value))
                    for key, value in params.items()
                },
            )
            for params in param_sets
        ]

    def _run(
        self, text: str, tables: Mapping[str, DataFrame], binding: Mapping[str, str]
    ) -> DataFrame:
        """Run ``text``, reading any ``$`` placeholders missing from ``binding`` from the bindings table."""
        values = {**self._singles, **binding}
        names = {
            placeholder: f"{'one' if placeholder.startswith('@') else 'each'}_{placeholder[1:]}"
            for placeholder in values
        }
        columns = {
            placeholder: f"_bindings.`value{placeholder}`"
            for placeholder in self._lists
        }
        sql = _substitute_placeholders(
            text,
            columns | {placeholder: f":{name}" for placeholder, name in names.items()},
        )
        return run_sql(
            self._spark,
            sql,
            tables,
            {names[key]: self._resolve(value) for key, value in values.items()},
        )

    def _no_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return an empty result when there are no bindings. Nothing is executed, but a query keeps its schema."""
        dummy_binding = dict.fromkeys(self._lists, "")
        try:
            schema = _add_binding_columns(
                self._run(f"SELECT * FROM (\n{self._text}\n)", tables, dummy_binding),
                0,
                dummy_binding,
            ).schema
        except AnalysisException:
            schema = self.bindings().schema
        return self._spark.createDataFrame([], schema)

    def _each_binding(self) -> Iterator[dict[str, str]]:
        return (
            dict(zip(self._lists, values)) for values in product(*self._lists.values())
        )

    def _numbered_bindings(self) -> DataFrame:
        """Build the bindings table by decoding each row ID as a mixed-radix number, one digit per placeholder."""
        sizes = [len(values) for values in self._lists.values()]
        columns = [(F.col("id") + 1).alias("binding")]
        for position, (placeholder, values) in enumerate(self._lists.items()):
            value_index = F.expr(
                f"int(id div {math.prod(sizes[position + 1:])} % {len(values)})"
            )
            for name, column_values in (
                (placeholder, values),
                (f"value{placeholder}", list(map(self._resolve, values))),
            ):
                columns.append(
                    F.get(
                        F.lit(column_values).cast("array<string>"), value_index
                    ).alias(name)
                )
        return self._spark.range(math.prod(sizes)).select(*columns)

    def _resolve(self, value: str) -> str:
        return self._as_of.isoformat() if value.upper() == TODAY else value


def find_placeholders(text: str) -> list[str]:
    """Return a statement's distinct placeholders in order of first occurrence."""
    return list(dict.fromkeys(filter(None, _PLACEHOLDER_PATTERN.findall(text))))


def _collect_parameter_values(
    placeholders: list[str], parameters: DataFrame
) -> dict[str, list[str]]:
    """Collect each placeholder's values in ascending order. The settings are manually maintained, so they are few."""
    referenced = parameters.where(F.col("param_field").isin(placeholders)).select(
        "param_field", "param_value"
    )
    settings = set(referenced.collect()) if placeholders else set()
    return {
        name: sorted(value for field, value in settings if field == name)
        for name in placeholders
    }


def _substitute_placeholders(text: str, replacements: Mapping[str, str]) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: replacements.get(match["marker"], match[0]), text
    )


def _add_binding_columns(
    df: DataFrame, binding_id: int, binding: Mapping[str, str]
) -> DataFrame:
    values = (F.lit(value).alias(placeholder) for placeholder, value in binding.items())
    return df.select(F.lit(binding_id).cast("bigint").alias("binding"), *values, "*")
