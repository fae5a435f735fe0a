"""Declarative layouts that parse raw lines into typed rows, for both batch and streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from crestline.functions.fields import field_at, split_fields
from crestline.operators.projection import compute_once
from crestline.operators.rejects import (
    HEADER_REASON,
    REJECT_COLUMN,
    build_reject_record,
)

_BYTE_ORDER_MARK = "\ufeff"


def _identity(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Field:
    """A field to parse from a delimited line.

    Attributes:
        name: Output column name.
        position: Zero-based field index; -1 selects the last field.
        read: Parses the field's text, returning null if it is invalid.
        needed_as: ``"date"`` or ``"count"`` for a required field; ``None`` for an optional one.
    """

    name: str
    position: int
    read: Callable[[Column], Column] = _identity
    needed_as: Literal["date", "count"] | None = None


@dataclass(frozen=True)
class Layout:
    """Parsing and validation rules for the fields a job reads from the ``raw_line`` column.

    Attributes:
        fields: Fields to parse, at least one of which must be required. Others are ignored.
        min_fields: Minimum number of fields in a valid line.
        max_fields: Maximum number of fields, or ``None`` to ignore extra fields.
        header: The feed's header line, if it has one.
        split: Splits a line into fields, returning null if its quoting is malformed.
        content: Unquotes a single field.
    """

    fields: tuple[Field, ...]
    min_fields: int
    max_fields: int | None = None
    header: str | None = None
    split: Callable[[Column], Column] = split_fields
    content: Callable[[Column], Column] = _identity

    def adding(self, *fields: Field) -> Layout:
        """Return a copy of this layout with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def inspect(self, lines_df: DataFrame) -> DataFrame:
        """Parse every line and add a rejection ``reason``, which is null for valid lines.

        The reason is the first failed check, in order: ``blank``, ``quoting``, ``short``, ``long``,
        ``date``, ``missing`` (a required count is empty) and ``count``.
        """
        split_df = lines_df.withColumn("_fields", self.split(col("raw_line")))
        parsed_df = compute_once(
            split_df, **{f.name: f.read(self._text(f)) for f in self.fields}
        )
        return parsed_df.withColumn("reason", self._reason()).drop("_fields")

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Return valid lines with typed fields. Headers have no valid counts, so are dropped."""
        return self.inspect(lines_df).filter(col("reason").isNull()).drop("reason")

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return invalid non-header lines with their original columns and rejection ``reason``."""
        required_layout = replace(
            self, fields=tuple(field for field in self.fields if field.needed_as)
        )
        inspected_df = required_layout.inspect(self.drop_headers(lines_df))
        return inspected_df.filter(col("reason").isNotNull()).select(
            *lines_df.columns, "reason"
        )

    def mark(
        self, lines_df: DataFrame, override_reason: Column | None = None
    ) -> DataFrame:
        """Parse every line and add ``REJECT_COLUMN``, which is null for valid lines.

        A non-null ``override_reason`` rejects the line regardless of its field values.
        """
        reason = when(self._is_header(), HEADER_REASON).otherwise(col("reason"))
        reason = when(col("reason").isNotNull(), reason)
        if override_reason is not None:
            reason = coalesce(override_reason, reason)
        reject_record = when(
            reason.isNotNull(), build_reject_record(lines_df.columns, reason)
        )
        return (
            self.inspect(lines_df)
            .withColumn(REJECT_COLUMN, reject_record)
            .drop("reason")
        )

    def drop_headers(self, lines_df: DataFrame) -> DataFrame:
        """Drop header lines at any position, including those prefixed with a byte order mark."""
        return lines_df.filter(~self._is_header())

    def _is_header(self) -> Column:
        if self.header is None:
            return lit(False)
        return col("raw_line").isin(self.header, _BYTE_ORDER_MARK + self.header)

    def _text(self, field: Field) -> Column:
        return self.content(field_at(col("_fields"), field.position))

    def _reason(self) -> Column:
        date_fields = [field for field in self.fields if field.needed_as == "date"]
        count_fields = [field for field in self.fields if field.needed_as == "count"]
        reason = (
            when(col("raw_line") == "", "blank")
            .when(col("_fields").isNull(), "quoting")
            .when(size("_fields") < self.min_fields, "short")
        )
        if self.max_fields is not None:
            reason = reason.when(size("_fields") > self.max_fields, "long")
        for field in date_fields:
            reason = reason.when(col(field.name).isNull(), "date")
        for field in count_fields:
            reason = reason.when(self._text(field) == "", "missing")
        for field in count_fields:
            reason = reason.when(col(field.name).isNull(), "count")
        return reason
