"""Schema documents: parse them, turn them into Spark types and column definitions.

A schema document is JSON: either a bare list of fields or an object holding ``fields``.
A field has ``name``, ``type``, ``mode`` and, for ``RECORD``, nested ``fields``. The field
order is the order in which records are checked, so it is kept everywhere.

Schema documents are small configuration, read once on the Spark driver to build the
validation plan; the records themselves never leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark type for each schema type name; any other name is carried as text.
SCALAR_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "BIGNUMERIC": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATETIME": T.TimestampNTZType(),
    "DATE": T.DateType(),
}

MODES = ("REQUIRED", "NULLABLE", "REPEATED")


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    mode: str = "NULLABLE"
    fields: tuple["Field", ...] = field(default_factory=tuple)

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def is_record(self) -> bool:
        return self.type == "RECORD"

    def element_type(self) -> T.DataType:
        """Spark type of one value, ignoring the mode."""
        if self.is_record:
            return T.StructType([f.struct_field() for f in self.fields])
        return SCALAR_TYPES.get(self.type, T.StringType())

    def data_type(self) -> T.DataType:
        t = self.element_type()
        return T.ArrayType(t, True) if self.repeated else t

    def struct_field(self) -> T.StructField:
        return T.StructField(self.name, self.data_type(), nullable=not self.required)


def _field_from_obj(obj: object, where: str) -> Field:
    if not isinstance(obj, dict) or "name" not in obj:
        raise ValueError(f"{where}: a field must be an object with a name, got {obj!r:.80}")
    ftype = str(obj.get("type", "STRING")).upper()
    mode = str(obj.get("mode") or "NULLABLE").upper()
    if mode not in MODES:
        raise ValueError(f"{where}: unknown mode {mode!r} for field {obj['name']!r}")
    children = obj.get("fields") or []
    if ftype == "RECORD" and not children:
        raise ValueError(f"{where}: RECORD field {obj['name']!r} declares no fields")
    nested = tuple(_field_from_obj(c, f"{where}.{obj['name']}") for c in children)
    return Field(str(obj["name"]), ftype, mode, nested if ftype == "RECORD" else ())


def parse_schema_document(text: str, where: str = "schema") -> tuple[Field, ...]:
    """Parse one schema document. Anything but a list or an object with ``fields`` is an error."""
    doc = json.loads(text)
    if isinstance(doc, list):
        items = doc
    elif isinstance(doc, dict) and "fields" in doc:
        items = doc["fields"]
    else:
        raise ValueError(f"{where}: expected a list of fields or an object with 'fields'")
    if not isinstance(items, list):
        raise ValueError(f"{where}: 'fields' must be a list")
    return tuple(_field_from_obj(item, where) for item in items)


def to_struct(fields: tuple[Field, ...]) -> T.StructType:
    return T.StructType([f.struct_field() for f in fields])


def flatten(fields: tuple[Field, ...], prefix: str = "") -> Iterator[tuple[int, str, Field]]:
    """Every field at every depth with its dotted path, numbered from 1 in document order."""
    def walk(level: tuple[Field, ...], parent: str) -> Iterator[tuple[str, Field]]:
        for f in level:
            yield parent + f.name, f
            if f.is_record:
                yield from walk(f.fields, f"{parent}{f.name}.")

    for pos, (path, f) in enumerate(walk(fields, prefix), start=1):
        yield pos, path, f


def load_schema_table(spark: SparkSession, schema_files: DataFrame) -> dict[str, tuple[Field, ...]]:
    """Read a (path, content) table of schema documents into parsed field lists, keyed by path.

    The table holds a handful of small documents, so it is collected to the driver, where the
    validation plan is built.
    """
    rows = schema_files.select("path", "content").collect()
    return {r["path"]: parse_schema_document(r["content"], r["path"]) for r in rows}


def schema_for(spark: SparkSession, schema_files: DataFrame, path: str) -> tuple[Field, ...]:
    rows = schema_files.where(schema_files["path"] == path).select("content").collect()
    if not rows:
        raise ValueError(f"no schema document at {path!r}")
    return parse_schema_document(rows[0]["content"], path)


def with_added(fields: tuple[Field, ...], added: Field, under: str | None = None) -> tuple[Field, ...]:
    """A schema with one more field, last at the top level or last in the record named ``under``."""
    if under is None:
        return (*fields, added)
    if not any(f.name == under and f.is_record for f in fields):
        raise ValueError(f"no record {under!r} to extend")
    return tuple(replace(f, fields=(*f.fields, added)) if f.name == under else f for f in fields)


def check_wider(old: tuple[Field, ...], new: tuple[Field, ...], where: str = "") -> None:
    """Raise unless rows loaded under ``old`` can be read under ``new``: fields are only added, and none of them is required."""
    wider = {f.name: f for f in new}
    for f in old:
        path, g = where + f.name, wider.pop(f.name, None)
        if g is None:
            raise ValueError(f"{path} would be lost")
        if (f.type, f.repeated) != (g.type, g.repeated):
            raise ValueError(f"{path} would change from {f.type} to {g.type}" if f.type != g.type else f"{path} would change its mode")
        if g.required and not f.required:
            raise ValueError(f"{path} is null in loaded rows and can't be required")
        check_wider(f.fields, g.fields, f"{path}.")
    for g in wider.values():
        if g.required:
            raise ValueError(f"{where}{g.name} is missing in loaded rows and can't be required")


# Columns of the error table: id, message and time of the failure, plus code, path and raw text.
ERROR_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("error_code", T.StringType(), True),
        T.StructField("field_path", T.StringType(), True),
        T.StructField("raw", T.StringType(), True),
        T.StructField("message_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
    ]
)
