"""Schema validation of raw JSON records, as projections of built-in Spark expressions.

``conform`` adds three columns to a DataFrame of raw records:

- ``record``: the typed record, a struct of the schema's fields (null for rejected records);
- ``error``: null for valid records, else ``struct<code, path, detail>`` for the first failure;
- ``error_id``: a non-negative id that depends only on the raw text.

Fields are checked depth-first in schema order and the first failure wins, so every input row
yields exactly one output row, valid or rejected. The plan is built once from the schema on the
driver as SQL expressions (one ``F.expr`` per column); no Python runs per record. Nothing here
triggers an action, so the same function works on bounded and streaming DataFrames.

The work is split into projections: parse once; extract each field's JSON value once; take its
kind once; convert it once; then derive errors from those columns. A generator at the end keeps
filters on the result from being pushed back into the projections, where they would repeat the
whole validation.

Two rule sets exist. ``BATCH`` is used for landed files. ``STREAM`` is used for topic deliveries:
it unwraps an object under ``body``, accepts only ``year-month-day hour:minute:second`` date
text and reads booleans leniently.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions import coerce as C
from recordsmith.functions import records as R
from recordsmith.plans.schema import Field


@dataclass(frozen=True)
class Rules:
    name: str
    unwrap_body: bool
    lenient_boolean: bool
    datetime_text: str
    # REPEATED STRING fields that accept one comma-separated text instead of a list.
    split_fields: frozenset[str] = field(default_factory=lambda: frozenset({"categories"}))
    # Treat absent or null optional fields as some stream consumers did: text fields get the
    # text None, booleans false, and numbers, date-times and lists reject the record.
    legacy_nulls: bool = False


BATCH = Rules("batch", unwrap_body=False, lenient_boolean=False, datetime_text=C.BATCH_DATETIME_TEXT)
STREAM = Rules("stream", unwrap_body=True, lenient_boolean=True, datetime_text=C.STREAM_DATETIME_TEXT)


def scalar_value(f: Field, v: str, k: str, rules: Rules) -> str:
    """SQL for the typed value of a present scalar; null means it cannot be converted."""
    t = f.type
    if t == "INTEGER":
        return C.to_integer(v, k)
    if t in ("FLOAT", "BIGNUMERIC"):
        return C.to_float(v, k)
    if t == "NUMERIC":
        return C.to_float(v, k, target="decimal(38,9)")
    if t == "BOOLEAN":
        return C.to_boolean_lenient(v, k) if rules.lenient_boolean else C.to_boolean_strict(v, k)
    if t == "TIMESTAMP":
        return C.to_timestamp(v, k, rules.datetime_text)
    if t == "DATETIME":
        return C.to_datetime(v, k, rules.datetime_text)
    if t == "DATE":
        return C.to_date(v, k)
    # STRING, and any unrecognised type name, keep the value as text.
    return C.to_string(v, k)


NULL_REJECTING = frozenset({"INTEGER", "FLOAT", "BIGNUMERIC", "NUMERIC", "TIMESTAMP", "DATETIME"})


def _missing_value(f: Field, rules: Rules) -> str:
    """Value of an absent or null optional field."""
    if rules.legacy_nulls and not f.repeated and not f.is_record:
        if f.type == "BOOLEAN":
            return "false"
        if f.type == "STRING":
            return "'None'"
    return "NULL"


def _missing_error(f: Field, path: str, rules: Rules) -> str:
    """Error of an absent or null optional field."""
    if rules.legacy_nulls and f.repeated:
        return C.error(C.EXPECTED_LIST, path, "'got null'")
    if rules.legacy_nulls and f.type in NULL_REJECTING and not f.is_record:
        return C.error(C.BAD_VALUE, path, C.q(f"expected {f.type}, got null"))
    return C.no_error()


def _with_mode(f: Field, v: str, path: str, err: str, present: str | None = None,
               rules: Rules | None = None) -> str:
    """Apply the field's mode: an absent or null required field fails, an optional one is fine."""
    present = present or C.present(v)
    if f.required:
        return f"CASE WHEN NOT {present} THEN {C.error(C.MISSING_REQUIRED, path)} ELSE {err} END"
    missing = _missing_error(f, path, rules) if rules else C.no_error()
    return f"CASE WHEN {present} THEN {err} ELSE {missing} END"


def _scalar_error(f: Field, v: str, value: str, path: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN {C.error(C.BAD_VALUE, path, C.snippet(v, f.type))} END"


def _object_probe(v: str) -> str:
    """True when ``v`` is a JSON object: it casts to a struct (a cheap test, unlike its schema)."""
    return f"(try_variant_get({v}, '$', 'struct<__probe:variant>') IS NOT NULL)"


def _record_error(v: str, obj: str, path: str, child_errors: list[str]) -> str:
    got = f"concat('got ', coalesce({C.kind(v)}, 'null'))"
    children = f"coalesce({', '.join(child_errors)})" if child_errors else C.no_error()
    return f"CASE WHEN NOT {obj} THEN {C.error(C.EXPECTED_RECORD, path, got)} ELSE {children} END"


def _child_path(path: str, name: str) -> str:
    return f"concat({path}, {C.q('.' + name)})"


TYPED_SCALARS = frozenset({"INTEGER", "FLOAT", "BIGNUMERIC", "NUMERIC", "BOOLEAN", "TIMESTAMP", "DATETIME", "DATE"})


def _text_valued(f: Field) -> bool:
    """Element types kept as text, whose conversion never fails."""
    return not f.is_record and f.type not in TYPED_SCALARS


def _splittable(f: Field, rules: Rules) -> bool:
    return f.name in rules.split_fields and f.type == "STRING"


class _Names:
    """Fresh lambda variable names, so nested lambdas never shadow each other."""

    def __init__(self) -> None:
        self._n = itertools.count()

    def __call__(self, stem: str) -> str:
        return f"{stem}{next(self._n)}"


# ---- lists


def _items(f: Field, v: str) -> str:
    """The list elements of ``v``, or null when it is not a list; text-valued lists convert natively."""
    element = "string" if _text_valued(f) else "variant"
    return f"try_variant_get({v}, '$', 'array<{element}>')"


def _split(f: Field, v: str) -> str:
    """A comma-separated text as a list: split, trim, drop empty items, keep order and repeats."""
    return f"array_remove(split({C.strip_ws(C.as_text(v))}, {C.q(r'(?U)\s*,\s*')}), '')"


def _element_pairs(f: Field, items: str, path: str, rules: Rules, names: _Names) -> str:
    """Per element of a typed list: named_struct(v = value, e = first error)."""
    x, i = names("x"), names("i")
    elem_path = f"concat({path}, '[', CAST({i} AS STRING), ']')"
    val, err = _inline(f, x, elem_path, rules, names, element=True)
    return f"transform({items}, ({x}, {i}) -> named_struct('v', {val}, 'e', {err}))"


def _list_result(f: Field, v: str, items: str, pairs: str | None, path: str, rules: Rules,
                 names: _Names) -> tuple[str, str]:
    """Value and error of a REPEATED field from its elements (``pairs`` for typed elements)."""
    not_list = f"concat('got ', coalesce({C.kind(v)}, 'null'))"
    expected = C.error(C.EXPECTED_LIST, path, not_list)
    if pairs is None:
        values, first_error = items, C.no_error()
    else:
        p1, p2 = names("p"), names("p")
        values = f"transform({pairs}, {p1} -> {p1}.v)"
        first_error = f"get(filter({pairs}, {p2} -> {p2}.e IS NOT NULL), 0).e"
    if _splittable(f, rules):
        is_text = f"({C.kind(v)} = 'STRING')"
        value = f"CASE WHEN {items} IS NOT NULL THEN {values} WHEN {is_text} THEN {_split(f, v)} END"
        error = (f"CASE WHEN {items} IS NOT NULL THEN {first_error} WHEN {is_text} THEN {C.no_error()} "
                 f"ELSE {expected} END")
        return value, error
    return (f"CASE WHEN {items} IS NOT NULL THEN {values} END",
            f"CASE WHEN {items} IS NULL THEN {expected} ELSE {first_error} END")


# ---- inline conversion, used inside list lambdas where columns cannot be staged


def _inline(f: Field, v: str, path: str, rules: Rules, names: _Names, element: bool = False) -> tuple[str, str]:
    """SQL for the typed value and first error of a value ``v`` (SQL null when absent)."""
    if f.repeated and not element:
        items = _items(f, v)
        pairs = None if _text_valued(f) else _element_pairs(f, items, path, rules, names)
        val, err = _list_result(f, v, items, pairs, path, rules, names)
    elif f.is_record:
        obj = _object_probe(v)
        values, errors = [], []
        for child in f.fields:
            cv = f"try_variant_get({v}, {C.q(R.variant_path(child.name))}, 'variant')"
            cval, cerr = _inline(child, cv, _child_path(path, child.name), rules, names)
            values.append(f"{C.q(child.name)}, {cval}")
            errors.append(cerr)
        val = f"CASE WHEN {obj} THEN named_struct({', '.join(values)}) END"
        err = _record_error(v, obj, path, errors)
        if element:
            # A null list element is not an object either, so it fails as a record.
            return val, err
    else:
        k = C.kind(v)
        val = f"CAST(CASE WHEN {C.present(v)} THEN {scalar_value(f, v, k, rules)} END AS {f.element_type().simpleString()})"
        err = _scalar_error(f, v, val, path)
        if element:
            # Null elements of a scalar list are kept as nulls.
            return val, f"CASE WHEN {C.present(v)} THEN {err} END"
    missing = _missing_value(f, rules) if not f.required else "NULL"
    return f"CASE WHEN {C.present(v)} THEN {val} ELSE {missing} END", _with_mode(f, v, path, err, rules=rules)


# ---- staged conversion of the fields outside lists


class _Staging:
    """Numbers the fields reachable without entering a list and names their staged columns."""

    def __init__(self, fields: tuple[Field, ...]):
        self.nodes: list[tuple[int, Field, tuple[str, ...]]] = []
        self._walk(fields, ())
        self._index = {names: i for i, _, names in self.nodes}

    def _walk(self, fields: tuple[Field, ...], prefix: tuple[str, ...]) -> None:
        for f in fields:
            names = prefix + (f.name,)
            self.nodes.append((len(self.nodes), f, names))
            if f.is_record and not f.repeated:
                self._walk(f.fields, names)

    def index(self, names: tuple[str, ...]) -> int:
        return self._index[names]


def _staged_field(st: _Staging, f: Field, names: tuple[str, ...], rules: Rules) -> tuple[str, str]:
    """SQL for the value and error of a field from its staged columns."""
    i = st.index(names)
    v, present = f"__v{i}", f"__n{i}"
    path = C.q(".".join(names))
    if f.is_record and not f.repeated:
        values, errors = [], []
        for child in f.fields:
            cval, cerr = _staged_field(st, child, names + (child.name,), rules)
            values.append(f"{C.q(child.name)}, {cval}")
            errors.append(cerr)
        obj = f"__o{i}"
        value = f"CASE WHEN {present} AND {obj} THEN named_struct({', '.join(values)}) END"
        return value, _with_mode(f, v, path, _record_error(v, obj, path, errors), present, rules)
    x = f"__x{i}"
    if f.repeated:
        return f"{x}.v", _with_mode(f, v, path, f"{x}.e", present, rules)
    return x, _with_mode(f, v, path, _scalar_error(f, v, x, path), present, rules)


def conform(
    df: DataFrame,
    fields: tuple[Field, ...],
    rules: Rules = BATCH,
    text_col: str = "value",
    binary: bool = False,
) -> DataFrame:
    """Validate the raw records in ``text_col`` (UTF-8 bytes when ``binary``) against ``fields``."""
    keep = [F.col(c) for c in df.columns]
    raw = f"`{text_col}`"
    encoded = R.utf8_valid(raw) if binary else "true"
    text = f"CASE WHEN {encoded} THEN CAST({raw} AS STRING) END" if binary else raw
    # The parse gets a projection of its own, so each record is parsed exactly once.
    staged = df.select(*keep, F.expr(encoded).alias("__encoded"), F.expr(R.text_hash(text)).alias("__hash"),
                       F.expr(R.error_id(raw)).alias("error_id"))
    staged = staged.select(*keep, "__encoded", "error_id", "__hash",
                           F.expr(R.wrapped_parse(text, "__hash")).alias("__wrapped"))
    staged = staged.select(*keep, "__encoded", "error_id",
                           F.expr(R.parsed_flag("__hash", "__wrapped")).alias("__parsed"),
                           F.expr(R.parsed_document("__hash", "__wrapped")).alias("__doc0"))
    obj = _object_probe("__doc0")
    document = f"CASE WHEN {obj} THEN {R.unwrap_body('__doc0')} END" if rules.unwrap_body else "__doc0"
    staged = staged.select(*keep, "__encoded", "error_id", "__parsed", F.expr(obj).alias("__object"),
                           F.expr(document).alias("__doc"))
    base = keep + [F.col(c) for c in ("error_id", "__encoded", "__parsed", "__object", "__doc")]
    st = _Staging(fields)
    vs = [F.expr(f"try_variant_get(__doc, {C.q(R.variant_path(*names))}, 'variant')").alias(f"__v{i}")
          for i, _, names in st.nodes]
    staged = staged.select(*base, *vs)
    # Second stage: the kind of each scalar, whether each record is an object, the items of each list.
    probes = []
    for i, f, _ in st.nodes:
        v = f"__v{i}"
        probes.append(F.expr(C.present(v)).alias(f"__n{i}"))
        if f.repeated:
            probes.append(F.expr(_items(f, v)).alias(f"__a{i}"))
        elif f.is_record:
            probes.append(F.expr(_object_probe(v)).alias(f"__o{i}"))
        elif not _text_valued(f):
            probes.append(F.expr(C.kind(v)).alias(f"__k{i}"))
    staged = staged.select("*", *probes)
    names = _Names()
    pairs = []
    for i, f, path in st.nodes:
        if f.repeated and not _text_valued(f):
            pairs.append(F.expr(_element_pairs(f, f"__a{i}", C.q(".".join(path)), rules, names)).alias(f"__p{i}"))
    if pairs:
        staged = staged.select("*", *pairs)
    xs = []
    for i, f, path in st.nodes:
        v = f"__v{i}"
        if f.repeated:
            p = None if _text_valued(f) else f"__p{i}"
            val, err = _list_result(f, v, f"__a{i}", p, C.q(".".join(path)), rules, names)
            xs.append(F.expr(f"named_struct('v', {val}, 'e', {err})").alias(f"__x{i}"))
        elif not f.is_record:
            # Text-valued fields convert the same way whatever their kind, so none is computed.
            k = "CAST(NULL AS STRING)" if _text_valued(f) else f"__k{i}"
            missing = "NULL" if f.required else _missing_value(f, rules)
            sql = (f"CAST(CASE WHEN __n{i} THEN {scalar_value(f, v, k, rules)} ELSE {missing} END "
                   f"AS {f.data_type().simpleString()})")
            xs.append(F.expr(sql).alias(f"__x{i}"))
    staged = staged.select("*", *xs)
    values, errors = [], []
    for f in fields:
        val, err = _staged_field(st, f, (f.name,), rules)
        values.append(f"{C.q(f.name)}, {val}")
        errors.append(err)
    got_root = f"concat('got ', coalesce({C.kind('__doc')}, 'null'))"
    root_error = (
        f"CASE WHEN NOT __encoded THEN {C.error(C.BAD_ENCODING)} "
        f"WHEN NOT __parsed THEN {C.error(C.MALFORMED_JSON)} "
        f"WHEN NOT __object THEN {C.error(C.NOT_AN_OBJECT, detail=got_root)} END"
    )
    error = f"coalesce({root_error}, {', '.join(errors)})"
    staged = staged.select(*keep, "error_id", F.expr(error).alias("__err"),
                           F.expr(f"named_struct({', '.join(values)})").alias("__rec"))
    result = "named_struct('error', __err, 'record', CASE WHEN __err IS NULL THEN __rec END)"
    # Emitting the result through a generator keeps filters on it (valid or rejected rows) from
    # being pushed below it, where they would repeat the whole validation inside the filter.
    out = staged.select(*keep, "error_id", F.explode(F.array(F.expr(result))).alias("__out"))
    return out.select(*keep, "error_id", F.col("__out.error").alias("error"), F.col("__out.record").alias("record"))


def valid_rows(conformed: DataFrame, *carry: str) -> DataFrame:
    """The typed rows of accepted records, with any ``carry`` columns first."""
    return conformed.where(F.col("error").isNull()).select(*carry, "record.*")


def record_bytes(raw: Column, error_code: Column) -> Column:
    """The bytes of a rejected record from its error row's ``raw`` and ``error_code``."""
    return F.when(error_code == C.BAD_ENCODING, F.unbase64(raw)).otherwise(F.encode(raw, "UTF-8"))


def rejected_rows(conformed: DataFrame, *carry: str) -> DataFrame:
    """One row per rejected record: carry columns, error_code, field_path, detail and error_id."""
    return conformed.where(F.col("error").isNotNull()).select(
        *carry,
        F.col("error.code").alias("error_code"),
        F.col("error.path").alias("field_path"),
        F.col("error.detail").alias("detail"),
        "error_id",
    )


def error_message(code: Column, path: Column, detail: Column) -> Column:
    return F.concat(
        code,
        F.coalesce(F.concat(F.lit(" at "), path), F.lit("")),
        F.coalesce(F.concat(F.lit(": "), detail), F.lit("")),
    )


def error_table_rows(conformed: DataFrame, raw_col: str = "value", binary: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected records shaped as rows of the error table, stamped with the processing time.

    A row names where its record came from: the message id, or the file and line, null where the input has none.
    """
    raw = F.col(raw_col)
    # Bytes that are no text are kept as base64, so the message can be recovered.
    raw_text = F.when(F.expr(R.utf8_valid(f"`{raw_col}`")), raw.cast("string")).otherwise(F.base64(raw)) if binary else raw
    return conformed.where(F.col("error").isNotNull()).select(
        F.col("error_id").alias("id"),
        error_message(F.col("error.code"), F.col("error.path"), F.col("error.detail")).alias("error_message"),
        F.current_timestamp().alias("timestamp"),
        F.col("error.code").alias("error_code"),
        F.col("error.path").alias("field_path"),
        raw_text.alias("raw"),
        *[(F.col(c) if c in conformed.columns else F.lit(None)).cast(t).alias(c)
          for c, t in (("message_id", "long"), ("source_file", "string"), ("line_no", "long"), ("publish_time", "timestamp"))],
        *keep,
    )
