"""Schema-on-read for JSON lines, with a rescue column for what does not fit.

Each line is parsed once into a variant; every known field is then taken from
it by exact (case-sensitive) key and kept only when its JSON type fits the
declared type:

* ``string`` fields take JSON strings;
* ``double`` fields take any JSON number;
* ``bigint``/``int`` fields take JSON numbers with an integral value that fits.

A known key with a value of another type becomes NULL and, like every unknown
key, is kept with its original JSON value in the rescue column, a JSON object.
A JSON null or an absent key is simply NULL.  A non-empty line that is not a
JSON object yields NULL fields and the line itself as the rescue text.  All of
this is column arithmetic, so it runs in the JVM and works on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOATING = ("DOUBLE", "FLOAT")
_MAP = "__json_map"
_AROUND, _OBJECT = "__json_around", "__json_object"


#: Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _around(line: Column) -> Column:
    """The line parsed as ``v`` inside another object, whose last key is ``end``."""
    return F.from_json(F.concat(F.lit('{"v":'), line, F.lit(',"end":0}')), "map<string,variant>", _STRICT)


def json_object(line: Column) -> Column:
    """The line as ``map<string,variant>``; NULL unless all of it is one JSON object.

    The parser stops after a first value, so the line is also parsed inside
    another object: text after the value then breaks it or adds keys.
    """
    line = F.col(line) if isinstance(line, str) else line
    around = _around(line)
    kind = F.schema_of_variant(F.try_element_at(around, F.lit("v")))
    whole = (F.size(around) == 2) & kind.startswith("OBJECT")
    return F.when(whole, F.from_json(line, "map<string,variant>", _STRICT))


def _typed(value: Column, type_name: str, kind: Column) -> Column:
    """The value as the declared type, NULL if it is text where a number belongs, or the reverse."""
    if type_name not in ("string", "double", "bigint", "int"):
        raise ValueError(f"unsupported field type {type_name}")
    alike = kind == "STRING" if type_name == "string" else kind.isin(*_INTEGRAL, *_FLOATING) | kind.startswith("DECIMAL")
    return F.when(alike, F.try_variant_get(value, "$", type_name))


def _fits(value: Column, typed: Column, type_name: str, kind: Column) -> Column:
    """Whether a typed number is the JSON value itself: integer fields take integral values only."""
    if type_name in ("string", "double"):
        return typed.isNotNull()
    as_double = F.try_variant_get(value, "$", "double")
    integral = (
        kind.isin(*_INTEGRAL)
        | kind.rlike(r"^DECIMAL\(\d+,0\)$")
        | (kind.isin(*_FLOATING) & (as_double == F.floor(as_double)))
    )
    return typed.isNotNull() & integral


def parse_json_lines(
    df: DataFrame,
    fields: list[tuple[str, str]],
    line_col: str = "line",
    rescue_col: str | None = "_rescued_data",
    keep_map: bool = False,
) -> DataFrame:
    """Add one typed column per ``fields`` entry (and the rescue column).

    ``fields`` is a list of ``(name, type)`` with types ``string``, ``double``,
    ``bigint`` or ``int``.  All input columns are kept.
    """
    line = F.col(line_col)
    known = [name for name, _ in fields]
    # Each step is a projection of its own, so that no line or value is parsed again for every use.
    whole = (F.size(_AROUND) == 2) & line.rlike(r"^[ \t\r\n]*\{")
    parsed = df.withColumn(_AROUND, _around(line)).withColumn(_OBJECT, F.when(whole, F.try_element_at(_AROUND, F.lit("v"))))
    found = {n: F.try_variant_get(_OBJECT, f'$["{n}"]', "variant") for n in known}
    parsed = parsed.withColumns({f"__value_{n}": v for n, v in found.items()})
    parsed = parsed.withColumns({f"__kind_{n}": F.schema_of_variant(f"__value_{n}") for n in known})
    col = lambda part, name: F.col(f"__{part}_{name}")
    parsed = parsed.withColumns({f"__typed_{n}": _typed(col("value", n), t, col("kind", n)) for n, t in fields})
    parsed = parsed.withColumns({f"__fits_{n}": _fits(col("value", n), col("typed", n), t, col("kind", n)) for n, t in fields})
    present = {n: col("value", n).isNotNull() & (col("kind", n) != "VOID") for n in known}
    parsed = parsed.withColumns({f"__bad_{n}": present[n] & ~F.coalesce(col("fits", n), F.lit(False)) for n in known})
    values = {n: F.when(col("fits", n), col("typed", n)) for n in known}
    if keep_map:
        parsed = parsed.withColumn(_MAP, F.when(F.col(_OBJECT).isNotNull(), F.from_json(line, "map<string,variant>", _STRICT)))
    parsed = parsed.withColumns(values)
    out_cols = [c for c in df.columns if c not in known] + known
    if rescue_col is not None:

        def keep(k, _v):
            cond = ~k.isin(*known)
            for n in known:
                cond = cond | ((k == n) & F.col(f"__bad_{n}"))
            return cond

        # Few lines have something to rescue; only those are parsed into a map, which keeps the order of their keys.
        entries = F.size(F.try_variant_get(_OBJECT, "$", "map<string,variant>"))
        fitting = sum((F.when(F.col(f"__value_{n}").isNotNull() & ~F.col(f"__bad_{n}"), 1).otherwise(0) for n in known), F.lit(0))
        rescued = F.to_json(F.map_filter(F.from_json(line, "map<string,variant>", _STRICT), keep))
        parsed = parsed.withColumn(
            rescue_col,
            F.when(F.col(_OBJECT).isNull() & (F.length(line) > 0), line).when(entries > fitting, rescued),
        )
        out_cols.append(rescue_col)
    if keep_map:
        out_cols.append(_MAP)
        out_cols += [f"__bad_{n}" for n in known]
    return parsed.select(*out_cols)


def recover_numbers(parsed: DataFrame, types: dict[str, str]) -> DataFrame:
    """Fill fields whose JSON value is a string that spells a number; ``recovered`` lists them by name.

    ``parsed`` comes from :func:`parse_json_lines` with ``keep_map``.  ``int``
    fields are truncated toward zero, ``bigint`` fields must be integral, and
    a number that does not fit its type is left alone.
    """
    numbers = {}
    for name, type_name in types.items():
        value = F.try_element_at(F.col(_MAP), F.lit(name))
        text = F.when(F.schema_of_variant(value) == "STRING", F.trim(F.try_variant_get(value, "$", "string")))
        text = F.when(text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text)
        if type_name == "double":
            number = text.try_cast("double")
            numbers[name] = F.when(F.abs(number) < float("inf"), number)
        else:
            number = text.try_cast("decimal(38,18)")
            fits = F.lit(True) if type_name == "int" else number == F.floor(number)
            numbers[name] = F.when(fits, number.try_cast(type_name))
    names = F.array(*[F.when(numbers[name].isNotNull(), F.lit(name)) for name in sorted(types)])
    filled = {name: F.coalesce(number, F.col(name)) for name, number in numbers.items()}
    return parsed.withColumns({"recovered": F.array_compact(names), **filled})


def rescued_entries(df: DataFrame, fields: list[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """One row per (line, rescued key): ``key`` and ``value_text``.

    Lines that are not JSON objects give the key ``_line`` with the line as
    the value.  Input columns other than the line are carried along.
    """
    known = [name for name, _ in fields]
    parsed = parse_json_lines(df, fields, line_col=line_col, rescue_col=None, keep_map=True)
    m = F.col(_MAP)

    def keep(k, _v):
        cond = ~k.isin(*known)
        for n in known:
            cond = cond | ((k == n) & F.col(f"__bad_{n}"))
        return cond

    entries = F.map_entries(F.map_filter(m, keep))
    as_text = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.to_json(e["value"]).alias("value_text")))
    not_object = m.isNull() & (F.length(F.col(line_col)) > 0)
    pairs = F.when(
        not_object, F.array(F.struct(F.lit("_line").alias("key"), F.col(line_col).alias("value_text")))
    ).otherwise(as_text)
    carry = [c for c in df.columns if c != line_col]
    return parsed.select(*carry, F.explode(pairs).alias("entry")).select(*carry, "entry.key", "entry.value_text")
