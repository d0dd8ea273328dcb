"""Column expressions over JSON text and Spark variants.

Captured bodies are parsed once into a ``VARIANT``.  With variants an absent
key is SQL NULL while a JSON ``null`` is a variant null, which is the
distinction the crawl rules need (an absent leaf flag means false, an explicit
null stays null).  All helpers return ``Column`` expressions so they run in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
INTEGER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"

# Stands after a text to show that it ended where it should.
END_MARKER = "end-of-text-7c1d0f"


def with_parsed(df: DataFrame, text: str, out: str, when: Column | None = None) -> DataFrame:
    """Add ``out``: the JSON text in column ``text`` parsed into a variant.

    NULL when the text is not exactly one JSON value.  Spark's parser accepts
    trailing text after a complete value.  The text is therefore parsed as the
    first element of an array with a marker after it: whatever else the text
    holds, a stray bracket included, keeps the marker from the second place.  The parse is materialised in its own
    column so later expressions reference it instead of parsing again.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{END_MARKER}"]')))
    if when is not None:
        wrapped = F.when(when, wrapped)
    tmp = f"_{out}_wrapped"
    w = F.col(tmp)
    return (df.withColumn(tmp, wrapped)
            .withColumn(out, F.when((F.try_variant_get(w, "$[1]", "string") == END_MARKER)
                                    & F.try_variant_get(w, "$[2]", "variant").isNull(),
                                    F.try_variant_get(w, "$[0]", "variant")))
            .drop(tmp))


def kind(v: Column) -> Column:
    """Type name of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null (false for an absent value)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a literal path."""
    return F.try_variant_get(v, path, type_)


def object_fields(v: Column, fields: list[str]) -> Column:
    """A struct of the named fields as variants; NULL when ``v`` is not an object.

    Looking fields up by name is cheap, so this doubles as the object test.
    Absent fields are SQL NULL, JSON nulls are variant nulls.
    """
    type_ = "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"
    return F.try_variant_get(v, "$", type_)


def as_array(v: Column) -> Column:
    """The elements of a JSON array as variants; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string(v: Column) -> Column:
    """Text of a scalar: strings as they are, numbers and booleans as JSON text."""
    k = kind(v)
    scalar = ~(k.startswith("OBJECT") | k.startswith("ARRAY") | (k == "VOID"))
    return F.when(scalar, F.try_variant_get(v, "$", "string"))


def as_decimal(v: Column, precision: int = 38, scale: int = 6) -> Column:
    """A number or numeric string as DECIMAL; booleans and the rest are NULL."""
    k = kind(v)
    t = f"decimal({precision},{scale})"
    return (F.when(k.rlike(NUMERIC_KIND), F.try_variant_get(v, "$", t))
            .when(k == "STRING", F.try_variant_get(v, "$", "string").try_cast(t)))


def as_integral(v: Column, type_: str = "bigint") -> Column:
    """An integer value: numbers are rounded half up, strings must be digits.

    A database integer column accepts a fractional number by rounding it and
    an integer string as is; anything else cannot be converted.
    """
    k = kind(v)
    number = F.round(F.try_variant_get(v, "$", "decimal(38,6)"), 0).try_cast(type_)
    text = F.try_variant_get(v, "$", "string")
    return (F.when(k.rlike(NUMERIC_KIND), number)
            .when((k == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast(type_)))


def is_integer(v: Column) -> Column:
    """True when the value is a JSON integer number (not a string or fraction)."""
    return F.coalesce(kind(v).rlike(INTEGER_KIND), F.lit(False))


def is_digits(v: Column) -> Column:
    """True when the value is a JSON string of digits."""
    return F.coalesce((kind(v) == "STRING") & F.try_variant_get(v, "$", "string").rlike("^[0-9]+$"), F.lit(False))


def as_boolean(v: Column) -> Column:
    """A JSON boolean as BOOLEAN; any other value is NULL."""
    return F.when(kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a present JSON value (NULL stays NULL).

    Falsy: null, false, 0, "", [] and {}.
    """
    k = kind(v)
    return (F.when(k == "VOID", F.lit(False))
            .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(k.rlike(NUMERIC_KIND), F.try_variant_get(v, "$", "double") != 0)
            .when(k == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(k.startswith("ARRAY"), F.size(as_array(v)) > 0)
            .when(k.startswith("OBJECT"), k != "OBJECT<>")
            .otherwise(F.lit(True)))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def pin_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Compute the columns ``names`` once, behind a one-row generator.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the filter; for columns derived from a parsed body that
    would parse the body again for every reference.  Filters cannot pass a
    generator's outputs, so columns produced by ``inline`` are evaluated once
    per row while filters on the other columns are still pushed down.
    """
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))

