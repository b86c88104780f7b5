"""Column expressions that validate and take apart one-JSON-object-per-line text.

A line is valid when, after trimming spaces, tabs, carriage returns and line feeds at both
ends, it is exactly one JSON object. All checks are JVM-side expressions, so they run inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters trimmed from both ends of a raw line before it is judged.
LINE_PADDING = " \t\r\n"


# Lines must be JSON proper: no single quotes, no bare NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trimmed(line: Column | str = "line") -> Column:
    """The line without surrounding spaces, tabs, carriage returns and line feeds."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c, F.lit(LINE_PADDING))


def _closes_once(text: Column) -> Column:
    """The wrapped parse stops at the first `]` closing the array, so text with a stray `]`
    after its object would pass it; only text containing `]` needs the second, cheap scan."""
    return F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    )


def text_schema(keys: Iterable[str]) -> T.ArrayType:
    """Schema reading every listed key as text, wrapped in a one-element array (see `parse`)."""
    fields = [T.StructField(k, T.StringType(), True) for k in dict.fromkeys(keys)]
    return T.ArrayType(T.StructType(fields))


# Read as text, a nested value loses its blanks, and a fraction passes through floating point, which
# changes long, large, tiny and exponent numbers. Lines that may hold one are looked at again; a match
# inside a string only costs time.
CHANGED_BY_PARSER = (
    r":[ \t\r\n]*([\[{]|-?[0-9]+(\.[0-9]+)?[eE]|-?[0-9]{8,}\.|-?0\.00|-?[0-9]+\.[0-9]{8,})"
)
JSON_TOKEN = r"""("[^"]*+"|[{}\[\]:,]|[^"{}\[\]:,]++)"""


def _number_text(written: Column) -> Column:
    """A JSON number in shortest decimal form: 12.50 gives 12.5, 30.00 gives 30.0, 1e-4 gives 0.0001.
    An exponent number beyond 38 digits stays as written."""
    plain = written.try_cast("decimal(38,18)")
    same = plain.cast("double") == written.try_cast("double")
    digits = F.when(written.rlike("[eE]"), F.when(same, plain.cast("string"))).otherwise(written)
    return F.regexp_replace(F.coalesce(digits, written), r"(\.[0-9]+?)0+$", "$1")


def written_values(text: Column) -> Column:
    """The outermost keys of a valid JSON object and their values as written, last one first: nested
    values unchanged, numbers in shortest decimal form, NULL for strings, true, false and null.

    One pass over the text's tokens notes where each outermost value begins and ends.
    """
    # Escapes are blotted out at equal length, so that a quote always ends its string.
    tokens = F.regexp_extract_all(F.regexp_replace(text, r"\\.", "__"), F.lit(JSON_TOKEN), F.lit(1))
    nothing = F.lit(None).cast("int")
    texts = F.array().cast("array<string>")
    start = F.struct(
        F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(1).alias("key_at"), nothing.alias("value_at"),
        texts.alias("keys"), texts.alias("values"),
    )

    def step(s: Column, token: Column) -> Column:
        outermost = s["depth"] == 1
        ends = outermost & s["value_at"].isNotNull() & token.isin(",", "}")
        after = s["at"] + F.length(token)
        name = F.substring(text, s["key_at"], s["value_at"] - s["key_at"] - 1)
        key = F.get_json_object(F.concat(F.lit("["), name, F.lit("]")), "$[0]")
        value = F.trim(F.substring(text, s["value_at"], s["at"] - s["value_at"]), F.lit(LINE_PADDING))
        kept = F.when(value.rlike(r"^[\[{]"), value).when(value.rlike("^[-0-9]"), _number_text(value))
        return F.struct(
            (s["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            after.alias("at"),
            F.when((token == "{") & (s["depth"] == 0) | ends, after).otherwise(s["key_at"]).alias("key_at"),
            F.when(ends, nothing).when(outermost & (token == ":"), after).otherwise(s["value_at"]).alias("value_at"),
            F.when(ends, F.array_prepend(s["keys"], key)).otherwise(s["keys"]).alias("keys"),
            F.when(ends, F.array_prepend(s["values"], kept)).otherwise(s["values"]).alias("values"),
        )

    return F.aggregate(tokens, start, step, lambda s: F.struct(s["keys"], s["values"]))


def exact_values(text: Column) -> Column:
    """`written_values` of text that may hold a value the parser changes, NULL for any other."""
    return F.when(text.rlike(CHANGED_BY_PARSER), written_values(text))


def as_texts(obj: Column, exact: Column, keys: Iterable[str]) -> Column:
    """A struct with the text of every key, taken from `exact` where that holds one."""

    def text_of(key: str) -> Column:
        place = F.array_position(exact["keys"], key).cast("int")
        written = F.get(exact["values"], place - 1)
        return F.when(exact.isNull(), obj.getField(key)).otherwise(F.coalesce(written, obj.getField(key)))

    return F.struct(*[text_of(k).alias(k) for k in dict.fromkeys(keys)])


def parse(text: Column, keys: Iterable[str]) -> tuple[Column, Column]:
    """Parse trimmed text; return (is_valid, struct of the keys as text).

    The text is parsed inside `[...]`: an object followed by other text, two objects, or a
    truncated object then fails to parse, and the array size proves exactly one element.
    A second, cheap length check on `[text,0]` rejects text that closes the array early
    (`{...}]`), which the first parse alone would accept. The first character must be `{`, so
    scalars and arrays are rejected. Fractions are as precise as floating point here;
    `valid_objects` keeps them exactly.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), text_schema(keys), STRICT)
    valid = text.startswith("{") & (F.size(wrapped) == 1) & _closes_once(text)
    return F.coalesce(valid, F.lit(False)), F.try_element_at(wrapped, F.lit(1))


def valid_objects(lines: DataFrame, keys: Iterable[str], line: str = "line") -> DataFrame:
    """Keep only the valid lines, adding their parsed struct `obj` with every key as text: strings and
    nested values as written, numbers in shortest decimal form (12.50 gives 12.5).

    The parse is computed once in a projection and the validity test picks its result for an
    `explode`, which yields the single object of a valid line and nothing for any other. A
    filter would be pushed below the projection and parse every line a second time.
    """
    t, keys = trimmed(F.col(line)), list(keys)
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit("]")), text_schema(keys), STRICT)
    staged = lines.select("*", t.alias("_text"), wrapped.alias("_parsed"))
    text, parsed = F.col("_text"), F.col("_parsed")
    valid = text.startswith("{") & (F.size(parsed) == 1) & _closes_once(text)
    found = F.struct(F.try_element_at(parsed, F.lit(1)).alias("obj"), exact_values(text).alias("exact"))
    one = staged.select(*lines.columns, F.explode(F.when(valid, F.array(found))).alias("_found"))
    obj = as_texts(F.col("_found.obj"), F.col("_found.exact"), keys)
    return one.select(*lines.columns, obj.alias("obj"))


def int_field(text: Column) -> Column:
    """An integer key: a number or numeric text gives its value (10.0 is 10); missing, null or
    empty give 0; any other text, fractions included, gives NULL."""
    exact = text.try_cast("decimal(20,6)")
    whole = F.when(exact == F.floor(exact), exact.try_cast("int"))
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(F.coalesce(text.try_cast("int"), whole))
