"""Reading JSON text by path, with scalar-only semantics.

Payloads stay JSON strings at rest.  A job parses a payload once into a VARIANT and reads
fields from it by path.  A field *counts* only when it is a JSON scalar: objects, arrays,
JSON null and absent paths read as NULL, and scalars read as their text (strings unchanged,
numbers and booleans in their JSON spelling).  Spark's string extraction would instead return
the JSON text of an object, so a masked ``{}`` question would look like real text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "end of document"


def _wrapped(text: Column) -> Column:
    """The text and an end mark as the elements of an array, parsed; see ``parse_json`` for why."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))


def _single(w: Column) -> Column:
    """True when the array ``w`` holds exactly one value before the end mark."""
    return F.try_variant_get(w, "$[1]", "string") == END


def _with_parsed(text: Column, read) -> Column:
    """``read`` applied to the parsed document of ``text`` (NULL when it does not parse as
    exactly one JSON value).  ``transform`` binds the parsed document to a lambda variable,
    so reading several things from it parses the text once, not once per reference."""
    def pick(w: Column) -> Column:
        return F.when(_single(w), read(F.try_variant_get(w, "$[0]", "variant")))

    return F.transform(F.array(_wrapped(text)), pick)[0]


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not exactly one JSON value.

    ``try_parse_json`` stops after the first value and ignores trailing text.  As an array
    element before an end mark, trailing text is a syntax error or pushes the mark away, and
    a stray closing bracket cuts it off, so only a complete, single JSON document parses.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _with_parsed(text, lambda v: v)


_NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: Column) -> Column:
    """JSON text with every number outside its strings put in quotes, so that reading it keeps its spelling: Spark reads ``1.50`` as ``1.5``.

    Text that is no JSON document before this step must be told apart first: quotes hide a malformed number."""
    return F.regexp_replace(text, _NUMBERS, '$1"$2"')


def with_json(df: DataFrame, column: str, alias: str = "payload") -> DataFrame:
    """Adds ``alias``: the JSON text of ``column`` parsed into a VARIANT once per row.

    The parse sits in a one-row lateral view (``inline`` of a one-element array).  Catalyst
    copies projected expressions into the filters it pushes below a projection, so a filter
    on a payload field would otherwise parse the payload again for every reference; filters
    on generated columns stay above the generator, so here each payload is parsed once.
    Rows whose text is not exactly one JSON document get NULL, as in ``parse_json``.
    """
    wrapped = _wrapped(F.col(column))

    def unwrap(w: Column) -> Column:
        return F.struct(F.when(_single(w), F.try_variant_get(w, "$[0]", "variant")).alias(alias))

    # transform() binds the parsed document to ``w`` once, so it is not parsed twice.
    return df.select("*", F.inline(F.transform(F.array(wrapped), unwrap)))


def _node(v: Column, path: str) -> Column:
    return v if path == "$" else F.try_variant_get(v, path, "variant")


def json_scalar(v: Column, path: str = "$") -> Column:
    """Text of the scalar at ``path`` of variant ``v``; NULL for objects, arrays and null."""
    node = _node(v, path)
    is_container = F.substring(F.schema_of_variant(node), 1, 5).isin("OBJEC", "ARRAY")
    return F.when(~is_container, F.try_variant_get(node, "$", "string"))


def json_string(v: Column, path: str = "$") -> Column:
    """The value at ``path`` only when it is a JSON string; NULL for every other type."""
    node = _node(v, path)
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def label_value(labels_json: Column | str, key: str) -> Column:
    """Scalar value of one key of a JSON label object whose keys contain ``.`` and ``/``."""
    labels_json = F.col(labels_json) if isinstance(labels_json, str) else labels_json
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    # Parsed once per row even though the scalar test reads the value twice.
    return _with_parsed(labels_json, lambda v: json_scalar(v, f"$['{quoted}']"))


def map_label(labels_json: Column | str, key: str, fn) -> Column:
    """``fn`` applied to ``label_value(labels_json, key)``, parsing the labels once even when
    ``fn`` uses the value several times (Spark does not share expressions that hold lambda
    variables).  ``fn`` sees NULL for absent, non-scalar and unparseable values; the result
    is NULL only for text holding more than one JSON document."""
    labels_json = F.col(labels_json) if isinstance(labels_json, str) else labels_json
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    return _with_parsed(labels_json, lambda v: fn(json_scalar(v, f"$['{quoted}']")))
