"""Label reads against a plain-Python version of the same rule, on generated label objects.

The rule: the text must be exactly one JSON document; a key's value counts only when it is a
JSON scalar (strings as they are, integers and booleans in their JSON spelling); objects,
arrays, JSON null, absent keys and unparseable text read as NULL.  All label values here are
generated for the test.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assistlog.functions.json import label_value, map_label

KEY = "modelarmor.googleapis.com/client_name"

scalars = st.one_of(
    st.text(max_size=12),
    st.integers(min_value=-10**12, max_value=10**12),
    st.booleans(),
    st.none(),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=6)
objects = st.dictionaries(st.sampled_from([KEY, "other", "a.b", "x/y"]), values, max_size=4)
texts = st.one_of(
    objects.map(json.dumps),
    objects.map(lambda o: json.dumps(o) + "]"),  # a stray closing bracket
    objects.map(lambda o: json.dumps(o) + " trailing"),  # trailing text: not one document
    objects.map(lambda o: json.dumps(o)[:-1]),  # cut short: does not parse
    values.map(json.dumps),  # a document that is not an object
    st.none(),
)


def expected(text: str | None, key: str) -> str | None:
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get(key)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (str, int)):
        return str(value)
    return None


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=60, max_size=60))
def test_label_value_matches_python(spark, batch):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, labels string")
    reads = df.select(
        "i",
        label_value("labels", KEY).alias("client"),
        label_value("labels", "a.b").alias("other"),
        map_label("labels", KEY, lambda c: F.concat(c, F.lit("|"), c)).alias("twice"),
    )
    got = {r.i: (r.client, r.other, r.twice) for r in reads.collect()}
    for i, text in enumerate(batch):
        client = expected(text, KEY)
        assert got[i] == (client, expected(text, "a.b"), None if client is None else f"{client}|{client}"), text
