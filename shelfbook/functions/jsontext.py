"""JSON objects held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(col: Column | str) -> Column:
    """Parse text holding a JSON object into ``map<string,string>``; null otherwise.

    Values are the string itself for JSON strings, null for JSON null and the
    compact JSON text for anything else.  When a key repeats, the last value
    wins, as in most JSON readers.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Read as the one element of an array, text after the object or a second object shows.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", strict)
    # A text that closes the array early and goes on would hide the end of an object around it.
    end = F.from_json(F.concat(F.lit('{"value": '), c, F.lit(', "end": 1}')), "struct<end: int>", strict)["end"]
    whole = (F.size(found) == 1) & (end == 1) & F.regexp_like(c, F.lit(r"^\s*\{[\s\S]*\}\s*$"))
    parsed = F.when(whole, F.get(found, F.lit(0)))
    keys = F.map_keys(parsed)
    entries = F.map_entries(parsed)
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
        lambda later: later["key"] == e["key"]))
    # Repeated keys are rare: only those rows pay for the last-wins pass.
    return (F.when(parsed.isNull(), F.lit(None).cast("map<string,string>"))
            .when(F.size(F.array_distinct(keys)) == F.size(keys), parsed)
            .otherwise(F.map_from_entries(last)))
