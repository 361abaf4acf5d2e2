"""JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, when

from tablewright.functions.logic import ColumnLike, bind_once


def parse_json_object(col: ColumnLike, fields: str) -> Column:
    """Parse text into a struct with the declared fields; null unless it is one complete JSON object.

    A value of the wrong type nulls its own field only. On its own, `from_json` would salvage the start of a
    cut-off text and overlook anything after the closing brace. So the text is parsed inside an envelope,
    whose last field is reached only when the text was whole. It must also be the one element of an array, because no
    text can go on both like an object and like an array.
    """
    envelope = from_json(
        concat(lit('{"content":'), col, lit(',"whole":true}')),
        f"content struct<{fields}>, whole boolean",
        {"allowSingleQuotes": "false"},
    )
    is_single_value = json_array_length(concat(lit("["), col, lit("]"))) == 1
    return bind_once(
        envelope,
        lambda parsed: when(parsed["whole"] & is_single_value, parsed["content"]),
    )
