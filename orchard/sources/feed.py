"""Posts as a live feed delivers them: one JSON object a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.tables import SCHEMAS

#: Where a line's object holds the fields of a post.
FIELDS = {"post_id": "id", "created_at": "created_at", "received_at": "received_at",
          "user_id": "user.id", "lang": "lang", "text": "text"}


def parsed_posts(lines: DataFrame) -> DataFrame:
    """``line`` and ``post``, the typed post that it holds.

    The post is null if the line is no complete JSON object or has no id. Fields that the
    object lacks, or whose value doesn't fit their type, are null; others are ignored.
    """
    types = {field.name: field.dataType.simpleString() for field in SCHEMAS["posts"].fields}
    value = lambda path, kind: F.try_variant_get("values", path, kind)
    fields = [value(f"$[0].{path}", types[name]).alias(name) for name, path in FIELDS.items()]
    # As an array, so that anything behind the object counts as part of the line.
    parsed = lines.select("line", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).alias("values"))
    single = F.col("line").rlike(r"^\s*\{") & value("$[1]", "variant").isNull() & fields[0].isNotNull()
    return parsed.select("line", F.when(single, F.struct(*fields)).alias("post"))
