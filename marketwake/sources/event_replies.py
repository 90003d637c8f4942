"""Parse raw replies from the research model, whose text is expected to be a JSON array of events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    exists,
    from_json,
    get,
    lit,
    map_filter,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from marketwake.functions.documents import is_json, json_string, parse_document
from marketwake.sources.event_files import EVENT_FIELD_TYPES, EVENT_FIELDS_DDL

REPLY_BODY_SCHEMA = "struct<candidates array<struct<content struct<parts array<struct<text variant>>>>>>"
FENCE, JSON_FENCE = "```", "```json"
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The model emits curly quotes inside JSON strings, so double quotes must be escaped when converted to ASCII.
QUOTE_REPLACEMENTS = {"“": '\\"', "”": '\\"', "‘": "'", "’": "'"}

# Matches the closing quote of an unknown JSON key. Few answers contain one, and only those are parsed a second time.
UNKNOWN_KEY_PATTERN = rf'"(?=\s*:)(?<![{{,\s]"(?:{"|".join(EVENT_FIELD_TYPES)})")'


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Deduplicate replies and replace `body` with a `status` and, when the status is 'ok', the parsed `events`.

    The other statuses are 'http_error' for a non-200 response, 'empty_response' for non-JSON text, and 'error'
    for a missing response or a schema mismatch. `other_fields` holds any unknown fields returned for each event.
    """
    candidates = parse_document(col("body"), REPLY_BODY_SCHEMA)["candidates"]
    answer = json_string(get(get(candidates, 0)["content"]["parts"], 0)["text"])
    all_fields = when(
        col("answer").rlike(UNKNOWN_KEY_PATTERN),
        from_json("answer", "array<map<string, string>>"),
    )
    status = (
        when(col("http_status").isNull(), "error")
        .when(col("http_status") != 200, "http_error")
        .when(col("answer").isNull(), _classify_failure(col("body")))
        .when(col("events").isNull(), _classify_failure(col("answer")))
        .when(exists("events", lambda event: event.isNull()), "error")
        .otherwise("ok")
    )
    return (
        replies_df.dropDuplicates(["reply_id"])
        .withColumn("answer", btrim(answer, lit(WHITESPACE)))
        .withColumn("answer", _normalize_quotes(_strip_code_fence(col("answer"))))
        .withColumn(
            "events",
            parse_document(col("answer"), f"array<struct<{EVENT_FIELDS_DDL}>>"),
        )
        .withColumn("status", status)
        .withColumn(
            "events", when(col("status") == "ok", col("events")).otherwise(array())
        )
        .withColumn("other_fields", transform(all_fields, _extract_unknown_fields))
        .drop("body", "answer")
    )


def _extract_unknown_fields(fields: Column) -> Column:
    return map_filter(fields, lambda name, _: ~name.isin(*EVENT_FIELD_TYPES))


def _classify_failure(text: Column) -> Column:
    return when(is_json(text), "error").otherwise("empty_response")


def _strip_code_fence(text: Column) -> Column:
    """Extract the content of a leading Markdown code block, without its `json` tag. The closing fence is optional."""
    fence_length = when(text.startswith(JSON_FENCE), len(JSON_FENCE)).when(
        text.startswith(FENCE), len(FENCE)
    )
    return coalesce(substring_index(substr(text, fence_length + 1), FENCE, 1), text)


def _normalize_quotes(text: Column) -> Column:
    for curly_quote, replacement in QUOTE_REPLACEMENTS.items():
        text = replace(text, lit(curly_quote), lit(replacement))
    return text
