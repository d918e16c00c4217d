"""Strict parsing and text-level editing of JSON messages."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Matches a string literal, a brace, bracket or comma, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++'


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` with ``schema_ddl`` into the struct ``output_col``, null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. The text is therefore wrapped
    in an array ending in a random sentinel, which is only the second element if there is no trailing content.
    A field with a mismatched type is read as null and does not invalidate the object.
    """
    sentinel = secrets.randbits(48)
    wrapped = concat(lit('{"items":['), text, lit(f',{{"_seal":{sentinel}}}]}}'))
    parsed = from_json(
        wrapped,
        f"items ARRAY<STRUCT<{schema_ddl}, _seal BIGINT>>, _error STRING",
        _STRICT_JSON_OPTIONS,
    )
    syntax_check = from_json(
        wrapped, "_unused STRING, _error STRING", _STRICT_JSON_OPTIONS
    )

    items = col("_parsed.items")
    is_single_value = (array_size(items) == 2) & (get(items, 1)["_seal"] == sentinel)
    is_well_formed = is_single_value & (
        col("_parsed._error").isNull() | syntax_check["_error"].isNull()
    )
    return (
        df.withColumn("_parsed", _evaluate_once(parsed))
        .withColumn(output_col, _evaluate_once(when(is_well_formed, get(items, 0))))
        .drop("_parsed")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a one-row generator so Spark does not re-evaluate it in each downstream filter."""
    return explode_outer(array(expr))


def _remove_member(json_object: Column, key_pattern: str) -> Column:
    """Remove top-level members whose quoted name matches ``key_pattern`` from a well-formed JSON object string."""

    def make_state(
        depth: Column, current_member: Column, retained_members: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            current_member.alias("member"),
            retained_members.alias("kept"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc.depth + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_member_boundary = (acc.depth == 0) | (
            (acc.depth == 1) & token.isin(",", "}")
        )
        should_retain = is_member_boundary & acc.member.rlike(
            rf'\A\s*+(?!{key_pattern})"'
        )
        return make_state(
            depth,
            when(is_member_boundary, "").otherwise(concat(acc.member, token)),
            when(should_retain, array_append(acc.kept, acc.member)).otherwise(acc.kept),
        )

    tokens = regexp_extract_all(json_object, lit(_JSON_TOKEN_PATTERN), 0)
    initial_state = make_state(lit(0), lit(""), array().cast("array<string>"))
    return concat(
        lit("{"),
        array_join(aggregate(tokens, initial_state, consume_token).kept, ","),
        lit("}"),
    )


def set_number_member(json_object: Column, name: str, number: Column) -> Column:
    """Set the top-level member ``name``, a plain identifier, to ``number`` in a well-formed JSON object string.

    Other members are preserved verbatim, so no number is rounded. Unicode-escaped forms of the name also match.
    """
    key_pattern = (
        '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name) + '"'
    )
    without_member = when(
        json_object.rlike(key_pattern), _remove_member(json_object, key_pattern)
    ).otherwise(json_object)
    updated = regexp_replace(
        without_member, lit(r"\}\s*\z"), concat(lit(f',"{name}":'), number, lit("}"))
    )
    return regexp_replace(updated, r"\A\s*\{\s*,", "{")


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, keeping null fields and formatting timestamps in UTC."""
    return to_json(struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"})
