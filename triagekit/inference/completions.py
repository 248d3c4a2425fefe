"""Parse model completions, which should have the form ``{"output": {...}}`` but are often malformed.

Only the text from the first ``{`` to the last ``}`` is parsed, so surrounding code fences and prose
are ignored. Unescaped line breaks inside strings are accepted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import StructType, VariantType

from triagekit.functions.columns import matching_names_csv
from triagekit.functions.encoding import (
    json_type,
    extract_braced_text,
    parse_json_object,
)
from triagekit.operators.rows import with_computed
from triagekit.schemas import (
    BOOLEAN,
    GRADES,
    REPLY_OUTPUT,
    STRING,
    get_leaf_fields,
    record,
)

OUTPUT_SCHEMAS = {"reply": REPLY_OUTPUT, "grade": GRADES}
_JSON_TYPES = {STRING: "string", BOOLEAN: "boolean"}


def parse_completions(df: DataFrame, output_schema: StructType) -> DataFrame:
    """Parse ``completion`` into ``output``, reporting bad_json, no_output or missing_field in ``problem``.

    A value that cannot be parsed as its field's type becomes null without affecting other fields.
    """
    has_missing_field = expr(
        " OR ".join(
            f"_parsed.output.{path} IS NULL" for path in get_leaf_fields(output_schema)
        )
    )
    new_columns = {
        "output": col("_parsed.output"),
        "problem": _parse_error_code().when(has_missing_field, "missing_field"),
    }
    return (
        _with_parsed_completion(df, output_schema)
        .withColumns(new_columns)
        .drop("_parsed")
    )


def find_schema_errors(
    calls: DataFrame, output_schemas: Mapping[str, StructType] = OUTPUT_SCHEMAS
) -> DataFrame:
    """Return successful calls that violate their task's flat output schema, along with their ``bad_fields``.

    Unlike :func:`parse_completions`, this checks JSON types strictly: a number is not accepted as a string.
    """
    variant_schema = record(
        **{
            name: VariantType()
            for schema in output_schemas.values()
            for name in schema.names
        }
    )

    def get_invalid_fields(schema: StructType) -> Column:
        return matching_names_csv(
            {
                field.name: json_type(col("_parsed.output")[field.name])
                != _JSON_TYPES.get(field.dataType, "number")
                for field in schema
            }
        )

    bad_fields = coalesce(
        *(
            when(col("task") == task, get_invalid_fields(schema))
            for task, schema in output_schemas.items()
        )
    )
    successful_calls = calls.filter(
        col("error_code").isNull() & col("task").isin(list(output_schemas))
    )
    return (
        with_computed(
            _with_parsed_completion(successful_calls, variant_schema),
            "bad_fields",
            when(_parse_error_code().isNull(), bad_fields),
        )
        .filter("bad_fields IS DISTINCT FROM ''")
        .select(
            "call_id",
            "task",
            _parse_error_code().otherwise("bad_field").alias("problem"),
            "bad_fields",
        )
    )


def _with_parsed_completion(df: DataFrame, output_schema: StructType) -> DataFrame:
    parsed = parse_json_object(
        extract_braced_text("completion"),
        record(output=output_schema),
        raw_line_breaks=True,
    )
    return with_computed(df, "_parsed", parsed)


def _parse_error_code() -> Column:
    return when(col("_parsed").isNull(), "bad_json").when(
        col("_parsed.output").isNull(), "no_output"
    )
