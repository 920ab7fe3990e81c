"""String templates with named placeholders such as ``{lat}``, where the template and values are columns."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)


def get_template_error(template: Column, values: Mapping[str, Column]) -> Column:
    """Return an error code if the template cannot be rendered, or null otherwise.

    'unknown_slot' means a brace outside any known placeholder; 'missing_value' means a referenced value is null.
    """
    has_unexpected_brace = regexp_replace(template, _slot_pattern(values), "").rlike(
        "[{}]"
    )
    error = when(has_unexpected_brace, "unknown_slot")
    for name, value in values.items():
        error = error.when(
            template.contains(f"{{{name}}}") & value.isNull(), "missing_value"
        )
    return error


def fill_template(template: Column, values: Mapping[str, Column]) -> Column:
    """Substitute values verbatim in a single pass, so placeholders inside values are not expanded."""
    tokens = regexp_extract_all(template, lit(_slot_pattern(values) + r"|\{|[^{]+"), 0)
    substitutions = create_map(
        *[
            part
            for name, value in values.items()
            for part in (lit(f"{{{name}}}"), value)
        ]
    )
    return array_join(
        transform(tokens, lambda token: coalesce(substitutions[token], token)), ""
    )


def _slot_pattern(values: Mapping[str, Column]) -> str:
    return "|".join(re.escape(f"{{{name}}}") for name in values)
