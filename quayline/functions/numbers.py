"""Column expressions for number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def format_plain_decimal(column: str) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent or trailing ".0"."""
    cast_sql = f"CAST({column} AS STRING)"
    # The cast is correct for typical values, but uses scientific notation for very large or small ones
    # and may emit an extra digit beyond 15. In those cases, use the lowest precision that round-trips.
    candidates_sql = f"""filter(
        transform(sequence(0, 16), digits -> format_string('%.' || digits || 'e', abs({column}))),
        candidate -> CAST(candidate AS DOUBLE) = abs({column}))"""
    decimal_parts_sql = f"""transform({candidates_sql}, candidate -> named_struct(
        'digits', replace(split_part(candidate, 'e', 1), '.'),
        'point', CAST(split_part(candidate, 'e', 2) AS INT) + 1))"""
    plain_decimal_sql = f"""transform({decimal_parts_sql}, n -> CASE
        WHEN n.point <= 0 THEN '0.' || repeat('0', -n.point) || n.digits
        WHEN n.point >= length(n.digits) THEN rpad(n.digits, n.point, '0')
        ELSE left(n.digits, n.point) || '.' || substr(n.digits, n.point + 1) END)[0]"""
    return expr(f"""CASE
        WHEN contains({cast_sql}, 'E') OR length({cast_sql}) > 16
            THEN IF({column} < 0, '-', '') || {plain_decimal_sql}
        WHEN endswith({cast_sql}, '.0') THEN substring_index({cast_sql}, '.', 1)
        ELSE {cast_sql} END""")
