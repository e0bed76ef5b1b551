"""SQL expression builders for strict JSON parsing.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first
value and accepts numbers in string fields. Leaf fields are therefore declared as ``variant``, which
preserves their JSON type, and are validated with ``matches_type`` before casting.
"""

import uuid

# Timestamp format for JSON output: ISO 8601 with microseconds.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    # ISO 8601 calendar date, time and offset. Separators and units below the hour are optional.
    "timestamp": r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)",
}

# Randomized so that input cannot forge it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

_STRICT_OPTIONS = """map(
    'columnNameOfCorruptRecord', 'rejected',
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false')"""


def parse_object(text: str, sql_type: str) -> str:
    """Parse text as a struct or map, or return null unless it is one JSON object of that type.

    The input is wrapped in an array between two unforgeable sentinel objects. The sentinels are
    parsed as its direct neighbours only if it neither closes the array early nor adds elements.
    """
    sentinel = f'{{"{_SENTINEL_KEY}":1}}'
    element_type = sql_type
    if sql_type.startswith("struct<"):
        element_type = (
            f"struct<{_SENTINEL_KEY}: int, {sql_type.removeprefix('struct<')}"
        )
    wrapped = f"""from_json(
        concat('{{"found":[{sentinel},', {text}, ',{sentinel}]}}'),
        'found array<{element_type}>, rejected string',
        {_STRICT_OPTIONS})"""
    has_sentinels = " AND ".join(
        f"get(parsed.found, {i})['{_SENTINEL_KEY}'] IS NOT NULL" for i in (0, 2)
    )
    return f"""transform(array({wrapped}), parsed ->
        IF(parsed.rejected IS NULL AND size(parsed.found) = 3 AND {has_sentinels},
           get(parsed.found, 1), NULL))[0]"""


def disambiguate_nested_keys(text: str, key: str) -> str:
    """Prefix every JSON key except ``key`` with its token index, if an object follows ``key``.

    Variant parsing rejects duplicate keys, but duplicates in unused fields must not fail the parse.
    """
    tokens = rf"""regexp_extract_all({text}, r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|".*', 0)"""
    renamed = f"""IF(startswith(token, '"') AND endswith(token, ':')
                     AND NOT startswith(token, '"{key}"'),
                     '"' || place || ' ' || substr(token, 2), token)"""
    return f"""IF(contains({text}, '"{key}"')
                  AND contains(substring_index({text}, '"{key}"', -1), '{{'),
                  array_join(transform({tokens}, (token, place) -> {renamed}), ''), {text})"""


def is_null_or_missing(value: str) -> str:
    """Check whether a value is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_text(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def is_number(value: str) -> str:
    """Check whether a value is a JSON number within the range of a double."""
    return f"""(substring_index(schema_of_variant({value}), '(', 1)
                    IN ('BIGINT', 'DECIMAL', 'DOUBLE')
                AND abs(try_cast({value} AS double)) < double('infinity'))"""


def is_whole_number(value: str) -> str:
    """Check whether a value is a JSON number that casts losslessly to bigint (3 or 3.0, not 3.5)."""
    return f"""(schema_of_variant({value}) = 'BIGINT'
                OR ((schema_of_variant({value}) LIKE 'DECIMAL(%,0)'
                     OR (schema_of_variant({value}) = 'DOUBLE' AND CAST({value} AS double) % 1 = 0))
                    AND try_cast({value} AS bigint) IS NOT NULL))"""


def strict_cast(text: str, sql_type: str) -> str:
    """Cast text to bigint, date or timestamp, or return null unless it has the expected format."""
    pattern = rf"r'\A{_TYPE_PATTERNS[sql_type]}\z'"
    normalized = text
    if sql_type == "timestamp":
        with_separators = f"regexp_replace({text}, {pattern}, '$1-$2-$3T$4:$5:$6.$7$8')"
        normalized = (
            f"regexp_replace({with_separators}, r'[:.](?=[:.Z+-])', r'$0\\0\\0')"
        )
    return f"IF({text} RLIKE {pattern}, try_cast({normalized} AS {sql_type}), NULL)"


def matches_type(value: str, sql_type: str) -> str:
    """Check whether a value is null, missing or a valid JSON representation of ``sql_type``."""
    if sql_type in ("date", "timestamp"):
        is_valid = f"{strict_cast(f'CAST({value} AS string)', sql_type)} IS NOT NULL"
    else:
        validators = {"string": is_text, "bigint": is_whole_number, "double": is_number}
        is_valid = validators[sql_type](value)
    return f"({is_null_or_missing(value)} OR {is_valid})"
