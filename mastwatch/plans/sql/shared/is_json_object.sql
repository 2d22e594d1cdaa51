-- DuckDB also reads NaN, Infinity and trailing commas, so those are looked for outside strings.
coalesce(
    json_valid(message) AND regexp_matches(message, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(message, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
    false)
