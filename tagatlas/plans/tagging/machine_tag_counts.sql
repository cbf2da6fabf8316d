WITH pieces AS (
    SELECT country, trim_padding(piece) AS text
    FROM (SELECT country, unnest(string_split(form_decode(machine_tags), ',')) AS piece FROM located)
),
parts AS (
    SELECT country, text[:strpos(text, '=') - 1] AS name, text[strpos(text, '=') + 1:] AS value,
           lower(name[:strpos(name, ':') - 1]) AS namespace, lower(name[strpos(name, ':') + 1:]) AS predicate
    FROM pieces WHERE contains(text, '=')
)
SELECT country, namespace, predicate, count(*) AS cnt, count(DISTINCT value) AS distinct_values
FROM parts WHERE contains(name, ':') AND '' NOT IN (namespace, predicate, value) GROUP BY ALL
