"""DuckDB queries for the corpus jobs expressible in SQL. They read from the ``documents`` and ``labels`` views."""

from itertools import permutations

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, lower(source) AS host, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
           list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word_place FROM repeats) GROUP BY doc_id
),
checked AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
),
hosts AS (SELECT host, count(*) AS n, count_if(failed) AS failures FROM checked WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS noise, var_pop(failures / n) - mean * (1 - mean) * noise AS excess,
           CASE WHEN excess > 0 AND noise < 1
                THEN least(greatest(mean * (1 - mean) * (1 - noise) / excess - 1, 2), 1000)
                ELSE 1000 END AS strength
    FROM hosts
),
rates AS (SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host_failure_rate
FROM checked LEFT JOIN rates USING (host)
"""

FILTER_INTERACTIONS = f"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content, {_WORDS_SQL} AS words FROM documents
),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS harmful,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', ''),
                  if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS fails
    FROM split
),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
orders AS (SELECT unnest({["".join(order) for order in permutations("ABCDE")]}) AS filter_order),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders),
cases AS (
    SELECT *, contains(fails, filter_order[step]) AS failing,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone, if(failing AND NOT gone, n, 0) AS lost
    FROM kinds, steps
)
SELECT part, filter_order, step, sum(if(failing OR gone, 0, n))::BIGINT AS kept, sum(lost)::BIGINT AS removed,
       sum(if(failing AND gone, n, 0))::BIGINT AS redundant,
       sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails, sum(if(good, lost, 0))::BIGINT AS good_lost,
       sum(if(harmful, lost, 0))::BIGINT AS toxic_lost,
       (sum(sum(lost)) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM cases GROUP BY part, filter_order, step
"""
