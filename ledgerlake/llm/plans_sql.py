"""DuckDB reference queries for the plans that can be expressed in SQL."""

HOST_VERDICTS_SQL = r"""
    WITH split AS (
        SELECT doc_id, source AS host,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
        FROM documents
    ),
    repeated_windows AS (
        SELECT doc_id, position
        FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS position,
                     unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT position) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(position, position + 3)) AS position FROM repeated_windows) GROUP BY doc_id
    ),
    judged AS (
        SELECT doc_id, host, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
               n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS repeat_words,
               n_words < 50 OR 100 * repeat_words > 50 * n_words AS base_failed,
               nullif(concat_ws(',',
                   CASE WHEN n_words < 50 THEN 'too_short' END,
                   CASE WHEN 100 * repeat_words > 50 * n_words THEN 'repetitive' END,
                   CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
                   CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
                   CASE WHEN 10 * n_dup_lines > 3 * len(lines) THEN 'repeated_lines' END), '') AS failed_rules
        FROM split LEFT JOIN repeats USING (doc_id)
    ),
    hosts AS (
        SELECT host, count(*) AS size, count(failed_rules) AS failures,
               avg(failures / size) OVER () AS mean, var_pop(failures / size) OVER () AS variance,
               avg(1 / size) OVER () AS noise
        FROM judged WHERE host IS NOT NULL GROUP BY host
    ),
    rates AS (
        SELECT host,
               CASE WHEN mean > 0 AND mean < 1 AND noise < 1
                    THEN (variance / (mean * (1 - mean)) - noise) / (1 - noise) END AS correlation,
               CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength,
               round((failures + mean * strength) / (size + strength), 9) AS host_failure_rate
        FROM hosts
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeat_words AS n_repeat_words, base_failed,
           NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, failed_rules, host, host_failure_rate,
           coalesce(host_failure_rate > 0.5, false) AS host_blocked
    FROM judged LEFT JOIN rates USING (host)"""
