"""DuckDB reference query for the quality rules. Assumes that sources are plain names rather than URLs."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, generate_subscripts(words[3:], 1) AS place,
           unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second, unnest(words[3:]) AS third
    FROM split WHERE len(words) >= 3
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, (VALUES (0), (1), (2)) AS steps(step) GROUP BY ALL
), checked AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(text) - length(translate(text, '#*$%&|<>', '')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 7 * len(lines) AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, count_if(failed) AS failures FROM checked WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT sum(failures) / sum(docs) AS mean,
           (sum(failures * failures / docs) - sum(docs) * mean * mean) / nullif(mean * (1 - mean), 0) AS spread,
           (spread - count(*) + 1) / nullif(sum(docs) - sum(docs * docs) / sum(docs) - count(*) + 1, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (failures + mean * strength) / (docs + strength) > 0.5 AS rejected FROM hosts, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND NOT coalesce(rejected, false) AS kept, host, coalesce(rejected, false) AS host_rejected
FROM checked LEFT JOIN verdicts USING (host)
"""
