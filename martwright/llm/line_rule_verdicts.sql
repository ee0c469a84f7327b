WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), spans AS (
    SELECT doc, start, string_agg(word, ' ') OVER ahead AS window_text
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), windows AS (
    SELECT doc, start FROM spans QUALIFY count(*) OVER (PARTITION BY doc, window_text) > 1
), repeats AS (
    SELECT doc, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(8) AS steps(step)
    GROUP BY doc
), lines AS (
    SELECT doc, line, greatest(2, length(line) / 32) AS crowd,
           CASE
               WHEN len(regexp_extract_all(line, '[|•›→]| [>/·] ')) >= crowd
                 OR length(line) <= 200 AND regexp_full_match(lower(line),
                    '[^\pL\pN_]*(home|menu|next|next page|previous|previous page|back to top'
                    || '|skip to content|read more|log in|sign in|sign up)[^\pL\pN_]*')
               THEN 'navigation'
               WHEN length(line) <= 200 AND regexp_matches(lower(line),
                    'all rights reserved|privacy policy|cookie policy|uses cookies|we use cookies'
                    || '|terms of use|terms of service|enable javascript'
                    || '|subscribe to our newsletter|lorem ipsum')
               THEN 'boilerplate'
               WHEN NOT regexp_matches(line, '[.!?…。！？।؟]')
                 OR len(regexp_extract_all(line, '[#*$%&<>!?=~^_+@]{2,}')) >= crowd
               THEN 'punctuation'
           END AS rule
    FROM texts, unnest(string_split(text, chr(10))) AS parts(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged AS (
    SELECT doc, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (rule = 'navigation') AS navigation_lines,
           count(*) FILTER (rule = 'boilerplate') AS boilerplate_lines,
           count(*) FILTER (rule = 'punctuation') AS punctuation_lines,
           coalesce(sum(length(line)) FILTER (rule IS NOT NULL), 0)::BIGINT AS lost_chars
    FROM texts LEFT JOIN lines USING (doc)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       navigation_lines, boilerplate_lines, punctuation_lines, lost_chars,
       n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * lost_chars <= 30 * length(text) AS kept
FROM texts JOIN judged USING (doc) LEFT JOIN repeats USING (doc)
