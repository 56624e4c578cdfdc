-- The measurements and failure bits of every document, judged by the standard policy.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM words
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        regexp_matches(body, '[.!?。！？।؟]') AS has_sentence_end
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *,
        n_words < 20 AS few_words,
        100 * n_repeat_words > 30 * n_words AS repeated_windows,
        5 * n_symbols > n_words AS many_symbols,
        2 * n_dup_lines > n_lines AS repeated_lines,
        word_chars < 2 * n_words OR word_chars > 15 * n_words AS odd_word_length,
        2 * n_capitals > n_letters AS shouting,
        2 * n_letters < word_chars AS few_letters
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    few_words OR repeated_windows AS base_failed,
    NOT (base_failed OR many_symbols OR repeated_lines OR odd_word_length OR shouting
        OR few_letters) AS kept,
    few_words::BIGINT + 2 * repeated_windows::INT + 4 * many_symbols::INT + 8 * repeated_lines::INT
        + 16 * odd_word_length::INT + 32 * shouting::INT + 64 * few_letters::INT
        + 128 * (NOT has_sentence_end)::INT + 256 * (n_words < 4 * n_lines)::INT AS failed_bits,
    concat_ws(',',
        CASE WHEN few_words THEN 'few_words' END,
        CASE WHEN repeated_windows THEN 'repeated_windows' END,
        CASE WHEN many_symbols THEN 'many_symbols' END,
        CASE WHEN repeated_lines THEN 'repeated_lines' END,
        CASE WHEN odd_word_length THEN 'odd_word_length' END,
        CASE WHEN shouting THEN 'shouting' END,
        CASE WHEN few_letters THEN 'few_letters' END) AS failed_rules,
    2 AS policy_version
FROM judged
