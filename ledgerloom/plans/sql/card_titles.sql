-- Title case of every card description: a letter is upper-cased at the start or after a non-letter.
SELECT export_id, row_no,
    array_to_string(list_transform(range(1, length(lower(description)) + 1), lambda i:
        CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(description), i - 1, 1), '^\p{L}$')
             THEN upper(substr(lower(description), i, 1)) ELSE substr(lower(description), i, 1) END), '') AS title
FROM card_rows
