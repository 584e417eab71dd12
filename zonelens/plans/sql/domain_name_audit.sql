WITH labelled AS (
    SELECT line_no, name, string_split(name, '.') AS labels
    FROM (SELECT line_no, trim(line, {{white_space}}) AS name FROM domain_lines)
)
SELECT line_no, name,
       CASE WHEN name = '' THEN 'blank'
            WHEN len(labels) = 1 THEN 'no_dot'
            WHEN length(name) > 253 OR list_max([length(part) FOR part IN labels]) > 63 THEN 'too_long'
            WHEN list_contains(labels, '') THEN 'empty_label'
            WHEN regexp_matches(name, '[^\x00-\x7f]') THEN 'non_ascii'
            WHEN regexp_matches(name, '[^A-Za-z0-9.-]') THEN 'bad_character'
            WHEN list_bool_or([part LIKE '-%' OR part LIKE '%-' FOR part IN labels]) THEN 'hyphen_edge'
            WHEN line_no > min(line_no) OVER (PARTITION BY lower(name), strlen(name)) THEN 'repeat' END AS problem
FROM labelled
QUALIFY problem IS NOT NULL
