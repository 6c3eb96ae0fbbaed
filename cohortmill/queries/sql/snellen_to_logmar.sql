WITH numbers AS (
    SELECT row_seq, coalesce(va_snellen, '') AS va_snellen,
        regexp_replace(va_snellen, '[\t-\r\x85\p{Z}]', ' ', 'g') AS spaced,
        nullif(try_cast(regexp_extract(spaced, '^ *(\d+) */ *(\d+) *$', 1) AS DOUBLE), 0) AS first_number,
        nullif(try_cast(regexp_extract(spaced, '^ *(\d+) */ *(\d+) *$', 2) AS DOUBLE), 0) AS second_number
    FROM visual_acuity
)
SELECT row_seq, va_snellen, log10(second_number / first_number) AS logmar, round_even(85 - logmar / 0.02, 1) AS letters
FROM numbers
