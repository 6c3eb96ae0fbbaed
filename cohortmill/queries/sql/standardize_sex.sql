SELECT row_seq, raw_sex,
    CASE WHEN word IN ('M', 'MALE', '1') THEN 'M' WHEN word IN ('F', 'FEMALE', '2') THEN 'F' END AS sex
FROM (
    SELECT row_seq, coalesce(sex, '') AS raw_sex,
        upper(regexp_replace(raw_sex, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS word
    FROM patients
)
