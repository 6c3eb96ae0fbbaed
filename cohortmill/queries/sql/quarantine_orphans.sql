-- uses: typed_encounters
SELECT * EXCLUDE (known) FROM typed_encounters WHERE NOT known
