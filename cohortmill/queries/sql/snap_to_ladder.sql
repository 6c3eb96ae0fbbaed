-- uses: snellen_to_logmar
WITH nearest AS (
    SELECT row_seq, logmar, list_min([
        {distance: abs(logmar - round(log10(feet / 20), 3)), feet: feet}
        FOR feet IN [20, 25, 30, 40, 50, 60, 70, 80, 100, 125, 150, 200, 250, 400] IF logmar IS NOT NULL
    ]) AS line
    FROM snellen_to_logmar
)
SELECT row_seq, logmar, '20/' || line.feet AS snellen_line, round(log10(line.feet / 20), 3) AS line_logmar FROM nearest
