-- Good lines under each load profile: at least 50 watts, in tenths, with halves going to even.
WITH profiles(layout, profile_id, scale) AS (
    VALUES ('device', 2, 0.87), ('device', 3, 1.06), ('device', 4, 0.94), ('device', 5, 1.13),
           ('batch', 2, 0.89), ('batch', 3, 1.05), ('batch', 4, 0.96), ('batch', 5, 1.11)
), exact AS (
    SELECT *, greatest(500, value_text::DECIMAL(30, 15) * scale * 10) AS tenths
    FROM {{good_lines}} JOIN profiles USING (layout)
)
SELECT *, if(tenths % 2 = 0.5, floor(tenths), round(tenths))::DOUBLE / 10 AS watts
FROM exact
