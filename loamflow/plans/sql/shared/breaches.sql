LATERAL (SELECT 'irrigate_now' AS rule, value AS observed, 12.5::DOUBLE AS threshold WHERE value < 12.5
         UNION ALL
         SELECT 'water_stress', value / 100, 0.4::DOUBLE WHERE value / 100 > 0.4)
