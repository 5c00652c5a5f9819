-- Every count row with empty text as null and its date, hour, moment and measures typed.
SELECT *, survey_date + to_hours(hour) AS counted_at, year(survey_date)::INT AS year
FROM (
    SELECT count_point_id,
           nullif(direction_of_travel, '') AS direction_of_travel,
           CASE WHEN regexp_full_match(direction_of_travel, ' *[NSEWCJnsewcj] *')
                THEN upper(trim(direction_of_travel, ' ')) END AS direction_letter,
           nullif(local_authoirty_ons_code, '') AS authority_code,
           nullif(road_name, '') AS road_name,
           nullif(road_category, '') AS road_category,
           nullif(road_type, '') AS road_type,
           CASE WHEN regexp_full_match(left(count_date, 10), '(19|20)\d\d-\d\d-\d\d')
                THEN try_cast(left(count_date, 10) AS DATE) END AS survey_date,
           CASE WHEN regexp_full_match(t.hour, '\d\d?') AND try_cast(t.hour AS INT) < 24
                THEN try_cast(t.hour AS INT) END AS hour,
           CASE WHEN regexp_full_match(t.hour, '\d\d?') THEN t.hour END AS hour_digits,
           list_transform(measures, lambda m: CASE WHEN regexp_full_match(m, ' *\d{1,9} *')
                                                   THEN try_cast(m AS BIGINT) END) AS strict,
           list_transform(measures, lambda m: CASE WHEN regexp_full_match(m, ' *-?\d{1,9}(\.\d+)? *')
                                                   THEN try_cast(m AS DECIMAL(30, 12)) END) AS loose,
           strict[1] AS pedal_cycles, strict[2] AS two_wheeled_motor_vehicles, strict[3] AS cars_and_taxis,
           strict[4] AS buses_and_coaches, strict[5] AS lgvs, strict[6] AS all_hgvs, strict[7] AS flow,
           delivered_on
    FROM (
        SELECT *, [pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
                   lgvs, all_hgvs, all_motor_vehicles] AS measures
        FROM traffic_counts
    ) t
)
