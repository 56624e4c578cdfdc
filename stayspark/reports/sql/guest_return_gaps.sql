SELECT booking_id, guest_id, row_number() OVER stays AS stay_number,
       (check_in_date - lag(check_out_date) OVER stays)::INT AS days_since_previous,
       property_id = lag(property_id) OVER stays AS same_property,
       (sum(revenue) OVER stays)::DECIMAL(18, 2) AS revenue_to_date
FROM {{guest_stays}}
WINDOW stays AS (PARTITION BY guest_id ORDER BY check_in_date, booking_id)
