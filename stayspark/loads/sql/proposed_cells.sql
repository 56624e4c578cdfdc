-- Every stored value with the one that updates propose for it, which is the same if none does.
WITH addressed AS (
    SELECT * EXCLUDE (won), won[column_name] AS sent,
           sent IS NOT NULL AND place > 1 AND column_name NOT IN ('created_at', 'updated_at')
               AND (column_name <> 'property_id' OR table_name = 'bookings') AS is_assigned
    FROM {{stored_cells}} LEFT JOIN {{winning_assignments}} USING (table_name, row_id)
)
SELECT table_name, row_id, column_name, issued_at, is_assigned, stored,
       CASE WHEN column_name = 'updated_at' THEN issued_at::TEXT
            WHEN NOT is_assigned THEN stored
            WHEN sent.text = '' THEN MAP {
                'timezone_name': 'Europe/Amsterdam', 'currency_code': 'EUR', 'is_active': 'true',
                'is_sellable': 'true', 'marketing_consent': 'false', 'adults_count': '1',
                'children_count': '0', 'booked_at': issued_at::TEXT}[column_name]
            WHEN column_name IN ('is_active', 'is_sellable', 'marketing_consent')
                THEN sent.as_boolean::TEXT
            WHEN column_name IN ('max_occupancy', 'floor_number', 'adults_count', 'children_count')
                THEN sent.as_smallint::TEXT
            WHEN column_name IN ('base_nightly_rate', 'agreed_nightly_rate', 'amount')
                THEN sent.as_money::TEXT
            WHEN ends_with(column_name, '_date') THEN sent.as_date::TEXT
            WHEN ends_with(column_name, '_at') THEN sent.as_instant::TEXT
            ELSE sent.text END AS proposed,
       column_name IN ('floor_number', 'email', 'phone_number', 'cancelled_at', 'processed_at',
                       'cancellation_reason', 'provider_name', 'related_payment_id')
           OR table_name = 'guests' AND column_name IN ('city', 'country_code') AS is_optional,
       proposed IS NULL AND (NOT is_optional OR is_assigned AND coalesce(sent.text, '') <> '')
           AS is_defective
FROM addressed
